-- needs: classified_messages
WITH outcomes AS (
    SELECT seq, date_trunc('hour', received_at) AS received_hour,
           ifnull(rejection,
               if(seq = max(seq) OVER (PARTITION BY rejection, mmsi, received_at), 'loaded', 'superseded'))
               AS outcome
    FROM classified_messages
)
SELECT received_hour, outcome, count(DISTINCT seq) AS message_count, count(*) AS row_count FROM outcomes GROUP BY ALL
