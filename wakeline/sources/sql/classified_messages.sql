WITH documents AS (
    SELECT seq, if(json_valid(payload), payload, NULL)::JSON AS doc,
           date_trunc('second', CASE
               WHEN regexp_full_match(received_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
               THEN try_cast(received_at AS TIMESTAMP)
               WHEN regexp_full_match(received_at, '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)')
               THEN make_timestamp(epoch_us(
                   try_cast(regexp_replace(received_at, '(T\d\d:\d\d)([Z+-])', '\1:00\2') AS TIMESTAMPTZ)))
           END) AS received_at
    FROM ais_messages
),
fields AS (
    SELECT seq, doc, received_at, doc ->> '$.MetaData.MMSI' AS mmsi, doc ->> '$.MetaData.IMO' AS imo_number,
           regexp_replace(ifnull(doc ->> '$.MetaData.ShipName', ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS vessel_name,
           try_cast((doc -> '$.MetaData.ShipType')::VARCHAR AS INTEGER) AS ship_type,
           try_cast((doc -> '$.Message.PositionReport.Latitude')::VARCHAR AS DOUBLE) AS latitude,
           try_cast((doc -> '$.Message.PositionReport.Longitude')::VARCHAR AS DOUBLE) AS longitude,
           try_cast((doc -> '$.Message.PositionReport.Sog')::VARCHAR AS DOUBLE) AS speed_knots,
           try_cast((doc -> '$.Message.PositionReport.Cog')::VARCHAR AS DOUBLE) AS course,
           try_cast((doc -> '$.Message.PositionReport.TrueHeading')::VARCHAR AS DOUBLE) AS heading,
           regexp_replace(ifnull(doc ->> '$.MetaData.Destination', ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS destination,
           try_cast((doc -> '$.Message.PositionReport.NavigationalStatus')::VARCHAR AS INTEGER) AS navigation_status,
           doc ->> '$.MessageType' AS message_type
    FROM documents
)
SELECT * EXCLUDE (doc, received_at), received_at,
       CASE WHEN received_at IS NULL THEN 'bad_time'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN message_type IS DISTINCT FROM 'PositionReport' THEN 'other_type'
            WHEN ifnull(len(json_keys(doc, '$.Message.PositionReport')), 0) = 0 THEN 'no_report'
            WHEN (latitude BETWEEN 58 AND 65 AND longitude BETWEEN 0 AND 10) IS NOT TRUE THEN 'outside_box'
       END AS rejection
FROM fields
