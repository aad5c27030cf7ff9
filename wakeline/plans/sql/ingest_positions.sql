-- needs: classified_messages
SELECT DISTINCT ON (mmsi, received_at) * EXCLUDE (rejection)
FROM classified_messages
WHERE rejection IS NULL
ORDER BY seq DESC
