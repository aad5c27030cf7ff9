-- needs: classified_messages
SELECT * EXCLUDE (rejection) FROM classified_messages WHERE rejection IS NULL
