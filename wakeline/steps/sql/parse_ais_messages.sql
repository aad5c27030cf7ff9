-- needs: classified_messages
SELECT * EXCLUDE (rejection) FROM classified_messages
WHERE received_at IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
