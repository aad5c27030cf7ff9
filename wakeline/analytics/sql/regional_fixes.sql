-- needs: fixes
SELECT *, {regions} AS region
FROM fixes
