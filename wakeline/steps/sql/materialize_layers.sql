-- needs: fleet_overview
SELECT * FROM fleet_overview
