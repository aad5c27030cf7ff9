-- needs: report_headlines
SELECT * FROM report_headlines WHERE contains(lower(ship_type), 'tanker')
