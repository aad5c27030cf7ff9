-- needs: report_headlines
SELECT * FROM report_headlines WHERE ship_type IS NULL OR reporting_period IS NULL
