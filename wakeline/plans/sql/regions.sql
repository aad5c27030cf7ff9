CASE WHEN latitude BETWEEN 62 AND 63 AND longitude BETWEEN 4 AND 6 THEN 'Sunnmore'
     WHEN latitude BETWEEN 60 AND 61 AND longitude BETWEEN 4.5 AND 6 THEN 'Bergen / Hordaland'
     WHEN latitude BETWEEN 63 AND 64 AND longitude BETWEEN 9.5 AND 11 THEN 'Trondheim / Trondelag'
     WHEN latitude BETWEEN 58.5 AND 59.5 AND longitude BETWEEN 5 AND 6.5 THEN 'Stavanger / Rogaland'
     WHEN longitude < 5 THEN 'Offshore Norwegian Sea'
     ELSE 'Other Norwegian Coast'
END
