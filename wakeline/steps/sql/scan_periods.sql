SELECT DISTINCT file_id, folder, file_name
FROM emission_files, unnest(['2023', '2024']) AS years(wanted),
    (VALUES (1, 'csv'), (2, 'xlsx'), (3, 'xls')) AS f(place, ending)
WHERE contains(file_name, wanted) AND ends_with(file_name, '.' || ending)
QUALIFY 1 = row_number() OVER (
    PARTITION BY folder, wanted ORDER BY place, file_name <> 'eu_mrv_' || wanted || '.' || ending, file_name
)
