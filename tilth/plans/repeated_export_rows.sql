-- Export lines delivered more than once (DuckDB).
SELECT * FROM (
    SELECT 'cover' AS Source, export_file AS Export_File, line_no AS Line_No, count(*) AS Copies
    FROM cover_export_rows GROUP BY export_file, line_no HAVING count(*) > 1
    UNION ALL
    SELECT 'tillage', export_file, line_no, count(*)
    FROM tillage_export_rows GROUP BY export_file, line_no HAVING count(*) > 1
) t
ORDER BY Source, Export_File, Line_No
