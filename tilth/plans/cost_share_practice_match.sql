-- Ledger practice names and whether the cover-crop match takes them (DuckDB).
SELECT practice_name AS Practice_Name,
       contains(practice_name, 'Cover Crop') AS Counted,
       count(*) AS Rows
FROM cost_share_ledger
GROUP BY practice_name
ORDER BY Practice_Name NULLS LAST
