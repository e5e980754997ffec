-- District tillage labels per state, their residue class and row counts (DuckDB).
SELECT state AS State,
       trim(tillage_method) AS Label,
       CASE WHEN (CASE WHEN contains(trim(tillage_method), '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE trim(tillage_method) END) IN ('Conventional Tillage (<15% Residue)', 'Reduced Tillage (15-30% Residue)', 'Conservation Tillage (>30% Residue)') THEN (CASE WHEN contains(trim(tillage_method), '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE trim(tillage_method) END) END AS Class,
       count(*) AS Rows
FROM district_tillage_rows
GROUP BY state, trim(tillage_method)
ORDER BY State NULLS LAST, Label NULLS LAST
