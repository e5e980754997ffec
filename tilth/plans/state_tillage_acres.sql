-- Published state tillage percentages as acres in three residue classes (DuckDB).
WITH tillage AS (
    SELECT State, Year, Tillage_Method,
           CASE WHEN count(acres) = count(*) THEN sum(acres) END AS Acres_Tillage, CASE WHEN count(pct) = count(*) THEN sum(pct) END AS Tillage_Percent
    FROM (
        SELECT s.state AS State, s.year AS Year,
               CASE WHEN (CASE WHEN contains(trim(s.tillage_method), '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE trim(s.tillage_method) END) IN ('Conventional Tillage (<15% Residue)', 'Reduced Tillage (15-30% Residue)', 'Conservation Tillage (>30% Residue)') THEN (CASE WHEN contains(trim(s.tillage_method), '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE trim(s.tillage_method) END) END AS Tillage_Method,
               TRY_CAST(replace(NULLIF(regexp_extract(s.tillage_percent, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS pct,
               c.cropland_acres * TRY_CAST(replace(NULLIF(regexp_extract(s.tillage_percent, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) / 100 AS acres
        FROM state_tillage_summary s
        LEFT JOIN state_cropland c ON s.state = c.state
    ) r
    GROUP BY State, Year, Tillage_Method
)
SELECT * FROM tillage
ORDER BY State NULLS LAST, Year NULLS LAST, CASE Tillage_Method WHEN 'Conventional Tillage (<15% Residue)' THEN 1 WHEN 'Reduced Tillage (15-30% Residue)' THEN 2 WHEN 'Conservation Tillage (>30% Residue)' THEN 3 END NULLS LAST
