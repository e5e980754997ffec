-- State panel: cover-crop acres and acres per tillage class per state and year (DuckDB).
WITH cover AS (
    SELECT s.state AS State, s.year AS Year, trim(s.winter_cover) AS Winter_Cover,
           TRY_CAST(replace(NULLIF(regexp_extract(s.cover_crop_percent, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS Cover_Crop_Percent,
           c.cropland_acres * TRY_CAST(replace(NULLIF(regexp_extract(s.cover_crop_percent, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) / 100 AS Acres_Cover_Crop
    FROM state_cover_summary s
    LEFT JOIN state_cropland c ON s.state = c.state
    WHERE trim(s.winter_cover) = 'Cover Crop'
), tillage AS (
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
), wide AS (
    SELECT State, Year,
           max(Acres_Tillage) FILTER (WHERE Tillage_Method = 'Conventional Tillage (<15% Residue)') AS Acres_Conventional_Tillage,
           max(Acres_Tillage) FILTER (WHERE Tillage_Method = 'Reduced Tillage (15-30% Residue)') AS Acres_Reduced_Tillage,
           max(Acres_Tillage) FILTER (WHERE Tillage_Method = 'Conservation Tillage (>30% Residue)') AS Acres_Conservation_Tillage
    FROM tillage
    GROUP BY State, Year
)
SELECT coalesce(c.State, w.State) AS State, coalesce(c.Year, w.Year) AS Year, c.Acres_Cover_Crop,
       w.Acres_Conventional_Tillage, w.Acres_Reduced_Tillage, w.Acres_Conservation_Tillage
FROM cover c
FULL JOIN wide w ON c.State IS NOT DISTINCT FROM w.State AND c.Year IS NOT DISTINCT FROM w.Year
ORDER BY State NULLS LAST, Year NULLS LAST
