-- Wide watershed panel: cover-crop acres beside acres per tillage class (DuckDB).
WITH cover AS (
    SELECT huc8, crop, year, CASE WHEN count(area) = count(*) THEN sum(area) END AS area
    FROM (
        SELECT huc8, CASE WHEN trim(crop) = 'Small Grain' THEN 'Other' ELSE trim(crop) END AS crop, year,
               TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area
        FROM cover_export_rows
        WHERE trim(winter_cover) = 'Cover Crop'
    ) r
    GROUP BY huc8, crop, year
), base AS (
    SELECT huc8, crop, label, year, CASE WHEN count(area) = count(*) THEN sum(area) END AS area
    FROM (
        SELECT huc8, CASE WHEN trim(crop) = 'Small Grain' THEN 'Other' ELSE trim(crop) END AS crop,
               trim(tillage_method) AS label, year, TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area
        FROM tillage_export_rows
    ) r
    GROUP BY huc8, crop, label, year
), classes AS (
    SELECT huc8, crop, CASE WHEN (CASE WHEN contains(label, '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE label END) IN ('Conventional Tillage (<15% Residue)', 'Reduced Tillage (15-30% Residue)', 'Conservation Tillage (>30% Residue)') THEN (CASE WHEN contains(label, '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE label END) END AS class, year, CASE WHEN count(area) = count(*) THEN sum(area) END AS area
    FROM base
    GROUP BY huc8, crop, CASE WHEN (CASE WHEN contains(label, '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE label END) IN ('Conventional Tillage (<15% Residue)', 'Reduced Tillage (15-30% Residue)', 'Conservation Tillage (>30% Residue)') THEN (CASE WHEN contains(label, '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE label END) END, year
), wide AS (
    SELECT huc8, crop, year,
           max(area) FILTER (WHERE class = 'Conservation Tillage (>30% Residue)') AS Acres_Conservation_Tillage,
           max(area) FILTER (WHERE class = 'Conventional Tillage (<15% Residue)') AS Acres_Conventional_Tillage,
           max(area) FILTER (WHERE class IS NULL) AS Acres_NA,
           max(area) FILTER (WHERE class = 'Reduced Tillage (15-30% Residue)') AS Acres_Reduced_Tillage
    FROM classes
    GROUP BY huc8, crop, year
)
SELECT coalesce(c.huc8, w.huc8) AS ID_HUC8, coalesce(c.year, w.year) AS Year, coalesce(c.crop, w.crop) AS Crop,
       c.area AS Acres_Cover_Crop,
       w.Acres_Conservation_Tillage, w.Acres_Conventional_Tillage, w.Acres_NA, w.Acres_Reduced_Tillage
FROM cover c
FULL JOIN wide w ON c.huc8 IS NOT DISTINCT FROM w.huc8 AND c.year IS NOT DISTINCT FROM w.year
                AND c.crop IS NOT DISTINCT FROM w.crop
ORDER BY ID_HUC8 NULLS LAST, Year NULLS LAST, Crop NULLS LAST
