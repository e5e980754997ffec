-- Tillage acres and share per watershed, year, residue class and crop (DuckDB).
WITH r AS (
    SELECT huc8,
           CASE WHEN trim(crop) = 'Small Grain' THEN 'Other' ELSE trim(crop) END AS crop,
           trim(tillage_method) AS label,
           year,
           TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area,
           TRY_CAST(replace(NULLIF(regexp_extract(lod_map_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) * 1000000.0 AS total,
           TRY_CAST(replace(NULLIF(regexp_extract(pct_of_row_crop_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS pct
    FROM tillage_export_rows
), base AS (
    SELECT huc8, crop, label, year,
           CASE WHEN count(area) = count(*) THEN sum(area) END AS area,
           CASE WHEN count(total) = count(*) THEN avg(total) END AS total,
           CASE WHEN count(pct) = count(*) THEN sum(pct) END AS pct
    FROM r
    GROUP BY huc8, crop, label, year
), classed AS (
    SELECT *,
           CASE WHEN (CASE WHEN contains(label, '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE label END)
                     IN ('Conventional Tillage (<15% Residue)', 'Reduced Tillage (15-30% Residue)', 'Conservation Tillage (>30% Residue)')
                THEN (CASE WHEN contains(label, '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE label END)
           END AS class
    FROM base
), g AS (
    SELECT huc8, crop, class, year,
           CASE WHEN count(area) = count(*) THEN sum(area) END AS area,
           CASE WHEN count(total) = count(*) THEN avg(total) END AS total,
           CASE WHEN count(pct) = count(*) THEN sum(pct) END AS pct
    FROM classed
    GROUP BY huc8, crop, class, year
)
SELECT huc8 AS ID_HUC8, year AS Year, class AS Tillage_Method, crop AS Crop,
       area AS Tillage_Acres, total AS Row_Crop_Acres, pct AS Tillage_Percent,
       round_even(area / NULLIF(total, 0) * 100 * 100, 0) / 100 AS Tillage_Percent_estimated
FROM g
ORDER BY ID_HUC8 NULLS LAST, Year NULLS LAST,
         CASE class WHEN 'Conventional Tillage (<15% Residue)' THEN 1
                    WHEN 'Reduced Tillage (15-30% Residue)' THEN 2
                    WHEN 'Conservation Tillage (>30% Residue)' THEN 3 END NULLS LAST,
         Crop NULLS LAST
