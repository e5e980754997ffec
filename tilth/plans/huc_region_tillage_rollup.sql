-- Tillage acres and share per 4-digit region, year and residue class (DuckDB).
WITH r AS (
    SELECT huc8, year,
           CASE WHEN (CASE WHEN contains(trim(tillage_method), '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE trim(tillage_method) END)
                     IN ('Conventional Tillage (<15% Residue)', 'Reduced Tillage (15-30% Residue)', 'Conservation Tillage (>30% Residue)')
                THEN (CASE WHEN contains(trim(tillage_method), '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE trim(tillage_method) END)
           END AS class,
           TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area,
           TRY_CAST(replace(NULLIF(regexp_extract(lod_map_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) * 1000000.0 AS total
    FROM tillage_export_rows
), w AS (
    SELECT huc8, class, year,
           CASE WHEN count(area) = count(*) THEN sum(area) END AS area,
           CASE WHEN count(total) = count(*) THEN avg(total) END AS total
    FROM r
    GROUP BY huc8, class, year
), g AS (
    SELECT substr(huc8, 1, 4) AS Region, year AS Year, class AS Tillage_Method,
           CASE WHEN count(area) = count(*) THEN sum(area) END AS Tillage_Acres,
           CASE WHEN count(total) = count(*) THEN sum(total) END AS Row_Crop_Acres
    FROM w
    GROUP BY substr(huc8, 1, 4), year, class
)
SELECT Region, Year, Tillage_Method, Tillage_Acres, Row_Crop_Acres,
       round_even(Tillage_Acres / NULLIF(Row_Crop_Acres, 0) * 100 * 100, 0) / 100 AS Tillage_Percent
FROM g
ORDER BY Region NULLS LAST, Year NULLS LAST,
         CASE Tillage_Method WHEN 'Conventional Tillage (<15% Residue)' THEN 1
                             WHEN 'Reduced Tillage (15-30% Residue)' THEN 2
                             WHEN 'Conservation Tillage (>30% Residue)' THEN 3 END NULLS LAST
