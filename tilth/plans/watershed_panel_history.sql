-- Every value that a cell of the watershed panel has had, with the time it was current (DuckDB).
WITH rows AS (
    SELECT export_file, huc8, year, trim(crop) AS crop, area_acres, 'Acres_Cover_Crop' AS measure
    FROM cover_export_rows
    WHERE trim(winter_cover) = 'Cover Crop'
    UNION ALL
    SELECT export_file, huc8, year, trim(crop), area_acres,
           CASE WHEN contains(tillage_method, '50%') THEN 'Acres_Conservation_Tillage'
                WHEN trim(tillage_method) = 'Conservation Tillage (>30% Residue)' THEN 'Acres_Conservation_Tillage'
                WHEN trim(tillage_method) = 'Conventional Tillage (<15% Residue)' THEN 'Acres_Conventional_Tillage'
                WHEN trim(tillage_method) = 'Reduced Tillage (15-30% Residue)' THEN 'Acres_Reduced_Tillage'
                ELSE 'Acres_NA' END
    FROM tillage_export_rows
), steps AS (
    SELECT huc8, year, CASE WHEN crop = 'Small Grain' THEN 'Other' ELSE crop END AS crop, measure, landed,
           count(*) AS n, count(area) AS n_area, coalesce(sum(area), 0) AS area
    FROM (SELECT *, TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area FROM rows)
    LEFT JOIN (SELECT file_name, min(landed_at) AS landed FROM export_arrivals GROUP BY file_name) ON file_name = export_file
    GROUP BY ALL
)
SELECT huc8 AS ID_HUC8, year AS Year, crop AS Crop, measure AS Measure, landed AS Valid_From, lead(landed) OVER w AS Valid_To,
       CASE WHEN sum(n) OVER w = sum(n_area) OVER w THEN sum(area) OVER w END AS Acres
FROM steps
WINDOW w AS (PARTITION BY huc8, year, crop, measure ORDER BY landed NULLS FIRST)
