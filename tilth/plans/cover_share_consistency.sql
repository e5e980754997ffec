-- Reported against computed cover-crop share per watershed, year and crop (DuckDB).
WITH r AS (
    SELECT huc8,
           CASE WHEN trim(crop) = 'Small Grain' THEN 'Other' ELSE trim(crop) END AS crop,
           year,
           TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area,
           TRY_CAST(replace(NULLIF(regexp_extract(lod_map_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) * 1000000.0 AS total,
           TRY_CAST(replace(NULLIF(regexp_extract(pct_of_row_crop_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS pct
    FROM cover_export_rows
    WHERE trim(winter_cover) = 'Cover Crop'
), g AS (
    SELECT huc8, crop, year,
           CASE WHEN count(area) = count(*) THEN sum(area) END AS area,
           CASE WHEN count(total) = count(*) THEN avg(total) END AS total,
           CASE WHEN count(pct) = count(*) THEN sum(pct) END AS pct
    FROM r
    GROUP BY huc8, crop, year
)
SELECT huc8 AS ID_HUC8, year AS Year, crop AS Crop,
       pct AS Reported_Percent,
       area / NULLIF(total, 0) * 100 AS Estimated_Percent,
       pct - area / NULLIF(total, 0) * 100 AS Difference
FROM g
ORDER BY ID_HUC8 NULLS LAST, Year NULLS LAST, Crop NULLS LAST
