-- Observed cover-crop acres per watershed and year over all crops (DuckDB).
WITH r AS (
    SELECT huc8,
           CASE WHEN trim(crop) = 'Small Grain' THEN 'Other' ELSE trim(crop) END AS crop,
           year,
           TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area
    FROM cover_export_rows
    WHERE trim(winter_cover) = 'Cover Crop'
), g AS (
    SELECT huc8, crop, year,
           CASE WHEN count(area) = count(*) THEN sum(area) END AS area
    FROM r
    GROUP BY huc8, crop, year
)
SELECT huc8 AS ID_HUC8, year AS Year,
       CASE WHEN count(area) = count(*) THEN sum(area) END AS Cover_Crop_HUC8_Observed
FROM g
GROUP BY huc8, year
ORDER BY ID_HUC8 NULLS LAST, Year NULLS LAST
