-- Tillage acres and reported share per watershed, crop, source label and year (DuckDB).
WITH r AS (
    SELECT huc8,
           CASE WHEN trim(crop) = 'Small Grain' THEN 'Other' ELSE trim(crop) END AS crop,
           trim(tillage_method) AS label,
           year,
           TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area,
           TRY_CAST(replace(NULLIF(regexp_extract(pct_of_row_crop_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS pct
    FROM tillage_export_rows
), base AS (
    SELECT huc8, crop, label, year,
           CASE WHEN count(area) = count(*) THEN sum(area) END AS area,
           CASE WHEN count(pct) = count(*) THEN sum(pct) END AS pct
    FROM r
    GROUP BY huc8, crop, label, year
)
SELECT huc8 AS HUC8, crop AS Crop, label AS Tillage_Method, year AS Year,
       area AS Area_Acres, pct AS Pct_of_Row_Crop_Acres
FROM base
ORDER BY HUC8 NULLS LAST, Crop NULLS LAST, Tillage_Method NULLS LAST, Year NULLS LAST
