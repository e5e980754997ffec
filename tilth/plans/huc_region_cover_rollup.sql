-- Cover-crop acres and share per 4-digit region and year (DuckDB).
WITH r AS (
    SELECT huc8, year,
           TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area,
           TRY_CAST(replace(NULLIF(regexp_extract(lod_map_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) * 1000000.0 AS total
    FROM cover_export_rows
    WHERE trim(winter_cover) = 'Cover Crop'
), w AS (
    SELECT huc8, year,
           CASE WHEN count(area) = count(*) THEN sum(area) END AS area,
           CASE WHEN count(total) = count(*) THEN avg(total) END AS total
    FROM r
    GROUP BY huc8, year
), g AS (
    SELECT substr(huc8, 1, 4) AS Region, year AS Year,
           CASE WHEN count(area) = count(*) THEN sum(area) END AS Cover_Crop_Acres,
           CASE WHEN count(total) = count(*) THEN sum(total) END AS Row_Crop_Acres
    FROM w
    GROUP BY substr(huc8, 1, 4), year
)
SELECT Region, Year, Cover_Crop_Acres, Row_Crop_Acres,
       round_even(Cover_Crop_Acres / NULLIF(Row_Crop_Acres, 0) * 100 * 100, 0) / 100 AS Cover_Crop_Percent
FROM g
ORDER BY Region NULLS LAST, Year NULLS LAST
