-- Least-squares fit of cost-shared amounts on observed cover-crop acres (DuckDB).
WITH observed AS (
    SELECT huc8 AS ID_HUC8, year AS Year, CASE WHEN count(area) = count(*) THEN sum(area) END AS Cover_Crop_HUC8_Observed
    FROM (
        SELECT huc8, crop, year, CASE WHEN count(area) = count(*) THEN sum(area) END AS area
        FROM (
            SELECT huc8, CASE WHEN trim(crop) = 'Small Grain' THEN 'Other' ELSE trim(crop) END AS crop, year,
                   TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area
            FROM cover_export_rows
            WHERE trim(winter_cover) = 'Cover Crop'
        ) r
        GROUP BY huc8, crop, year
    ) g
    GROUP BY huc8, year
), cost AS (
    SELECT substr(huc12_code, 1, 8) AS ID_HUC8, applied_year AS Year,
           CASE WHEN count(applied_amount_total) = count(*) THEN sum(applied_amount_total) END AS Cover_Crop_HUC8_Cost_Share
    FROM cost_share_ledger
    WHERE contains(practice_name, 'Cover Crop')
    GROUP BY substr(huc12_code, 1, 8), applied_year
), pairs AS (
    SELECT o.Cover_Crop_HUC8_Observed AS x, c.Cover_Crop_HUC8_Cost_Share AS y
    FROM observed o
    JOIN cost c ON o.ID_HUC8 IS NOT DISTINCT FROM c.ID_HUC8 AND o.Year IS NOT DISTINCT FROM c.Year
    WHERE o.Year BETWEEN 2012 AND 2017
      AND o.Cover_Crop_HUC8_Observed IS NOT NULL AND c.Cover_Crop_HUC8_Cost_Share IS NOT NULL
), s AS (
    SELECT count(*) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(y, x) AS cxy, avg(x) AS mx, avg(y) AS my
    FROM pairs
)
SELECT n AS N,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS Slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS Intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS R2
FROM s
