-- Observed cover-crop acres beside cost-shared amounts, 2012 to 2017 (DuckDB).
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
)
SELECT o.ID_HUC8, o.Year, o.Cover_Crop_HUC8_Observed, c.Cover_Crop_HUC8_Cost_Share
FROM observed o
LEFT JOIN cost c ON o.ID_HUC8 IS NOT DISTINCT FROM c.ID_HUC8 AND o.Year IS NOT DISTINCT FROM c.Year
WHERE o.Year BETWEEN 2012 AND 2017
ORDER BY o.ID_HUC8 NULLS LAST, o.Year NULLS LAST
