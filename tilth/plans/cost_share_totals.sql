-- Cost-shared cover-crop amounts per watershed and year (DuckDB).
WITH cost AS (
    SELECT substr(huc12_code, 1, 8) AS ID_HUC8, applied_year AS Year,
           CASE WHEN count(applied_amount_total) = count(*) THEN sum(applied_amount_total) END AS Cover_Crop_HUC8_Cost_Share
    FROM cost_share_ledger
    WHERE contains(practice_name, 'Cover Crop')
    GROUP BY substr(huc12_code, 1, 8), applied_year
)
SELECT * FROM cost
ORDER BY ID_HUC8 NULLS LAST, Year NULLS LAST
