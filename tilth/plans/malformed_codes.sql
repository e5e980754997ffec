-- Watershed and sub-watershed codes of the wrong digit length, with row counts (DuckDB).
SELECT Source, Code, count(*) AS Rows
FROM (
    SELECT 'cover' AS Source, huc8 AS Code FROM cover_export_rows
    WHERE huc8 IS NOT NULL AND NOT regexp_full_match(huc8, '[0-9]{8}')
    UNION ALL
    SELECT 'tillage', huc8 FROM tillage_export_rows
    WHERE huc8 IS NOT NULL AND NOT regexp_full_match(huc8, '[0-9]{8}')
    UNION ALL
    SELECT 'ledger', huc12_code FROM cost_share_ledger
    WHERE huc12_code IS NOT NULL AND NOT regexp_full_match(huc12_code, '[0-9]{12}')
) t
GROUP BY Source, Code
ORDER BY Source, Code
