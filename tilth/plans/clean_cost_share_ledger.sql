-- Ledger applications counted once, with repaired watershed codes; unusable bookings left out (DuckDB).
WITH known AS (
    SELECT DISTINCT code FROM (
        SELECT CASE WHEN regexp_full_match(trim(huc8), '[0-9]{7}') THEN '0' || trim(huc8) ELSE trim(huc8) END AS code
        FROM (SELECT huc8 FROM cover_export_rows UNION ALL SELECT huc8 FROM tillage_export_rows)
    )
    WHERE regexp_full_match(code, '[0-9]{8}')
), bookings AS (
    SELECT record_id, trim(huc12_code) AS code, trim(practice_name) AS name, applied_year, applied_amount_total,
           '0' || left(trim(huc12_code), 7) AS padded, left(trim(huc12_code), 8) AS cut
    FROM cost_share_ledger
), placed AS (
    SELECT *, CASE WHEN regexp_full_match(code, '[0-9]{12}') THEN cut
                   WHEN NOT regexp_full_match(code, '[0-9]{11}') THEN NULL
                   WHEN padded IN (FROM known) AND cut NOT IN (FROM known) THEN padded
                   WHEN cut IN (FROM known) AND padded NOT IN (FROM known) THEN cut END AS watershed
    FROM bookings
)
SELECT min(record_id) AS Record_ID, watershed AS ID_HUC8, applied_year AS Year, arg_min(name, record_id) AS Practice_Name,
       applied_amount_total AS Amount, count(*) AS Bookings
FROM placed
WHERE watershed IS NOT NULL AND name <> '' AND applied_year IS NOT NULL AND applied_amount_total IS NOT NULL
GROUP BY lower(name), code, watershed, applied_year, applied_amount_total
