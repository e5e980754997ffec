-- Correlation of paid amounts with acres observed zero to three years later, per region and lag (DuckDB).
WITH observed AS (
    SELECT huc8, year, CASE WHEN count(area) = count(*) THEN sum(area) END AS seen
    FROM (SELECT huc8, year, TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area FROM cover_export_rows WHERE trim(winter_cover) = 'Cover Crop')
    WHERE year BETWEEN 2012 AND 2017
    GROUP BY huc8, year
), cost AS (
    SELECT substr(huc12_code, 1, 8) AS huc8, applied_year AS year,
           CASE WHEN count(applied_amount_total) = count(*) THEN sum(applied_amount_total) END AS paid
    FROM cost_share_ledger
    WHERE contains(practice_name, 'Cover Crop') AND applied_year BETWEEN 2012 AND 2017
    GROUP BY ALL
), own AS (
    SELECT o.huc8, o.year - c.year AS lag, count(*) AS pairs, corr(paid, seen) AS r
    FROM observed o JOIN cost c ON o.huc8 IS NOT DISTINCT FROM c.huc8 AND o.year - c.year BETWEEN 0 AND 3
    WHERE seen IS NOT NULL AND paid IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3 AND min(paid) < max(paid) AND min(seen) < max(seen)
)
SELECT region AS Region, CAST(lag AS INTEGER) AS Lag_Years, count(*) AS Watersheds, CAST(sum(pairs) AS BIGINT) AS Pairs, sum(r * pairs) / sum(pairs) AS Correlation
FROM (SELECT *, substr(huc8, 1, 4) AS region FROM own UNION ALL SELECT *, 'All' FROM own)
GROUP BY region, lag
