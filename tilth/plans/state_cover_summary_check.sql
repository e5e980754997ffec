-- Cover-crop share computed from districts against the published share (DuckDB).
WITH stage1_cov AS (
    SELECT state, year, label, crd,
           CASE WHEN count(a) = count(*) THEN sum(a) END AS a, CASE WHEN count(t) = count(*) THEN avg(t) END AS t, CASE WHEN count(p) = count(*) THEN sum(p) END AS p
    FROM (
        SELECT state, year, trim(winter_cover) AS label, trim(crd_name) AS crd,
               TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS a, TRY_CAST(replace(NULLIF(regexp_extract(lod_map_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS t, TRY_CAST(replace(NULLIF(regexp_extract(pct_of_crop_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS p
        FROM district_cover_rows
        WHERE trim(winter_cover) = 'Cover Crop'
    ) r
    GROUP BY state, year, label, crd
), cov AS (
    SELECT state, year, label,
           CASE WHEN count(a) = count(*) THEN sum(a) END AS A, CASE WHEN count(t * p / 100) = count(*) THEN sum(t * p / 100) END AS E, CASE WHEN count(t) = count(*) THEN sum(t) END AS T
    FROM stage1_cov
    GROUP BY state, year, label
),
published AS (
    SELECT state, year, TRY_CAST(replace(NULLIF(regexp_extract(cover_crop_percent, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS pct
    FROM state_cover_summary
    WHERE trim(winter_cover) = 'Cover Crop'
)
SELECT c.state AS State, c.year AS Year,
       round_even(c.A / NULLIF(c.T, 0) * 100 * 100, 0) / 100 AS Computed_Percent,
       p.pct AS Published_Percent,
       round_even(c.A / NULLIF(c.T, 0) * 100 * 100, 0) / 100 - p.pct AS Difference
FROM cov c
LEFT JOIN published p ON c.state IS NOT DISTINCT FROM p.state AND c.year IS NOT DISTINCT FROM p.year
ORDER BY State NULLS LAST, Year NULLS LAST
