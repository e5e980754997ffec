-- State panel built from the district rollups (DuckDB).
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
stage1_til AS (
    SELECT state, year, label, crd,
           CASE WHEN count(a) = count(*) THEN sum(a) END AS a, CASE WHEN count(t) = count(*) THEN avg(t) END AS t, CASE WHEN count(p) = count(*) THEN sum(p) END AS p
    FROM (
        SELECT state, year, trim(tillage_method) AS label, trim(crd_name) AS crd,
               TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS a, TRY_CAST(replace(NULLIF(regexp_extract(lod_map_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS t, TRY_CAST(replace(NULLIF(regexp_extract(pct_of_row_crop_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS p
        FROM district_tillage_rows
        
    ) r
    GROUP BY state, year, label, crd
), til AS (
    SELECT state, year, label,
           CASE WHEN count(a) = count(*) THEN sum(a) END AS A, CASE WHEN count(t * p / 100) = count(*) THEN sum(t * p / 100) END AS E, CASE WHEN count(t) = count(*) THEN sum(t) END AS T
    FROM stage1_til
    GROUP BY state, year, label
),
classes AS (
    SELECT state, year, CASE WHEN (CASE WHEN contains(label, '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE label END) IN ('Conventional Tillage (<15% Residue)', 'Reduced Tillage (15-30% Residue)', 'Conservation Tillage (>30% Residue)') THEN (CASE WHEN contains(label, '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE label END) END AS class,
           CASE WHEN count(A) = count(*) THEN sum(A * 1000000.0) END AS acres
    FROM til
    GROUP BY state, year, CASE WHEN (CASE WHEN contains(label, '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE label END) IN ('Conventional Tillage (<15% Residue)', 'Reduced Tillage (15-30% Residue)', 'Conservation Tillage (>30% Residue)') THEN (CASE WHEN contains(label, '50%') THEN 'Conservation Tillage (>30% Residue)' ELSE label END) END
), wide AS (
    SELECT state, year,
           max(acres) FILTER (WHERE class = 'Conventional Tillage (<15% Residue)') AS Acres_Conventional_Tillage,
           max(acres) FILTER (WHERE class = 'Reduced Tillage (15-30% Residue)') AS Acres_Reduced_Tillage,
           max(acres) FILTER (WHERE class = 'Conservation Tillage (>30% Residue)') AS Acres_Conservation_Tillage
    FROM classes
    GROUP BY state, year
)
SELECT coalesce(c.state, w.state) AS State, coalesce(c.year, w.year) AS Year,
       c.A * 1000000.0 AS Acres_Cover_Crop,
       w.Acres_Conventional_Tillage, w.Acres_Reduced_Tillage, w.Acres_Conservation_Tillage
FROM cov c
FULL JOIN wide w ON c.state IS NOT DISTINCT FROM w.state AND c.year IS NOT DISTINCT FROM w.year
ORDER BY State NULLS LAST, Year NULLS LAST
