-- State tillage acres and share per year and source label from district rows, two ways (DuckDB).
WITH stage1 AS (
    SELECT state, year, label, crd,
           CASE WHEN count(a) = count(*) THEN sum(a) END AS a, CASE WHEN count(t) = count(*) THEN avg(t) END AS t, CASE WHEN count(p) = count(*) THEN sum(p) END AS p
    FROM (
        SELECT state, year, trim(tillage_method) AS label, trim(crd_name) AS crd,
               TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS a, TRY_CAST(replace(NULLIF(regexp_extract(lod_map_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS t, TRY_CAST(replace(NULLIF(regexp_extract(pct_of_row_crop_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS p
        FROM district_tillage_rows
        
    ) r
    GROUP BY state, year, label, crd
), stage2 AS (
    SELECT state, year, label,
           CASE WHEN count(a) = count(*) THEN sum(a) END AS A, CASE WHEN count(t * p / 100) = count(*) THEN sum(t * p / 100) END AS E, CASE WHEN count(t) = count(*) THEN sum(t) END AS T
    FROM stage1
    GROUP BY state, year, label
)
SELECT state AS State, year AS Year, label AS Tillage_Method,
       A * 1000000.0 AS Tillage_Acres,
       E * 1000000.0 AS Tillage_Acres_estimated,
       T * 1000000.0 AS Row_Crop_Acres,
       round_even(A / NULLIF(T, 0) * 100 * 100, 0) / 100 AS Tillage_Percent,
       round_even(E / NULLIF(T, 0) * 100 * 100, 0) / 100 AS Tillage_Percent_estimated
FROM stage2
ORDER BY State NULLS LAST, Year NULLS LAST, Tillage_Method NULLS LAST
