-- Yearly adoption shares per watershed and practice, missing years on the line between their neighbours (DuckDB).
WITH rows AS (
    SELECT huc8, 'Cover Crop' AS practice, year, TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area, TRY_CAST(replace(NULLIF(regexp_extract(lod_map_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) * 1000000.0 AS total
    FROM cover_export_rows
    WHERE trim(winter_cover) = 'Cover Crop'
    UNION ALL
    SELECT huc8, 'Conservation Tillage', year, TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE), TRY_CAST(replace(NULLIF(regexp_extract(lod_map_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) * 1000000.0
    FROM tillage_export_rows
    WHERE contains(tillage_method, '50%') OR trim(tillage_method) = 'Conservation Tillage (>30% Residue)'
), shares AS (
    SELECT huc8, practice, year,
           CASE WHEN count(area) = count(*) THEN sum(area) END / NULLIF(CASE WHEN count(total) = count(*) THEN avg(total) END, 0) * 100 AS share
    FROM rows
    GROUP BY huc8, practice, year
), known AS (
    SELECT *, lead(year) OVER w AS next_year, lead(share) OVER w AS next_share
    FROM shares
    WHERE share IS NOT NULL AND year IS NOT NULL
    WINDOW w AS (PARTITION BY huc8, practice ORDER BY year)
)
SELECT huc8 AS ID_HUC8, practice AS Practice, CAST(each AS INTEGER) AS Year,
       CASE WHEN each = year THEN share ELSE share + (next_share - share) / (next_year - year) * (each - year) END AS Percent,
       each <> year AS Filled
FROM known, unnest(range(year, coalesce(next_year, year + 1))) AS years(each)
