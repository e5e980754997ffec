-- Corn and bean acres and share under each high-residue tillage label (DuckDB).
WITH r AS (
    SELECT huc8,
           CASE WHEN trim(crop) = 'Small Grain' THEN 'Other' ELSE trim(crop) END AS crop,
           trim(tillage_method) AS label,
           year,
           TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area,
           TRY_CAST(replace(NULLIF(regexp_extract(lod_map_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) * 1000000.0 AS total,
           TRY_CAST(replace(NULLIF(regexp_extract(pct_of_row_crop_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS pct
    FROM tillage_export_rows
), base AS (
    SELECT huc8, crop, label, year,
           CASE WHEN count(area) = count(*) THEN sum(area) END AS area,
           CASE WHEN count(total) = count(*) THEN avg(total) END AS total,
           CASE WHEN count(pct) = count(*) THEN sum(pct) END AS pct
    FROM r
    GROUP BY huc8, crop, label, year
), g AS (
    SELECT huc8, label, year,
           CASE WHEN count(area) = count(*) THEN sum(area) END AS area,
           CASE WHEN count(total) = count(*) THEN avg(total) END AS total,
           CASE WHEN count(pct) = count(*) THEN sum(pct) END AS pct
    FROM base
    WHERE crop IN ('Corn', 'Bean')
    GROUP BY huc8, label, year
)
SELECT huc8 AS Huc8, label AS Tillage_Method, year AS Year,
       area AS Area_Acres, total AS LOD_Map_Acres, pct AS Pct_of_Row_Crop_Acres,
       area / NULLIF(total, 0) * 100 AS Pct_of_Row_Crop_Acres_estimated
FROM g
WHERE contains(label, '50')
ORDER BY Huc8 NULLS LAST, Year NULLS LAST, Tillage_Method NULLS LAST
