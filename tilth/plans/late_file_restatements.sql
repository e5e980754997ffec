-- Panel acres fed by export files that landed after files produced later, without and with those files (DuckDB).
WITH rows AS (
    SELECT 'cover' AS practice, export_file, exported_at, huc8, year, trim(crop) AS crop, area_acres,
           CASE WHEN trim(winter_cover) = 'Cover Crop' THEN 'Acres_Cover_Crop' END AS measure
    FROM cover_export_rows
    UNION ALL
    SELECT 'tillage', export_file, exported_at, huc8, year, trim(crop), area_acres,
           CASE WHEN contains(tillage_method, '50%') THEN 'Acres_Conservation_Tillage'
                WHEN trim(tillage_method) = 'Conservation Tillage (>30% Residue)' THEN 'Acres_Conservation_Tillage'
                WHEN trim(tillage_method) = 'Conventional Tillage (<15% Residue)' THEN 'Acres_Conventional_Tillage'
                WHEN trim(tillage_method) = 'Reduced Tillage (15-30% Residue)' THEN 'Acres_Reduced_Tillage'
                ELSE 'Acres_NA' END
    FROM tillage_export_rows
), files AS (
    SELECT practice, export_file, max(exported_at) AS exported,
           (SELECT min(landed_at) FROM export_arrivals WHERE file_name = export_file) AS landed
    FROM rows
    GROUP BY practice, export_file
), late AS (
    SELECT practice, export_file
    FROM files f
    WHERE EXISTS (SELECT 1 FROM files g WHERE g.practice = f.practice AND g.landed < f.landed AND g.exported > f.exported)
), cells AS (
    SELECT huc8, year, CASE WHEN crop = 'Small Grain' THEN 'Other' ELSE crop END AS crop, measure,
           (practice, export_file) IN (SELECT (practice, export_file) FROM late) AS is_late,
           TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS area
    FROM rows
    WHERE measure IS NOT NULL
)
SELECT huc8 AS ID_HUC8, year AS Year, crop AS Crop, measure AS Measure,
       CASE WHEN count(*) FILTER (NOT is_late AND area IS NULL) = 0 THEN sum(area) FILTER (NOT is_late) END AS Acres_Before,
       CASE WHEN count(*) FILTER (area IS NULL) = 0 THEN sum(area) END AS Acres_After
FROM cells
GROUP BY ALL
HAVING bool_or(is_late)
