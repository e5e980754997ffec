-- Measure values that are present but hold no number (DuckDB).
WITH cells AS (
    SELECT 'cover' AS Source, export_file AS Export_File, line_no AS Line_No, 'area_acres' AS "Column", area_acres AS Value FROM cover_export_rows
    UNION ALL SELECT 'cover', export_file, line_no, 'lod_map_acres', lod_map_acres FROM cover_export_rows
    UNION ALL SELECT 'cover', export_file, line_no, 'pct_of_row_crop_acres', pct_of_row_crop_acres FROM cover_export_rows
    UNION ALL SELECT 'tillage' AS Source, export_file AS Export_File, line_no AS Line_No, 'area_acres' AS "Column", area_acres AS Value FROM tillage_export_rows
    UNION ALL SELECT 'tillage', export_file, line_no, 'lod_map_acres', lod_map_acres FROM tillage_export_rows
    UNION ALL SELECT 'tillage', export_file, line_no, 'pct_of_row_crop_acres', pct_of_row_crop_acres FROM tillage_export_rows
)
SELECT Source, Export_File, Line_No, "Column", Value
FROM cells
WHERE Value IS NOT NULL AND trim(Value) <> '' AND trim(Value) <> 'NA'
  AND TRY_CAST(replace(NULLIF(regexp_extract(Value, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) IS NULL
