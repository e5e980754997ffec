-- Parsed measures of every watershed tillage export row (DuckDB).
SELECT export_file AS Export_File, line_no AS Line_No,
       TRY_CAST(replace(NULLIF(regexp_extract(area_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS Area_Acres,
       TRY_CAST(replace(NULLIF(regexp_extract(lod_map_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS LOD_Map_Acres,
       TRY_CAST(replace(NULLIF(regexp_extract(pct_of_row_crop_acres, '-?(?:\d[\d,]*(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?'), ''), ',', '') AS DOUBLE) AS Pct_of_Row_Crop_Acres
FROM tillage_export_rows
