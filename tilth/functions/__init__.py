"""Column expressions shared by all jobs; each returns a native Spark Column."""

from tilth.functions.codes import code_prefix, has_digit_length, huc8_of_huc12, region_of_huc8
from tilth.functions.labels import (
    CLASS_COLUMNS,
    CONSERVATION,
    CONVENTIONAL,
    COVER_CROP,
    REDUCED,
    TILLAGE_LEVELS,
    class_column_name,
    clean_text,
    level_rank,
    merge_crop,
    tillage_class,
)
from tilth.functions.measures import (
    MILLION,
    amount_from_percent,
    parse_number,
    percent_of,
    round2,
    strict_mean,
    strict_sum,
)

__all__ = [
    "CLASS_COLUMNS",
    "CONSERVATION",
    "CONVENTIONAL",
    "COVER_CROP",
    "MILLION",
    "REDUCED",
    "TILLAGE_LEVELS",
    "amount_from_percent",
    "class_column_name",
    "clean_text",
    "code_prefix",
    "has_digit_length",
    "huc8_of_huc12",
    "level_rank",
    "merge_crop",
    "parse_number",
    "percent_of",
    "region_of_huc8",
    "round2",
    "strict_mean",
    "strict_sum",
    "tillage_class",
]
