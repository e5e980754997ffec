"""Category rules: crop merge, tillage residue classes and class column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tilth.functions.whitespace import strip

COVER_CROP = "Cover Crop"
SMALL_GRAIN = "Small Grain"
OTHER_CROP = "Other"

# The three residue classes, in report order.
CONVENTIONAL = "Conventional Tillage (<15% Residue)"
REDUCED = "Reduced Tillage (15-30% Residue)"
CONSERVATION = "Conservation Tillage (>30% Residue)"
TILLAGE_LEVELS = (CONVENTIONAL, REDUCED, CONSERVATION)

# A source label containing this text is a high-residue label and joins the
# conservation class.
HIGH_RESIDUE_MARK = "50%"

# Wide-table column names of the classes ("Acres_" + first two words).
CLASS_COLUMNS = {
    CONVENTIONAL: "Acres_Conventional_Tillage",
    REDUCED: "Acres_Reduced_Tillage",
    CONSERVATION: "Acres_Conservation_Tillage",
}
NULL_CLASS_COLUMN = "Acres_NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Text trimmed of surrounding white space, case kept."""
    return strip(_col(c))


def merge_crop(crop: Column | str) -> Column:
    """``Small Grain`` becomes ``Other``; every other value (and null) stays."""
    crop = _col(crop)
    return F.when(crop == SMALL_GRAIN, F.lit(OTHER_CROP)).otherwise(crop)


def tillage_class(label: Column | str) -> Column:
    """Residue class of a tillage label, or null outside the three classes.

    A label containing ``50%`` (case-sensitive) is conservation tillage; a label
    equal to one of the three class names keeps it; anything else is null.
    """
    label = _col(label)
    merged = F.when(label.contains(HIGH_RESIDUE_MARK), F.lit(CONSERVATION)).otherwise(label)
    return F.when(merged.isin(*TILLAGE_LEVELS), merged)


def level_rank(cls: Column | str) -> Column:
    """Sort rank of a class in report order; null for the null class."""
    return F.array_position(F.array(*[F.lit(v) for v in TILLAGE_LEVELS]), _col(cls))


def class_column_name(cls: Column | str) -> Column:
    """``Acres_`` plus the first two words of the class joined by ``_``.

    A null class gives ``Acres_NA``; a class of fewer than two words also gives
    ``Acres_NA``, as there are no two leading words to take.
    """
    cls = _col(cls)
    words = F.split(cls, " ")
    two = F.when(F.size(words) >= 2, F.concat_ws("_", words[0], words[1]))
    return F.concat(F.lit("Acres_"), F.coalesce(two, F.lit("NA")))
