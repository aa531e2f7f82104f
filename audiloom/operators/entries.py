"""Constants and helpers for building dictionary entries.

An entry maps a taxonomy's own `old_code`, within the namespace `table_name`, to a global `new_code`.
The `segment` column holds its label. Only exposed codes are included in profiles.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from audiloom.sources.schemas import ENTRY_COLUMNS

TARGET_NAMESPACE = "target"
CATEGORY_NAMESPACE = "category"
GEO_NAMESPACE = "geo"
CARRIER_NAMESPACE = "carrier"

EXPOSED = "yes"
HIDDEN = "no"


def is_exposed() -> Column:
    """Return whether `exposure` equals `EXPOSED`. Any other value, including null, is treated as hidden."""
    return col("exposure").eqNullSafe(EXPOSED)


def to_dictionary_entries(
    taxonomy: DataFrame,
    namespace: str,
    *,
    old_code: Column,
    new_code: Column,
    label: Column,
    description: Column,
    exposure: Column | str = EXPOSED,
) -> DataFrame:
    """Convert each taxonomy row to a dictionary entry, casting codes to strings and preserving nulls."""
    codes = old_code.cast("string"), new_code.cast("string")
    return taxonomy.select(
        *codes, label, lit(namespace), description, lit(exposure)
    ).toDF(*ENTRY_COLUMNS)


def build_hierarchy_path(*levels: Column) -> Column:
    """Concatenate hierarchy level names with '>', returning null if any level is null."""
    return concat(
        levels[0], *(part for level in levels[1:] for part in (lit(">"), level))
    )
