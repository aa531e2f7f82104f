"""The region hierarchy: province (`r1`), city (`r2`) and town (`r3`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, explode, lit, rtrim, when

from audiloom.functions.codes import string_array
from audiloom.operators.entries import (
    GEO_NAMESPACE,
    to_dictionary_entries,
    build_hierarchy_path,
)

# Code prefixes for home and work regions, and the legend appended to entry descriptions.
HOME_PREFIX = "h"
WORK_PREFIX = "w"
PREFIX_LEGEND = " (prefix h = Home address, prefix w = work address)"

MISSING_LEVEL = "-"
LEVEL_COLUMNS = ("r1", "r2", "r3")


def level_name(column: str) -> Column:
    """Return the region name at one level, or null if it is missing. Hyphens within a name are preserved."""
    return when(~col(column).isin("", MISSING_LEVEL), col(column))


def clean_regions(regions: DataFrame) -> DataFrame:
    """Return (admin_code, name, path), naming each region after its deepest populated level.

    Trailing missing levels are trimmed from the path; intermediate ones are left empty, as in 'A>>C'.
    """
    levels = [
        when(col(column) == MISSING_LEVEL, "").otherwise(col(column))
        for column in LEVEL_COLUMNS
    ]
    return regions.select(
        "admin_code",
        coalesce(*map(level_name, reversed(LEVEL_COLUMNS))).alias("name"),
        rtrim(build_hierarchy_path(*levels), lit(">")).alias("path"),
    )


def with_role_codes(regions: DataFrame) -> DataFrame:
    """Explode each region into home and work rows, with the prefix as `role` and the global code as `segment`."""
    region_roles = regions.withColumn(
        "role", explode(string_array([HOME_PREFIX, WORK_PREFIX]))
    )
    return region_roles.withColumn("segment", concat("role", "admin_code"))


def geo_entries(regions: DataFrame) -> DataFrame:
    """Build home and work dictionary entries for every region."""
    return to_dictionary_entries(
        with_role_codes(clean_regions(regions)),
        GEO_NAMESPACE,
        old_code=col("admin_code"),
        new_code=col("segment"),
        label=col("name"),
        description=concat("path", lit(PREFIX_LEGEND)),
    )
