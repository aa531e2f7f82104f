"""The target taxonomy: interest, demographic and hidden segments, named `family_topic > ... > leaf`."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    lower,
    replace,
    substring_index,
    trim,
    when,
)

from audiloom.operators.entries import (
    EXPOSED,
    HIDDEN,
    TARGET_NAMESPACE,
    to_dictionary_entries,
)

# Lowercase segment families that identify test entries.
TEST_FAMILIES = ("test", "테스트")


@dataclass(frozen=True)
class TargetPolicy:
    """Controls which target segments are included in the dictionary and which are visible to advertisers."""

    # Segment families hidden from advertisers (purchase grades, consumer propensity), and the exposed target types.
    hidden_families: tuple[str, ...] = ("RFM", "소비자성향")
    interest_types: tuple[str, ...] = ("APCv2", "IC")
    demographic_types: tuple[str, ...] = ("DEMO_GENDER", "DEMO_AGE")
    demographic_marker: str = "New"
    case_sensitive: bool = False

    def is_hidden(self) -> Column:
        return self._is_among(_name_prefix(), self.hidden_families)

    def is_interest(self) -> Column:
        return self._is_among(col("target_type"), self.interest_types)

    def is_demographic(self) -> Column:
        """Match only current-generation demographic segments, whose names contain `demographic_marker`."""
        has_marker = self._folded(col("name")).contains(
            self._folded(lit(self.demographic_marker))
        )
        return self._is_among(col("target_type"), self.demographic_types) & has_marker

    def _is_among(self, column: Column, values: Iterable[str]) -> Column:
        return self._folded(column).isin(
            [value if self.case_sensitive else value.lower() for value in values]
        )

    def _folded(self, column: Column) -> Column:
        return column if self.case_sensitive else lower(column)


def select_targets(
    targets: DataFrame, policy: TargetPolicy = TargetPolicy()
) -> DataFrame:
    """Return the target rows to include in the dictionary, flagged `hidden`, `exposed` or both."""
    flags = {
        "hidden": policy.is_hidden(),
        "exposed": policy.is_interest() | policy.is_demographic(),
    }
    flagged_df = targets.withColumns(
        {name: coalesce(flag, lit(False)) for name, flag in flags.items()}
    )
    return flagged_df.filter(col("hidden") | col("exposed"))


def target_entries(
    targets: DataFrame, policy: TargetPolicy = TargetPolicy()
) -> DataFrame:
    """Build dictionary entries in one taxonomy scan. A row that is both hidden and exposed produces two entries."""
    exposures = array(when(col("hidden"), HIDDEN), when(col("exposed"), EXPOSED))
    exploded_df = select_targets(targets, policy).withColumn(
        "exposure", explode(exposures)
    )
    return to_dictionary_entries(
        exploded_df.filter(col("exposure").isNotNull()),
        TARGET_NAMESPACE,
        old_code=col("tsegment_cd"),
        new_code=col("tsegment_cd"),
        label=col("description"),
        description=lit(""),
        exposure=col("exposure"),
    )


def split_segment_names(
    targets: DataFrame, policy: TargetPolicy = TargetPolicy()
) -> DataFrame:
    """Parse each hidden segment's name into its top level, leaf and keyword."""
    top_level = substring_index(_compact_name(), ">", 1)
    leaf = trim(replace(substring_index("name", " > ", -1), lit("-"), lit("")))
    return targets.filter(policy.is_hidden()).select(
        "tsegment_cd",
        top_level.alias("depth1"),
        leaf.alias("depth2"),
        substring_index(top_level, "_", -1).alias("keyword"),
    )


def segment_families(
    targets: DataFrame, excluded: Iterable[str] = TEST_FAMILIES
) -> DataFrame:
    """Return segment families deduplicated case-insensitively, keeping the spelling that sorts first."""
    family = substring_index(_name_prefix(), ">", 1)
    df = targets.filter(
        col("name").isNotNull()
        & ~lower(_name_prefix()).isin([name.lower() for name in excluded])
    )
    return df.groupBy(lower(family)).agg(F.min(family).alias("name")).select("name")


def _compact_name() -> Column:
    return replace(col("name"), lit(" "), lit(""))


def _name_prefix() -> Column:
    return substring_index(_compact_name(), "_", 1)
