"""Code-list rules, which define audiences as the devices that have any or all of a list of segment codes."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    arrays_overlap,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    lit,
    md5,
    reverse,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from audiloom.functions.codes import sorted_distinct_codes, contains_all, string_array
from audiloom.operators.frames import SaltedSide, fits_broadcast
from audiloom.sources.scratch import materialize

# The `stat` value for active rules, and the `segment_sign` values for all-of and any-of rules.
ACTIVE = "use"
ALL_OF = "and"
ANY_OF = "or"

HOLDERS_PER_SLICE = 100_000
# Code lists sampled to estimate frequency, and the number of top codes ranked. Both affect performance only.
PROFILE_SAMPLE_SIZE = 10_000
MAX_RANKED_CODES = 1000


def active_rules(rules: DataFrame, as_of: str | None = None) -> DataFrame:
    """Filter either rule table to active rows with a non-empty audience code, dated on or before `as_of`.

    Rows are evaluated independently: a later inactive row does not override an earlier active one.
    """
    active = rules.filter((col("stat") == ACTIVE) & (col("custom_segment") != ""))
    return active if as_of is None else active.filter(col("day") <= as_of)


def needs_all() -> Column:
    """Return whether a rule row is all-of. Any other `segment_sign`, including 'AND' and null, means any-of."""
    return col("segment_sign").eqNullSafe(ALL_OF)


def rule_definitions(rules: DataFrame) -> DataFrame:
    """Return distinct (custom_segment, needs_all, codes), the columns needed to evaluate each rule."""
    codes = sorted_distinct_codes(col("segment_list")).alias("codes")
    return rules.select(
        "custom_segment", needs_all().alias("needs_all"), codes
    ).distinct()


def rule_codes(rules: DataFrame) -> DataFrame:
    """Return distinct (custom_segment, segment) for the codes referenced by each audience's rules."""
    exploded = rules.select("custom_segment", explode("segment_list").alias("segment"))
    return exploded.filter(col("segment").isNotNull()).distinct()


def match_any(profiles: DataFrame, codes: Iterable[str | None]) -> DataFrame:
    """Return profiles with at least one of the codes, adding the number of matching codes as `matched`."""
    match_count = size(
        array_intersect("segment_list", string_array(_deduplicate_codes(codes)))
    ).cast("bigint")
    return profiles.withColumn("matched", match_count).filter(col("matched") > 0)


def match_all(profiles: DataFrame, codes: Iterable[str | None]) -> DataFrame:
    """Return profiles with all of the codes. An empty code list matches no profiles."""
    required = _deduplicate_codes(codes)
    return profiles.filter(
        contains_all(col("segment_list"), string_array(required))
        if required
        else lit(False)
    )


def campaign_targets(
    profiles: DataFrame,
    required: Iterable[str] = (),
    alternatives: Iterable[str] = (),
    excluded: Iterable[str] = (),
    suppressed: DataFrame | None = None,
) -> DataFrame:
    """Return profiles with all `required` codes, at least one of `alternatives` (if given) and no `excluded` codes.

    Devices whose `scode` appears in `suppressed` are filtered out.
    """
    segments = col("segment_list")
    targets = profiles.filter(
        contains_all(segments, string_array(_deduplicate_codes(required)))
        & ~arrays_overlap(segments, string_array(_deduplicate_codes(excluded)))
    )
    if alternative_codes := _deduplicate_codes(alternatives):
        targets = targets.filter(
            arrays_overlap(segments, string_array(alternative_codes))
        )
    if suppressed is not None:
        targets = targets.join(
            suppressed.select("scode").distinct(), "scode", "left_anti"
        )
    return targets


def build_trigger_index(
    rules: DataFrame, stored_profiles: DataFrame | None = None
) -> DataFrame:
    """Build an inverted index of (custom_segment, trigger, needed), where `trigger` is the join key to profiles.

    Any-of rules are indexed by every code. All-of rules are indexed by their rarest code and list all in `needed`.
    Code frequency is estimated from a sample of `stored_profiles`, or from the rules if no profiles are given.
    """
    frequent_codes = col("common")
    rarest_first = concat(
        array_except("codes", frequent_codes),
        reverse(array_intersect(frequent_codes, "codes")),
    )
    triggers = when(col("needs_all"), F.slice(rarest_first, 1, 1)).otherwise(
        col("codes")
    )
    frequency_source = rules if stored_profiles is None else stored_profiles
    definitions = rule_definitions(rules).withColumn(
        "common", _most_frequent_codes(frequency_source)
    )
    required_codes = when(col("needs_all"), col("codes"))
    return definitions.select(
        "custom_segment",
        explode(triggers).alias("trigger"),
        required_codes.alias("needed"),
    )


class RuleMatcher:
    """Evaluates any number of code-list rules in one scan of the profiles.

    If the index from `build_trigger_index` is small enough to broadcast, rules are looked up and checked per profile
    row without a shuffle. Otherwise, rules and profiles are exploded and joined on code, salting frequent codes to
    reduce skew, and matches are counted per rule. Each version of an audience's rule is evaluated independently.
    """

    def __init__(self, rules: DataFrame, stored_profiles: DataFrame | None = None):
        self._rules = rule_definitions(rules)
        index = materialize(build_trigger_index(rules, stored_profiles), "rule-index")
        self._index = broadcast(index) if fits_broadcast(index) else None

    def matches(self, profiles: DataFrame) -> DataFrame:
        """Return each matching `custom_segment` with all profile columns except `segment_list`.

        Those columns must uniquely identify a profile. The result may contain duplicates.
        """
        if self._index is None:
            return self._matches_by_counting(profiles)
        candidates = profiles.withColumn("trigger", explode("segment_list")).join(
            self._index, "trigger"
        )
        is_match = col("needed").isNull() | contains_all(
            col("segment_list"), col("needed")
        )
        return candidates.filter(is_match).drop("trigger", "needed", "segment_list")

    def _matches_by_counting(self, profiles: DataFrame) -> DataFrame:
        key_columns = [name for name in profiles.columns if name != "segment_list"]
        exploded_profiles = profiles.select(
            *key_columns, explode(array_distinct("segment_list")).alias("code")
        )
        requirements = self._rules.select(
            "custom_segment",
            when(col("needs_all"), unhex(md5(to_json("codes")))).alias("version"),
            when(col("needs_all"), size("codes")).otherwise(1).alias("needed"),
            "codes",
        )
        exploded_rules = requirements.withColumn("code", explode("codes")).drop("codes")
        code_matches = SaltedSide(
            exploded_profiles, "code", "scode", HOLDERS_PER_SLICE
        ).join(exploded_rules)
        match_counts = code_matches.groupBy(
            *key_columns, "custom_segment", "version", "needed"
        ).count()
        return match_counts.filter(col("count") >= col("needed")).select(
            *key_columns, "custom_segment"
        )


def code_rule_members(profiles: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate the rules against one day of profiles and return distinct (scode, custom_segment, scode_type)."""
    return (
        RuleMatcher(rules)
        .matches(profiles)
        .select("scode", "custom_segment", "scode_type")
        .distinct()
    )


def _most_frequent_codes(df: DataFrame) -> Column:
    """Return the top codes by descending frequency. The scan stops after `PROFILE_SAMPLE_SIZE` rows."""
    sample = df.select("segment_list").coalesce(1).limit(PROFILE_SAMPLE_SIZE)
    counts = (
        sample.select(explode(sorted_distinct_codes(col("segment_list"))).alias("code"))
        .groupBy("code")
        .count()
    )
    ranked = sort_array(collect_list(struct("count", "code")), asc=False)
    return counts.agg(F.slice(ranked["code"], 1, MAX_RANKED_CODES)).scalar()


def _deduplicate_codes(codes: Iterable[str | None]) -> list[str]:
    return sorted(set(codes) - {None})
