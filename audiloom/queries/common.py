"""Intermediate results shared across queries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from audiloom.functions.codes import joined
from audiloom.operators.audiences import evaluation_day, rule_matches
from audiloom.operators.dictionary import build_dictionary
from audiloom.operators.profiles import build_profiles
from audiloom.operators.rules import active_rules
from audiloom.operators.signals import exposed_signals, read_source_codes
from audiloom.sources.inputs import Inputs
from audiloom.sources.scratch import materialize, new_scratch_path
from audiloom.sources.warehouse import Warehouse

RUN_DATE = "20230801"
EXAMPLE_WORDS = ("벨로쥰", "카르뉴프", "Zorvelk", "D'Quenzo", "100%퓨렌")


def holdings_for_runs(inputs: Inputs, *run_dates: str) -> DataFrame:
    """Return the exposed signals for one or more run dates, before aggregation into device profiles."""
    return exposed_signals(
        read_source_codes(inputs, *run_dates), build_dictionary(inputs)
    )


def profiles_for_run(
    inputs: Inputs, run_date: str, codes: Iterable[str] | None = None
) -> DataFrame:
    """Build a run date's profiles, excluding audiences. Pass `codes` to drop all other codes before the shuffle."""
    dictionary = build_dictionary(inputs)
    if codes is not None:
        dictionary = dictionary.filter(col("new_code").isin(*codes))
    return build_profiles(inputs, dictionary, run_date)


def dictionary_for_rules(inputs: Inputs, rules: DataFrame) -> DataFrame:
    """Return the dictionary entries referenced by the given code-list rules. Other codes cannot affect matching."""
    rule_codes = rules.select(explode("segment_list").alias("new_code"))
    return build_dictionary(inputs).join(rule_codes, "new_code", "left_semi")


def profiles_for_rules(inputs: Inputs, rules: DataFrame, run_date: str) -> DataFrame:
    """Build the profiles for a run's evaluation day, restricted to the codes referenced by `rules`."""
    return build_profiles(
        inputs, dictionary_for_rules(inputs, rules), evaluation_day(run_date)
    )


def materialized_profiles_for_run(inputs: Inputs, run_date: str) -> DataFrame:
    """Materialize `profiles_for_run` for operators that read the profiles more than once."""
    return materialize(profiles_for_run(inputs, run_date), "profiles")


def members_for_run(inputs: Inputs, run_date: str) -> DataFrame:
    """Return the distinct memberships for a run date, computed from profiles that exclude audiences."""
    return matches_for_run(inputs, run_date).distinct()


def matches_for_run(inputs: Inputs, run_date: str) -> DataFrame:
    """Return the rows of `members_for_run` before deduplication."""
    profiles = profiles_for_rules(
        inputs, active_rules(inputs["segment_rules"], run_date), run_date
    )
    matches, _ = rule_matches(inputs, profiles, run_date)
    return matches


def active_audiences(inputs: Inputs, run_date: str) -> DataFrame:
    """Return the `custom_segment` of each active code-list or query rule row."""
    code_rules, query_rules = (
        active_rules(inputs[name], run_date)
        for name in ("segment_rules", "query_rules")
    )
    return code_rules.select("custom_segment").union(
        query_rules.select("custom_segment")
    )


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared checkpoint directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def with_joined_segments(df: DataFrame) -> DataFrame:
    """Replace the `segment_list` array with a delimited string column named `segments`."""
    return df.withColumn("segment_list", joined(col("segment_list"))).withColumnRenamed(
        "segment_list", "segments"
    )
