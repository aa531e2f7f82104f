"""Build audience memberships, distinct (scode, custom_segment, scode_type) rows, from code-list and query rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from audiloom.functions.codes import collect_codes
from audiloom.functions.days import shift_day
from audiloom.functions.identity import is_eligible
from audiloom.operators.rules import RuleMatcher, active_rules
from audiloom.operators.stored_queries import QueryRuleRun, RuleOutcome, run_query_rules
from audiloom.sources.inputs import Inputs


def evaluation_day(run_date: str) -> str:
    """Return the date of the profiles and events that rules read: the latest day guaranteed to be complete."""
    return shift_day(run_date, -2)


def membership_day(run_date: str) -> str:
    """Return the partition date for a run's memberships, matching the activity merged with them into profiles."""
    return shift_day(run_date, -1)


def run_active_queries(inputs: Inputs, run_date: str) -> QueryRuleRun:
    """Run the query rules that are active on the run date."""
    return run_query_rules(
        active_rules(inputs["query_rules"], run_date), inputs, evaluation_day(run_date)
    )


def build_memberships(
    inputs: Inputs, profiles: DataFrame | None, run_date: str
) -> tuple[DataFrame, list[RuleOutcome]]:
    """Return deduplicated memberships for all active rules, along with the rejected query rules.

    `profiles` is the stored snapshot for the evaluation day, or None if that day is missing. In that case,
    code-list rules cannot match any device, so they are not indexed.
    """
    if profiles is None:
        query_run = run_active_queries(inputs, run_date)
        return query_run.members(), query_run.rejected
    matches, rejected = rule_matches(inputs, profiles, run_date, stored=True)
    return matches.distinct(), rejected


def rule_matches(
    inputs: Inputs, profiles: DataFrame, run_date: str, stored: bool = False
) -> tuple[DataFrame, list[RuleOutcome]]:
    """Match rules like `build_memberships`, but skip deduplication to save a shuffle when duplicates are harmless.

    Profiles are scanned for frequent codes only if `stored` is set, since they would otherwise be computed twice.
    """
    query_run = run_active_queries(inputs, run_date)
    matcher = RuleMatcher(
        active_rules(inputs["segment_rules"], run_date), profiles if stored else None
    )
    code_matches = matcher.matches(profiles)
    return (
        code_matches.select("scode", "custom_segment", "scode_type").unionByName(
            query_run.matches()
        ),
        query_run.rejected,
    )


def audience_lists(members: DataFrame) -> DataFrame:
    """Collect audiences per device as (scode, segment_list, scode_type), ignoring duplicates and untyped IDs."""
    typed = members.filter(col("scode_type").isNotNull())
    per_device = typed.groupBy("scode", "scode_type").agg(
        collect_codes(col("custom_segment")).alias("segment_list")
    )
    return per_device.select("scode", "segment_list", "scode_type")


def diff_memberships(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return membership changes from `old` to `new` for eligible devices, with `action` set to add or remove."""
    combined = old.withColumn("action", lit(-1)).unionByName(
        new.withColumn("action", lit(1))
    )
    net_changes = (
        combined.filter(is_eligible(col("scode")))
        .groupBy("custom_segment", "scode", "scode_type")
        .agg(F.sum("action").alias("action"))
    )
    action = when(col("action") > 0, "add").otherwise("remove")
    return net_changes.filter(col("action") != 0).withColumn("action", action)
