"""Suggest segments related to those in a rule, regardless of taxonomy or label.

Similarity is based on device co-occurrence rather than text: a code is related to an audience if it occurs among
the members significantly more often than expected from its popularity and their overall activity.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, sqrt, struct

from audiloom.operators.audience_reports import top_n_per_audience
from audiloom.operators.entries import is_exposed
from audiloom.operators.profiles import code_holders, held_codes
from audiloom.operators.rule_reports import keyword_codes, keyword_rules
from audiloom.operators.rules import RuleMatcher, rule_codes

MIN_SCORE = 1.0


def suggest_segments(
    rules: DataFrame, dictionary: DataFrame, profiles: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top `size` related codes per keyword audience, excluding its own codes and keyword matches.

    Rows are (custom_segment, position, segment, label, table_name, shared, lift, score). `shared` counts the
    members with the code, `lift` is the ratio of observed to expected count, and `score` is the excess in
    standard deviations, smoothed to suppress chance co-occurrences of rare codes.
    """
    audience_rules = keyword_rules(rules)
    members = (
        RuleMatcher(audience_rules)
        .matches(profiles)
        .select("scode", "custom_segment")
        .distinct()
    )
    member_codes = held_codes(
        members.join(profiles.select("scode", "segment_list"), "scode")
    )
    total_occurrences = profiles.agg(F.sum(F.size("segment_list"))).scalar()

    observed = col("shared")
    expected = col("expected")
    candidates = (
        member_codes.groupBy("custom_segment", "segment")
        .agg(count("*").alias("shared"))
        .join(code_holders(profiles), "segment")
        .withColumn(
            "member_holdings",
            F.sum(observed).over(Window.partitionBy("custom_segment")),
        )
        .withColumn(
            "expected", col("member_holdings") / total_occurrences * col("holders")
        )
        .withColumns(
            {
                "lift": observed / expected,
                "score": (observed - expected) / sqrt(expected + 1),
            }
        )
        .filter(col("score") > MIN_SCORE)
    )
    known_codes = rule_codes(audience_rules).unionByName(
        keyword_codes(audience_rules, dictionary)
    )
    new_codes = candidates.join(known_codes, ["custom_segment", "segment"], "left_anti")
    top_codes = top_n_per_audience(new_codes, size, desc("score"), col("segment")).join(
        _labels(dictionary), "segment"
    )
    return top_codes.select(
        "custom_segment",
        "position",
        "segment",
        "label",
        "table_name",
        "shared",
        "lift",
        "score",
    )


def _labels(dictionary: DataFrame) -> DataFrame:
    """Return (segment, label, table_name) from one exposed entry per code, preferring entries with a label."""
    preferred_entry = F.max(struct("segment", "table_name")).alias("entry")
    entries = dictionary.filter(is_exposed()).groupBy("new_code").agg(preferred_entry)
    return entries.select("new_code", "entry.*").toDF("segment", "label", "table_name")
