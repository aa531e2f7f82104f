"""Reports for rule authors. Each takes the rule rows to report on, usually the active ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    lit,
    sha2,
    size,
    to_json,
    when,
)

from audiloom.functions.codes import sorted_distinct_codes
from audiloom.operators.dictionary import code_exposure
from audiloom.operators.frames import broadcast_if_small
from audiloom.operators.rules import needs_all, rule_codes
from audiloom.operators.search import search_each_word
from audiloom.sources.scratch import materialize

CODE_CLASSES = ("exposed", "audience", "hidden", "unknown")


def validate_code_rules(
    rules: DataFrame, dictionary: DataFrame, audiences: DataFrame
) -> DataFrame:
    """Count each rule row's exposed, audience, hidden and unknown codes, and flag whether it can match.

    The `custom_segment` column of `audiences` lists the audience codes that may appear in profiles.
    """
    normalized_rules = rules.select(
        "custom_segment",
        "day",
        when(needs_all(), "all").otherwise("any").alias("mode"),
        sorted_distinct_codes(col("segment_list")).alias("codes"),
    ).withColumn("list_id", sha2(to_json("codes"), 256))
    audience_codes = audiences.select(
        col("custom_segment").alias("new_code"), lit(True).alias("is_audience")
    )
    code_class = (
        when(col("exposed"), "exposed")
        .when(col("is_audience"), "audience")
        .when(~col("exposed"), "hidden")
        .otherwise("unknown")
    )
    class_counts = (
        normalized_rules.select("list_id", explode("codes").alias("new_code"))
        .distinct()
        .join(code_exposure(dictionary), "new_code", "left")
        .join(audience_codes.distinct(), "new_code", "left")
        .groupBy("list_id")
        .agg(
            *(
                count_if(code_class == name).alias(f"{name}_codes")
                for name in CODE_CLASSES
            )
        )
    )
    valid_count = col("exposed_codes") + col("audience_codes")
    invalid_count = col("hidden_codes") + col("unknown_codes")
    report = (
        normalized_rules.join(class_counts, "list_id", "left")
        .drop("list_id", "codes")
        .fillna(0)
    )
    return report.withColumn(
        "can_match", (valid_count > 0) & ((col("mode") == "any") | (invalid_count == 0))
    )


def code_contribution(rules: DataFrame, device_segments: DataFrame) -> DataFrame:
    """For each code in an any-of audience, count the devices it matches in total and exclusively."""
    codes = rule_codes(rules.filter(~needs_all()))
    per_member = (
        device_segments.join(broadcast_if_small(codes), "segment")
        .groupBy("scode", "custom_segment")
        .agg(collect_set("segment").alias("matched"))
    )
    counts = (
        per_member.withColumn("sole", size("matched") == 1)
        .withColumn("segment", explode("matched"))
        .groupBy("custom_segment", "segment")
        .agg(count("*").alias("devices"), count_if("sole").alias("sole_devices"))
    )
    return codes.join(counts, ["custom_segment", "segment"], "left").fillna(0)


def keyword_rules(rules: DataFrame) -> DataFrame:
    """Return the any-of rule rows with at least one non-empty keyword."""
    return rules.filter(~needs_all() & exists("word_list", lambda word: word != ""))


def keyword_codes(rules: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return (custom_segment, segment) for codes matching each audience's keywords, one row per keyword match."""
    keywords = rules.select(
        "custom_segment", explode("word_list").alias("word")
    ).distinct()
    return search_each_word(dictionary, keywords).select(
        "custom_segment", col("new_code").alias("segment")
    )


def keyword_refresh_impact(
    rules: DataFrame, dictionary: DataFrame, device_segments: DataFrame
) -> DataFrame:
    """Report how each keyword audience would change if its search were rerun against the current dictionary."""
    rules_with_keywords = keyword_rules(rules)
    stored, fresh = col("stored"), col("fresh")
    membership_aggs = [bool_or(stored).alias("stored"), bool_or(fresh).alias("fresh")]
    stored_codes = rule_codes(rules_with_keywords).withColumns(
        {"stored": lit(True), "fresh": lit(False)}
    )
    fresh_codes = keyword_codes(rules_with_keywords, dictionary).withColumns(
        {"stored": lit(False), "fresh": lit(True)}
    )
    merged_codes = (
        stored_codes.unionByName(fresh_codes)
        .groupBy("custom_segment", "segment")
        .agg(*membership_aggs)
    )
    codes = materialize(merged_codes, "refreshed-codes")

    code_counts = _counts_per_audience(codes, stored_codes=stored, fresh_codes=fresh)
    matched = device_segments.join(broadcast_if_small(codes), "segment")
    devices = matched.groupBy("scode", "custom_segment").agg(*membership_aggs)
    device_counts = _counts_per_audience(
        devices, kept=stored & fresh, gained=~stored, lost=~fresh
    )
    audiences = rules_with_keywords.select("custom_segment").distinct()
    return (
        audiences.join(code_counts, "custom_segment", "left")
        .join(device_counts, "custom_segment", "left")
        .fillna(0)
    )


def _counts_per_audience(df: DataFrame, **conditions: Column) -> DataFrame:
    return df.groupBy("custom_segment").agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
