"""Test that operators return the same results when their affected-document lists are too large to broadcast."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from audiloom.llm.chunk_dedup import remove_repeated_passages
from audiloom.llm.joins import salted_join
from audiloom.llm.line_rules import apply_line_rules
from audiloom.llm.mixing import Mixture, Temperature, mix
from audiloom.llm.simhash import drop_near_duplicates
from tests.builders import get_query_plan
from tests.llm.corpora import (
    collect_and_check_extra_columns,
    documents,
    prose,
    with_edge_case_rows,
)


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


def balance_sources(docs):
    return mix(docs, Mixture({"source": Temperature(0)}, budget=0.1), tokens="n_chars")


@pytest.mark.parametrize(
    "apply",
    [remove_repeated_passages, drop_near_duplicates, apply_line_rules, balance_sources],
)
def test_shuffle_joins_match_broadcast_joins(
    spark, without_broadcasts, monkeypatch, apply
):
    rows = [(i, f"{prose(i)}\n{prose('shared')}", f"s{i % 2}") for i in range(20)]
    rows = with_edge_case_rows(
        rows + [(100 + i, f"{prose('copied', 1500)} {i}") for i in range(10)]
    )
    expected = Counter(
        map(repr, collect_and_check_extra_columns(apply(documents(spark, rows))))
    )

    monkeypatch.setattr("audiloom.operators.frames.BROADCAST_BYTES", -1)
    shuffled_df = apply(documents(without_broadcasts, rows))
    assert "Broadcast" not in get_query_plan(shuffled_df)
    assert Counter(map(repr, collect_and_check_extra_columns(shuffled_df))) == expected


def test_salted_join_distributes_hot_key_across_partitions(without_broadcasts):
    skewed_df = without_broadcasts.range(3000).withColumn(
        "key", when(col("id") < 1000, 0).otherwise(col("id"))
    )
    lookup_df = without_broadcasts.range(2000).select(
        col("id").alias("key"), (col("id") + 1).alias("answer")
    )
    joined_rows = (
        salted_join(skewed_df, lookup_df, ["key"], "id", "left")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in joined_rows) == list(range(3000))
    assert all(
        row.answer == (row.key + 1 if row.key < 2000 else None) for row in joined_rows
    )
    assert len({row.task for row in joined_rows if row.key == 0}) > 1
