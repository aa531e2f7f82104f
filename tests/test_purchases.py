import random
from collections import Counter
from datetime import datetime, timedelta

from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id

from audiloom.operators import purchases
from audiloom.operators.frames import SaltedSide
from audiloom.operators.ranking import with_rows_before
from tests.builders import (
    ZERO_ID,
    adid,
    collect_row_counts,
    event,
    collect_unique_rows,
    table,
)


def make_commerce_events(spark, events):
    return table(spark, "commerce_events", events)


def test_high_value_purchases_exclude_price_bounds_and_sort_numerically(spark):
    events = [
        event("out", price=price)
        for price in ("10000000", "90000000", "20,000,000", "NaN", None)
    ]
    events += [
        event("-", price="2e7"),
        event(None, price="2e7"),
        event("out", "Purchase", "2e7"),
    ]
    events += [
        event("out", price="2e7", platform=platform) for platform in ("null", None)
    ]
    events += [
        event("low", price="10000001", platform="NULL"),
        event("top", price=" 8.5e7", platform="iPadOS"),
    ]
    events += [event("twice", price="2e7")] * 2
    assert [
        tuple(row)
        for row in purchases.high_value_purchases(
            make_commerce_events(spark, events), "20230730"
        ).collect()
    ] == [
        ("top", "idfa", 8.5e7, 1),
        ("twice", "adid", 2e7, 2),
        ("twice", "adid", 2e7, 2),
        ("low", None, 10000001, 4),
    ]


def test_duplicate_purchases_are_preserved_across_replication_chunks(spark):
    copies = 2 * purchases.REPLICATION_CHUNK_SIZE + 1
    events = [event(ZERO_ID, price="3e7")] * copies + [event("next", price="2e7")]
    ranked = purchases.high_value_purchases(
        make_commerce_events(spark, events), "20230730"
    )
    assert collect_row_counts(ranked, "scode", "price_rank") == {
        (ZERO_ID, 1): copies,
        ("next", copies + 1): 1,
    }


def test_rolling_repeat_buyers_include_event_days_without_purchases(spark):
    events = [event("", day="20230726", price=None)] * 2 + [event("", day="20230728")]
    events += [event("other", "view", day=day) for day in ("20230801", "20230802")]
    assert collect_unique_rows(
        purchases.rolling_repeat_buyers(make_commerce_events(spark, events))
    ) == {("20230728", "", 3), ("20230801", "", 3)}


def test_rfm_scores_match_brute_force_quintiles(spark):
    rng = random.Random(2)
    events = [
        event(
            adid(rng.randrange(47)),
            price=rng.choice(["5", "9.9", "700", "-"]),
            day=f"202307{day}",
        )
        for day in rng.choices(range(20, 32), k=130)
    ]
    ignored_events = [event("untyped"), event(adid(99), day="20230801")]
    buyers = purchases.rfm_scores(
        make_commerce_events(spark, events + ignored_events), "20230801"
    ).collect()
    assert {row.scode: row.frequency for row in buyers} == Counter(
        row[0] for row in events
    )
    for score_column, metric_column, sign in [
        ("r_score", "recency_days", -1),
        ("f_score", "frequency", 1),
        ("m_score", "spend", 1),
    ]:
        for row in buyers:
            lower_ranked_count = sum(
                sign * other[metric_column] < sign * row[metric_column]
                for other in buyers
            )
            assert row[score_column] == 1 + 5 * lower_ranked_count // len(buyers)


def test_cart_abandoners_match_brute_force(spark):
    rng = random.Random(3)
    start = datetime(2023, 7, 29, 23, 58)
    choice = rng.choice
    ids = [adid(number) for number in range(40)] + [ZERO_ID] * 20
    times = [str(start + timedelta(seconds=20 * step)) for step in range(12)]
    events = [
        event(
            choice(ids),
            name,
            time=choice([*times, None]),
            platform=choice(["iOS", None]),
        )
        for name in rng.choices(["cart", "purchase", "view"], k=500)
    ]
    open_carts = {}
    for device, _, name, _, time, _ in events:
        purchase_times = [
            row[4]
            for row in events
            if row[0] == device and row[1] and row[2] == "purchase" and row[4]
        ]
        if (
            name == "cart"
            and time
            and all(purchase_time < time for purchase_time in purchase_times)
        ):
            open_carts.setdefault(device, []).append(time)
    expected = {
        (device, len(cart_times), max(cart_times))
        for device, cart_times in open_carts.items()
    }
    assert (
        collect_unique_rows(
            purchases.cart_abandoners(make_commerce_events(spark, events), "20230730")
        )
        == expected
    )


def test_row_offsets_accumulate_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ranked = with_rows_before(session.range(300), desc("id"), weight=col("id") % 4)
    assert collect_unique_rows(ranked) == {
        (number, sum(higher_id % 4 for higher_id in range(number + 1, 300)))
        for number in range(300)
    }
    assert with_rows_before(session.range(0), col("id")).isEmpty()


def test_salted_join_matches_plain_join_and_distributes_skewed_key(spark):
    left = spark.range(90).select(
        greatest("id", lit(60)).alias("key"), col("id").alias("left")
    )
    right = left.withColumnRenamed("left", "right")
    joined = SaltedSide(left, "key", spread_by="left", slice_rows=5).join(right)
    assert collect_row_counts(joined, "key", "left", "right") == collect_row_counts(
        left.join(right, "key")
    )
    key_partitions = joined.select("key", spark_partition_id().alias("task")).collect()
    assert len({row.task for row in key_partitions if row.key == 60}) > 3
