"""Audiences and RFM scores derived from the commerce log. Events are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    try_divide,
    when,
)

from audiloom.functions.commerce import (
    HIGH_PRICE_FLOOR,
    PRICE_CEILING,
    in_price_band,
    is_valid_purchase,
    parse_price,
    spend_amount,
)
from audiloom.functions.days import (
    as_date,
    as_day,
    days_until,
    in_lookback_window,
    floor_to_time_slot,
)
from audiloom.functions.identity import is_eligible, platform_id_type
from audiloom.operators.ranking import with_rows_before
from audiloom.sources.scratch import materialize

REPEAT_PURCHASES = 3
NUM_RFM_GRADES = 5
REPLICATION_CHUNK_SIZE = 1000


def valid_purchases(events: DataFrame) -> DataFrame:
    """Filter events to valid purchases and rename `deviceid` to `scode`."""
    return events.filter(is_valid_purchase()).withColumnRenamed("deviceid", "scode")


def price_band_purchases(
    events: DataFrame, low: float = HIGH_PRICE_FLOOR, high: float = PRICE_CEILING
) -> DataFrame:
    """Return valid purchases priced strictly between `low` and `high`, with `price` parsed as a number."""
    purchases = valid_purchases(events).withColumn("price", parse_price(col("price")))
    return purchases.filter(in_price_band(col("price"), low, high))


def high_value_purchases(
    events: DataFrame,
    day: str,
    low: float = HIGH_PRICE_FLOOR,
    high: float = PRICE_CEILING,
) -> DataFrame:
    """Rank and sort one day's purchases in the price band by descending price, mapping `platform` to its ID type.

    Duplicate rows are collapsed for ranking and sorting, then expanded again at the end.
    """
    in_band = price_band_purchases(events.filter(col("day") == day), low, high)
    columns = ["scode", "platform", "price"]
    with_id_type = in_band.withColumn("platform", platform_id_type(col("platform")))
    purchases = materialize(
        with_id_type.groupBy(*columns).agg(count("*").alias("copies")), "band-purchases"
    )

    copies = col("copies")
    price_counts = purchases.groupBy("price").agg(F.sum(copies).alias("copies"))
    ranks = with_rows_before(price_counts, desc("price"), weight=copies).select(
        "price", "rows_before"
    )
    last_copy = least(col("first_copy") + REPLICATION_CHUNK_SIZE, copies) - 1
    return (
        purchases.join(ranks, "price")
        .withColumn(
            "first_copy",
            explode(sequence(lit(0), copies - 1, lit(REPLICATION_CHUNK_SIZE))),
        )
        .orderBy(desc("price"), "scode", "first_copy")
        .withColumn("copy", explode(sequence("first_copy", last_copy)))
        .select(*columns, (col("rows_before") + 1).alias("price_rank"))
    )


def repeat_buyers(
    events: DataFrame, last_day: str, days: int = 1, min_count: int = REPEAT_PURCHASES
) -> DataFrame:
    """Return (scode, repeat_count) for devices with at least `min_count` purchases in the lookback window."""
    purchases = valid_purchases(events.filter(in_lookback_window(last_day, days)))
    return (
        purchases.groupBy("scode")
        .agg(count("*").alias("repeat_count"))
        .filter(col("repeat_count") >= min_count)
    )


def daily_purchase_counts(purchases: DataFrame) -> DataFrame:
    """Count valid purchases per day and device, returning (day, scode, repeat_count)."""
    return purchases.groupBy("day", "scode").agg(count("*").alias("repeat_count"))


def rolling_repeat_buyers(
    events: DataFrame, days: int = 7, min_count: int = REPEAT_PURCHASES
) -> DataFrame:
    """Compute `repeat_buyers` for every day in the log by adding each daily count to all windows that contain it."""
    purchase_date = as_date(col("day"))
    totals = (
        daily_purchase_counts(valid_purchases(events))
        .withColumn(
            "period_end",
            explode(sequence(purchase_date, date_add(purchase_date, days - 1))),
        )
        .groupBy("period_end", "scode")
        .agg(F.sum("repeat_count").alias("repeat_count"))
        .filter(col("repeat_count") >= min_count)
        .select(as_day(col("period_end")).alias("day"), "scode", "repeat_count")
    )
    # Safe to broadcast: one row per calendar day, regardless of log size.
    return totals.join(broadcast(events.select("day").distinct()), "day", "left_semi")


def buyer_totals(events: DataFrame) -> DataFrame:
    """Aggregate valid purchases into one (scode, last_day, purchases, spend) row per buyer."""
    return (
        valid_purchases(events)
        .groupBy("scode")
        .agg(
            # A numeric max allows hash aggregation; a string max would sort all purchases.
            F.max(col("day").try_cast("int")).cast("string").alias("last_day"),
            count("*").alias("purchases"),
            F.sum(spend_amount(col("price"))).alias("spend"),
        )
    )


def rfm_scores(events: DataFrame, run_date: str) -> DataFrame:
    """Score eligible buyers from 1 to 5 on recency, frequency and spend, by the fraction of buyers ranked lower."""
    prior_events = events.filter((col("day") < run_date) & is_eligible(col("deviceid")))
    buyers = buyer_totals(prior_events).select(
        "scode",
        days_until(col("last_day"), run_date).alias("recency_days"),
        col("purchases").alias("frequency"),
        "spend",
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("spend"),
    }
    return _with_grades(materialize(buyers, "buyers"), metrics)


def _with_grades(buyers: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Add an exact quantile grade per metric, computed on distinct values and applied as a small set of thresholds."""
    num_buyers = buyers.count()
    values = buyers.select(posexplode(array(*metrics.values())).alias("merit", "value"))
    value_counts = values.groupBy("merit", "value").count()
    ranked = with_rows_before(
        value_counts, col("merit"), col("value"), weight=col("count")
    )
    buyers_below = col("rows_before") - col("merit").cast("bigint") * num_buyers
    grade = (
        1 + floor(try_divide(NUM_RFM_GRADES * buyers_below, lit(num_buyers)))
    ).alias("grade")
    thresholds = (
        ranked.groupBy("merit", grade).agg(F.min("value").alias("lowest")).collect()
    )

    def assign_grade(metric_index: int, metric: Column) -> Column:
        qualifying_grades = (
            when(metric >= row.lowest, row.grade)
            for row in thresholds
            if row.merit == metric_index
        )
        return array_max(array(lit(1), *qualifying_grades))

    return buyers.withColumns(
        {
            name: assign_grade(i, metric)
            for i, (name, metric) in enumerate(metrics.items())
        }
    )


def cart_abandoners(events: DataFrame, last_day: str, days: int = 7) -> DataFrame:
    """Return the count and latest time of each eligible device's cart events after its last purchase in the window.

    Events are aggregated in two stages, within each minute and then across minutes, to limit skew. A shared ID
    that accounts for much of the log reaches the final stage with one row per minute instead of one per event.
    """
    is_cart = col("event_name") == "cart"
    event_time = col("event_time")
    event_filter = (
        in_lookback_window(last_day, days)
        & (is_cart | is_valid_purchase())
        & event_time.isNotNull()
    )
    summaries = (
        events.filter(event_filter & is_eligible(col("deviceid")))
        .groupBy(col("deviceid").alias("scode"), event_time.alias("last_cart_time"))
        .agg(
            count_if(is_cart).alias("open_carts"),
            F.max(when(~is_cart, event_time)).alias("bought_at"),
        )
        .withColumn("minute", floor_to_time_slot(col("last_cart_time"), minutes=1))
    )
    devices = _merge_cart_summaries(
        _merge_cart_summaries(summaries, "scode", "minute"), "scode"
    )
    return devices.filter(col("open_carts") > 0).select(
        "scode", "open_carts", "last_cart_time"
    )


def _merge_cart_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge summaries of disjoint time ranges into one per key, excluding carts at or before the latest purchase."""
    with_last_purchase = summaries.withColumn(
        "bought_at", F.max("bought_at").over(Window.partitionBy(*keys))
    )
    is_open = col("bought_at").isNull() | (col("last_cart_time") > col("bought_at"))
    return with_last_purchase.groupBy(*keys).agg(
        F.sum(when(is_open, col("open_carts"))).alias("open_carts"),
        F.max(when(is_open, col("last_cart_time"))).alias("last_cart_time"),
        F.max("bought_at").alias("bought_at"),
    )
