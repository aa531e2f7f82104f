"""Queries on commerce events. As with rules, most read data from two days before the run date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from audiloom.operators import purchases
from audiloom.operators.audiences import evaluation_day
from audiloom.queries import common_sql as sql
from audiloom.queries.common import RUN_DATE
from audiloom.sources.inputs import Inputs


def price_band_buyers(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return each buyer's purchase count and maximum price in the high price band on the evaluation day."""
    events = Inputs(spark, data_dir)["commerce_events"].filter(
        col("day") == evaluation_day(run_date)
    )
    band_purchases = purchases.price_band_purchases(events)
    return band_purchases.groupBy("scode").agg(
        count("*").alias("purchases"), F.max("price").alias("top_price")
    )


PRICE_BAND_BUYERS_SQL = f"""
SELECT scode, count(*) AS purchases, max(amount) AS top_price
FROM ({sql.PURCHASES}) WHERE day = '20230730' AND amount > 10000000 AND amount < 90000000 GROUP BY scode
"""


def high_value_purchases(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return the evaluation day's purchases in the high price band, sorted by descending price."""
    return purchases.high_value_purchases(
        Inputs(spark, data_dir)["commerce_events"], evaluation_day(run_date)
    )


HIGH_VALUE_PURCHASES_SQL = f"""
SELECT scode, {sql.PLATFORM_TYPE} AS platform, amount AS price, rank() OVER (ORDER BY amount DESC) AS price_rank
FROM ({sql.PURCHASES}) WHERE day = '20230730' AND amount > 10000000 AND amount < 90000000 ORDER BY amount DESC
"""


def repeat_buyers(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return devices with at least three purchases on the evaluation day."""
    return purchases.repeat_buyers(
        Inputs(spark, data_dir)["commerce_events"], evaluation_day(run_date)
    )


REPEAT_BUYERS_SQL = f"""
SELECT scode, count(*) AS repeat_count FROM ({sql.PURCHASES})
WHERE day = '20230730' GROUP BY scode HAVING repeat_count >= 3
"""


def repeat_buyers_week(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return devices with at least three purchases in the seven days ending on the evaluation day."""
    return purchases.repeat_buyers(
        Inputs(spark, data_dir)["commerce_events"], evaluation_day(run_date), days=7
    )


REPEAT_BUYERS_WEEK_SQL = f"""
SELECT scode, count(*) AS repeat_count FROM ({sql.PURCHASES})
WHERE day BETWEEN '20230724' AND '20230730' GROUP BY scode HAVING repeat_count >= 3
"""


def repeat_buyers_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat buyers over a rolling seven-day window for each day in the event log."""
    return purchases.rolling_repeat_buyers(Inputs(spark, data_dir)["commerce_events"])


REPEAT_BUYERS_ROLLING_SQL = f"""
SELECT logged.day, scode, count(*) AS repeat_count
FROM (SELECT DISTINCT day FROM commerce_events) AS logged JOIN ({sql.PURCHASES}) AS bought
    ON date_diff('day', strptime(bought.day, '%Y%m%d'), strptime(logged.day, '%Y%m%d')) BETWEEN 0 AND 6
GROUP BY ALL HAVING repeat_count >= 3
"""


def buyer_rfm_scores(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Score buyers on the recency, frequency and monetary value (RFM) of purchases before the run date."""
    return purchases.rfm_scores(Inputs(spark, data_dir)["commerce_events"], run_date)


BUYER_RFM_SCORES_SQL = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT scode, (DATE '2023-08-01' - strptime(max(day), '%Y%m%d')::DATE)::INT AS recency_days,
        count(*) AS frequency, sum(spent)::BIGINT AS spend
    FROM ({sql.PURCHASES}) WHERE day <= '20230731' AND {sql.eligible("scode")} GROUP BY scode)
"""


def cart_abandoners(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return devices with a cart event and no subsequent purchase in a seven-day window."""
    return purchases.cart_abandoners(
        Inputs(spark, data_dir)["commerce_events"], evaluation_day(run_date)
    )


CART_ABANDONERS_SQL = f"""
SELECT deviceid AS scode, count(*) AS open_carts, max(event_time) AS last_cart_time
FROM commerce_events LEFT JOIN (
    SELECT deviceid, max(event_time) AS bought_at FROM ({sql.PURCHASES})
    WHERE day BETWEEN '20230724' AND '20230730' GROUP BY ALL) USING (deviceid)
WHERE event_name = 'cart' AND day BETWEEN '20230724' AND '20230730' AND {sql.eligible("deviceid")}
    AND event_time > coalesce(bought_at, TIMESTAMP '-infinity')
GROUP BY deviceid
"""
