"""Machine learning queries on profiles and activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from audiloom.functions.days import in_lookback_window, shift_day
from audiloom.models import classifiers
from audiloom.models.clusters import cluster_devices
from audiloom.models.propagation import propagate_scores
from audiloom.models.recommendations import recommend_categories
from audiloom.models.suggestions import suggest_segments
from audiloom.operators.audiences import evaluation_day
from audiloom.operators.dictionary import build_dictionary
from audiloom.operators.profiles import collect_profiles
from audiloom.operators.purchases import repeat_buyers
from audiloom.operators.rules import active_rules
from audiloom.operators.signals import (
    SNAPSHOTS_ONLY,
    activity_codes,
    exposed_signals,
    read_source_codes,
)
from audiloom.queries.common import (
    RUN_DATE,
    profiles_for_run,
    materialized_profiles_for_run,
)
from audiloom.sources.inputs import Inputs
from audiloom.sources.scratch import materialize


def purchase_propensity(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Predict each device's probability of purchasing within a week, training on the week before the run date."""
    inputs = Inputs(spark, data_dir)
    weekly_events = inputs["commerce_events"].filter(
        in_lookback_window(shift_day(run_date, -1), 7)
    )
    return classifiers.purchase_propensity(
        profiles_for_run(inputs, shift_day(run_date, -7)), weekly_events
    )


def lookalike_audience(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Return the top 10% of non-seed devices by profile similarity, using the week's repeat buyers as seeds."""
    inputs = Inputs(spark, data_dir)
    return classifiers.build_lookalike_audience(
        profiles_for_run(inputs, run_date), _weekly_repeat_buyers(inputs, run_date)
    )


def lookalike_propagation(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Score each device by propagating scores from the week's repeat buyers through shared segments."""
    inputs = Inputs(spark, data_dir)
    return propagate_scores(
        profiles_for_run(inputs, run_date), _weekly_repeat_buyers(inputs, run_date)
    )


def gender_segment_fill(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Predict a gender segment for every device, including those the upstream model assigns neither or both."""
    return classifiers.impute_gender(
        materialized_profiles_for_run(Inputs(spark, data_dir), run_date)
    )


def device_clusters(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, clusters: int = 12
) -> DataFrame:
    """Cluster devices with similar profiles into candidate audiences."""
    return cluster_devices(
        profiles_for_run(Inputs(spark, data_dir), run_date), clusters
    )


def category_recommendations(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, size: int = 10
) -> DataFrame:
    """Recommend the unseen product categories that each device is most likely to browse next."""
    history = Inputs(spark, data_dir)["activity"].filter(
        col("day") <= evaluation_day(run_date)
    )
    return recommend_categories(history, size)


def related_segment_suggestions(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, size: int = 10
) -> DataFrame:
    """For each active keyword audience, suggest semantically related codes that its keywords do not match.

    A single day of browsing data is too sparse for most products, so the profiles include all earlier activity.
    """
    inputs = Inputs(spark, data_dir)
    dictionary = materialize(build_dictionary(inputs), "dictionary")
    browsing_codes = activity_codes(inputs["activity"].filter(col("day") < run_date))
    snapshot_codes = read_source_codes(inputs, run_date, policy=SNAPSHOTS_ONLY)
    signals = exposed_signals(
        browsing_codes.unionByName(snapshot_codes.drop("runs")), dictionary
    )
    profiles = materialize(collect_profiles(signals, run_date), "profiles")
    return suggest_segments(
        active_rules(inputs["segment_rules"], run_date), dictionary, profiles, size
    )


def _weekly_repeat_buyers(inputs: Inputs, run_date: str) -> DataFrame:
    return repeat_buyers(inputs["commerce_events"], evaluation_day(run_date), days=7)
