"""Logistic regression on profile codes for purchase propensity, lookalike audiences and gender imputation."""

import math
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    count,
    count_if,
    desc,
    lit,
    size,
    when,
)

from audiloom.functions.codes import string_array
from audiloom.models.features import fit_code_vectorizer, is_held_out
from audiloom.operators.profiles import flag_devices
from audiloom.operators.purchases import valid_purchases
from audiloom.operators.ranking import with_rows_before
from audiloom.sources.scratch import materialize

GENDER_SEGMENTS = ("3001", "3002")

# L2 penalty on the summed loss. A fixed value regularizes rare codes and has less effect as the training set grows.
RIDGE_PENALTY = 20.0
# MLlib requires an iteration limit. Use the maximum so that only the convergence tolerance stops training.
UNLIMITED = 2**31 - 1
TOLERANCE = 1e-4


def with_probability(profiles: DataFrame, label: Column) -> DataFrame:
    """Add the predicted `probability` that the boolean `label` is true, using only `segment_list` as features.

    Rows with a null label are scored but excluded from training. If either class has no examples, all rows get 0.5.
    """
    train_df = profiles.select(
        "segment_list", label.cast("double").alias("label")
    ).dropna(subset="label")
    num_rows, num_pos = train_df.agg(count("*"), count_if(col("label") == 1)).first()
    vectorizer = fit_code_vectorizer(train_df) if 0 < num_pos < num_rows else None
    if vectorizer is None:
        return profiles.withColumn(
            "probability", lit(num_pos / num_rows if 0 < num_pos < num_rows else 0.5)
        )
    estimator = LogisticRegression(
        regParam=RIDGE_PENALTY / num_rows,
        standardization=False,
        maxIter=UNLIMITED,
        tol=TOLERANCE,
    )
    scored = estimator.fit(vectorizer.transform(train_df)).transform(
        vectorizer.transform(profiles)
    )
    return scored.select(
        *profiles.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def purchase_propensity(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Score each device's purchase probability, trained on `events`. Return (scode, bought, held_out, score)."""
    outcomes = materialize(
        flag_devices(profiles, valid_purchases(events), "bought"), "purchase-outcomes"
    )
    held_out = is_held_out(col("scode"))
    scored = with_probability(outcomes, when(~held_out, col("bought")))
    return scored.select(
        "scode", "bought", held_out.alias("held_out"), col("probability").alias("score")
    )


def build_lookalike_audience(
    profiles: DataFrame, members: DataFrame, fraction: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Return (scode, position, score, withheld) for the `fraction` of non-seed devices most similar to an audience.

    Holdout members are treated as non-members and flagged as `withheld` in the result. Their recall measures
    the quality of the lookalike audience.
    """
    flagged = materialize(
        flag_devices(profiles, members, "is_member"), "lookalike-seeds"
    )
    is_seed = col("is_member") & ~is_held_out(col("scode"))
    target_size = math.ceil(flagged.filter(~is_seed).count() * fraction)
    candidates = (
        with_probability(flagged, is_seed)
        .filter(~is_seed)
        .select(
            "scode",
            col("probability").alias("score"),
            col("is_member").alias("withheld"),
        )
    )
    lookalikes = with_rows_before(candidates, desc("score"), col("scode")).filter(
        col("rows_before") < target_size
    )
    return lookalikes.select(
        "scode", (col("rows_before") + 1).alias("position"), "score", "withheld"
    )


def impute_gender(
    profiles: DataFrame, segments: tuple[str, str] = GENDER_SEGMENTS
) -> DataFrame:
    """Predict one of two mutually exclusive segments for each device; `probability` refers to the second.

    Training uses non-holdout devices with exactly one of the two segments. Both are excluded from the features.
    """
    negative_class, positive_class = segments
    gender_codes = array_intersect("segment_list", string_array(segments))
    devices = profiles.select(
        "scode",
        when(size(gender_codes) == 1, gender_codes[0]).alias("known_segment"),
        ((size(gender_codes) == 1) & is_held_out(col("scode"))).alias("held_out"),
        array_except("segment_list", string_array(segments)).alias("segment_list"),
    )
    scored = with_probability(
        devices, when(~col("held_out"), col("known_segment") == positive_class)
    )
    prediction = when(col("probability") > 0.5, positive_class).otherwise(
        negative_class
    )
    return scored.drop("segment_list").withColumn("predicted_segment", prediction)
