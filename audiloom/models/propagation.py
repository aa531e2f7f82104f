"""Audience proximity scoring using a random walk with restart on the bipartite device-code graph."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, size

from audiloom.operators.frames import cached_by_device, fits_broadcast
from audiloom.operators.profiles import flag_devices, held_codes
from audiloom.sources.scratch import materialize


def propagate_scores(
    profiles: DataFrame, seeds: DataFrame, passes: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return (scode, is_seed, score) after `passes` iterations. Scores sum to 1, or are all 0 if there are no seeds.

    Each iteration distributes device scores evenly across their codes, then code totals evenly across their devices.
    Incoming scores are scaled by `damping`, and the remaining mass restarts at the seeds. The only state between
    iterations is one value per code, so the cached devices keep their partitioning.
    """
    if passes < 1:
        raise ValueError("propagation needs at least one pass")
    devices = flag_devices(profiles.select("scode", "segment_list"), seeds, "is_seed")
    with cached_by_device(
        held_codes(devices.withColumn("codes", size("segment_list")))
    ) as edges:
        seed_count = edges.filter("is_seed").select("scode").distinct().count()
        initial_score = col("is_seed").cast("double") / max(seed_count, 1)
        score = damping * col("received") + (1 - damping) * initial_score

        shares = _code_shares(edges.withColumn("score", initial_score))
        maybe_broadcast = broadcast if fits_broadcast(shares) else lambda df: df
        for _ in range(passes - 1):
            received = F.sum("share").over(Window.partitionBy("scode"))
            scored = (
                edges.join(maybe_broadcast(shares), "segment")
                .withColumn("received", received)
                .withColumn("score", score)
            )
            shares = _code_shares(scored)
        totals = (
            edges.join(maybe_broadcast(shares), "segment")
            .groupBy("scode", "is_seed")
            .agg(F.sum("share").alias("received"))
        )
        return materialize(
            totals.select("scode", "is_seed", score.alias("score")), "propagated-scores"
        )


def _code_shares(scored_edges: DataFrame) -> DataFrame:
    """Return (segment, share), where `share` is the score a code contributes to each of its devices."""
    shares = scored_edges.groupBy("segment").agg(
        avg(col("score") / col("codes")).alias("share")
    )
    return materialize(shares, "code-shares")
