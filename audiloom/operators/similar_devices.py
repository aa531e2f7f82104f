"""Find devices with near-duplicate profiles, which may indicate one owner with multiple IDs.

The similarity join is exact. With codes sorted by ascending frequency, two sufficiently similar profiles must have
their first few shared codes within a prefix of each (prefix filtering; Bayardo et al., "Scaling Up All Pairs
Similarity Search"). A combination of these rare codes forms a signature that few unrelated devices share, and
only profiles that share a signature are compared.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    greatest,
    least,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from audiloom.operators.frames import SaltedSide, broadcast_if_small, union_all
from audiloom.operators.profiles import code_holders, held_codes
from audiloom.sources.scratch import materialize


class LengthTier(NamedTuple):
    """The signature `width`, in codes, for pairs whose shorter profile has `shortest` to `longest` codes."""

    width: int
    shortest: int
    longest: int


# Wider signatures are more selective, but generate too many combinations for long profiles.
LENGTH_TIERS = (
    LengthTier(3, 1, 24),
    LengthTier(2, 25, 96),
    LengthTier(1, 97, 2**31 - 1),
)


def find_similar_devices(
    profiles: DataFrame, min_jaccard: Fraction = Fraction(3, 4), min_codes: int = 10
) -> DataFrame:
    """Return (scode_a, scode_b, jaccard) for all similar devices with at least `min_codes` codes, smaller ID first.

    Identical profiles are deduplicated before the search and expanded back to devices afterwards.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must lie above 0 and at most at 1")
    devices = profiles.filter(size("segment_list") >= min_codes).select(
        "scode", "segment_list", unhex(md5(to_json("segment_list"))).alias("profile")
    )
    distinct_profiles = _sort_codes_by_rarity(
        devices.groupBy("profile", "segment_list").count(), code_holders(devices)
    )
    self_pairs = distinct_profiles.filter(col("count") > 1).select(
        "profile", col("profile").alias("partner"), lit(1.0).alias("jaccard")
    )
    profile_pairs = _find_similar_profiles(
        distinct_profiles, min_jaccard, min_codes
    ).unionByName(self_pairs)

    salted_devices = SaltedSide(
        devices.select("profile", "scode"), "profile", spread_by="scode"
    )
    left_expanded = salted_devices.join(profile_pairs).select(
        col("partner").alias("profile"), col("scode").alias("other"), "jaccard"
    )
    # Drop the self-matches and mirrored pairs produced by devices with identical profiles.
    device_pairs = salted_devices.join(left_expanded).filter(
        (col("jaccard") < 1) | (col("scode") < col("other"))
    )
    smaller_id = least("scode", "other")
    larger_id = greatest("scode", "other")
    return device_pairs.select(
        smaller_id.alias("scode_a"), larger_id.alias("scode_b"), "jaccard"
    )


def _sort_codes_by_rarity(profiles: DataFrame, code_counts: DataFrame) -> DataFrame:
    with_counts = held_codes(profiles).join(
        broadcast_if_small(materialize(code_counts, "code-holders")), "segment"
    )
    codes = sort_array(collect_list(struct("holders", "segment")))["segment"]
    return materialize(
        with_counts.groupBy("profile", "count").agg(codes.alias("codes")),
        "distinct-profiles",
    )


def _find_similar_profiles(
    profiles: DataFrame, threshold: Fraction, min_codes: int
) -> DataFrame:
    """Return one (profile, partner, jaccard) row per pair of distinct profiles that meets the threshold."""
    # The minimum overlap ratio is higher for the shorter profile of a pair than for the longer one.
    shorter_overlap = 2 * threshold / (1 + threshold)
    tiers = _build_length_tiers(shorter_overlap, min_codes)
    shorter = union_all(
        _prefix_signatures(profiles, tier, shorter_overlap, tier.longest)
        for tier in tiers
    )
    longer = union_all(
        _prefix_signatures(profiles, tier, threshold, int(tier.longest / threshold))
        for tier in tiers
    )
    length = col("length")
    partner_length = col("partner_length")
    is_ordered = (length < partner_length) | (
        (length == partner_length) & (col("profile") < col("partner"))
    )
    candidates = (
        SaltedSide(shorter, "signature", spread_by="profile")
        .join(
            longer.withColumnsRenamed(
                {"profile": "partner", "length": "partner_length"}
            )
        )
        .filter(is_ordered & (length >= _ceil_share(partner_length, threshold)))
        .select("profile", "partner")
        .distinct()
    )
    profile_codes = profiles.select("profile", "codes")
    intersection_size = size(array_intersect("codes", "partner_codes"))
    union_size = size("codes") + size("partner_codes") - intersection_size
    return (
        candidates.join(profile_codes, "profile")
        .join(profile_codes.toDF("partner", "partner_codes"), "partner")
        .filter(intersection_size >= _ceil_share(union_size, threshold))
        .select("profile", "partner", (intersection_size / union_size).alias("jaccard"))
    )


def _build_length_tiers(min_overlap: Fraction, min_codes: int) -> list[LengthTier]:
    """Return the applicable tiers, with a single-code tier for profiles too short to guarantee a shared signature."""
    max_short_length = int((max(tier.width for tier in LENGTH_TIERS) - 1) / min_overlap)
    return [
        tier
        for tier in (LengthTier(1, 1, max_short_length), *LENGTH_TIERS)
        if tier.longest >= min_codes
    ]


def _prefix_signatures(
    profiles: DataFrame, tier: LengthTier, min_overlap: Fraction, max_length: int
) -> DataFrame:
    """Return (profile, length, signature) for each combination of `tier.width` codes in a profile's prefix."""
    length = size("codes")
    prefix = F.slice("codes", 1, length - _ceil_share(length, min_overlap) + tier.width)
    signatures = profiles.filter(length.between(tier.shortest, max_length)).select(
        "profile",
        length.alias("length"),
        lit(tier.width).alias("signature"),
        prefix.alias("rest"),
    )
    for _ in range(tier.width):
        signatures = signatures.select(
            "*", posexplode("rest").alias("place", "code")
        ).select(
            "profile",
            "length",
            xxhash64("signature", "code").alias("signature"),
            F.slice("rest", col("place") + 2, size("rest")).alias("rest"),
        )
    return signatures.drop("rest")


def _ceil_share(count: Column, share: Fraction) -> Column:
    return ceil(count.cast("bigint") * share.numerator / share.denominator).cast("int")
