"""Device ID classification: `idfa` on iOS, `adid` on Android. IDs are never trimmed or case-normalised."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, lit, lower, upper, when

IDFA = "idfa"
ADID = "adid"

# Lengths of the two advertising ID types, and the prefix of IDs that cannot be targeted.
IDFA_LENGTH = 32
ADID_LENGTH = 36
EXCLUDED_PREFIX = "CID"

# Placeholder values that upstream sources send when the ID is missing.
PLACEHOLDER_IDS = ("-", "null")

# Lowercase platform names for each ID type.
IDFA_PLATFORMS = ("ios", "ipados")
ADID_PLATFORMS = ("android",)


def _has_idfa_format(scode: Column) -> Column:
    return (length(scode) == IDFA_LENGTH) & (scode == upper(scode))


def _has_adid_format(scode: Column) -> Column:
    return (
        (length(scode) == ADID_LENGTH) & (scode == lower(scode)) & ~scode.contains(",")
    )


def _id_type_by_format(scode: Column) -> Column:
    return when(_has_idfa_format(scode), IDFA).when(_has_adid_format(scode), ADID)


def _has_non_digit(scode: Column) -> Column:
    return scode.rlike("[^0-9]")


def device_id_type(scode: Column) -> Column:
    """Infer the ID type used by all jobs from length and case. Null for other formats and all-digit IDs."""
    return when(_has_non_digit(scode), _id_type_by_format(scode))


def cased_id_type(scode: Column) -> Column:
    """Infer the ID type, additionally requiring a cased letter, so the all-zero ID returns null."""
    return when(upper(scode) != lower(scode), _id_type_by_format(scode))


def charset_id_type(scode: Column) -> Column:
    """Infer the type of IDs made of ASCII letters, digits and hyphens, including all-digit IDs; otherwise ''."""
    return coalesce(
        when(~scode.rlike("[^0-9A-Za-z-]"), _id_type_by_format(scode)), lit("")
    )


def platform_id_type(platform: Column) -> Column:
    """Map an event's platform to its ID type, ignoring case. Null for unknown platforms."""
    platform_lower = lower(platform)
    return when(platform_lower.isin(*IDFA_PLATFORMS), IDFA).when(
        platform_lower.isin(*ADID_PLATFORMS), ADID
    )


def is_excluded(scode: Column) -> Column:
    """Check whether the ID's prefix excludes it from targeting, regardless of its format."""
    return scode.startswith(EXCLUDED_PREFIX)


def is_eligible(scode: Column) -> Column:
    """Check whether the ID is eligible for a profile: it has a recognised type and is not excluded."""
    return (
        (_has_idfa_format(scode) | _has_adid_format(scode))
        & ~is_excluded(scode)
        & _has_non_digit(scode)
    )


def classify_device_id(scode: Column) -> Column:
    """Return the ID's type if it is eligible for a profile, otherwise the rejection reason."""
    return (
        when(scode.isNull() | (scode == ""), "missing")
        .when(scode.isin(*PLACEHOLDER_IDS), "placeholder")
        .when(is_excluded(scode), "cid")
        .otherwise(coalesce(device_id_type(scode), lit("untyped")))
    )
