"""Helpers for segment code arrays.

Stored arrays are deduplicated and sorted by code point, so equal sets compare as equal arrays.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    collect_set,
    lit,
    size,
    sort_array,
)


def string_array(values: Iterable[str | None]) -> Column:
    """Build an `array<string>` literal that keeps its type even when empty."""
    return array(*map(lit, values)).cast("array<string>")


def sorted_distinct_codes(codes: Column) -> Column:
    """Deduplicate and sort an array, dropping null elements. A null array becomes an empty array."""
    return coalesce(
        sort_array(array_except(codes, string_array([None]))), string_array([])
    )


def collect_codes(code: Column) -> Column:
    """Aggregate a group's distinct non-null codes into a sorted array.

    Partial aggregation runs before the shuffle, so a heavily skewed device only shuffles its distinct codes.
    """
    return sort_array(collect_set(code))


def contains_all(codes: Column, required_codes: Column) -> Column:
    """Check whether `codes` contains every element of `required_codes`. True if `required_codes` is empty."""
    return size(array_except(required_codes, codes)) == 0


def joined(codes: Column) -> Column:
    """Format an array as the comma-separated string used in reports."""
    return array_join(codes, ",")
