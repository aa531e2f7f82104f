"""Keyword search over dictionary labels and descriptions.

Matching is by literal, case-sensitive substring: '%', '_' and quotes have no special meaning.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    bool_or,
    col,
    concat,
    concat_ws,
    contains,
    explode,
    lit,
    size,
    split,
    substring,
    zip_with,
)

from audiloom.operators.entries import is_exposed

MATCH_OPERATORS = {"or": operator.or_, "and": operator.and_}
SEARCHED_COLUMNS = ("segment", "description")


def search_segments(
    dictionary: DataFrame,
    keywords: Sequence[str],
    match_mode: str = "or",
    exposed_only: bool = False,
) -> DataFrame:
    """Return (new_code, exposed) for codes with an entry containing any (`or`) or all (`and`) of the keywords."""
    if isinstance(keywords, str) or not keywords or not all(keywords):
        raise ValueError("a search needs a list of one or more non-empty words")
    if match_mode not in MATCH_OPERATORS:
        raise ValueError(f"words combine by 'or' or 'and', not by {match_mode!r}")
    is_match = reduce(
        MATCH_OPERATORS[match_mode],
        (_entry_contains(lit(keyword)) for keyword in keywords),
    )
    codes = (
        dictionary.filter(col("new_code").isNotNull())
        .groupBy("new_code")
        .agg(bool_or(is_match).alias("found"), bool_or(is_exposed()).alias("exposed"))
        .filter("found")
        .select("new_code", "exposed")
    )
    return codes.filter("exposed") if exposed_only else codes


def search_each_word(dictionary: DataFrame, keywords: DataFrame) -> DataFrame:
    """Join each row of `keywords` to every `new_code` with an entry containing its `word`.

    A unigram and bigram index limits the candidates to codes whose entries contain the keyword's first two
    characters at any position. This lets the search use equi-joins without missing any matches.
    """
    characters = col("characters")
    bigrams = zip_with(
        characters, F.slice(characters, 2, size(characters)), lambda x, y: concat(x, y)
    )
    tokenized = dictionary.select(
        "new_code", split(concat_ws(" ", *SEARCHED_COLUMNS), "").alias("characters")
    )
    ngrams = tokenized.select(
        "new_code", explode(array_union(characters, bigrams)).alias("opening")
    ).distinct()
    prefixes = keywords.filter(col("word") != "").withColumn(
        "opening", substring("word", 1, 2)
    )
    candidates = prefixes.join(ngrams, "opening").join(
        dictionary.select("new_code", *SEARCHED_COLUMNS), "new_code"
    )
    return (
        candidates.filter(_entry_contains(col("word")))
        .select(*keywords.columns, "new_code")
        .distinct()
    )


def _entry_contains(keyword: Column) -> Column:
    return reduce(
        operator.or_, (contains(column, keyword) for column in SEARCHED_COLUMNS)
    )
