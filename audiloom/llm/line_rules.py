"""Document quality filters implemented with built-in Spark functions only.

Boilerplate lines shared by many documents of a host, such as menus and legal notices, are removed, and documents with
too little remaining text are rejected. Two base rules apply first: minimum word count and maximum repetition.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from audiloom.llm.columns import let, unique_column_name, sanitize_text, expand_struct
from audiloom.llm.joins import document_key, lookup
from audiloom.sources.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class LineRules:
    """Filter thresholds. Percentages refer to words, except `max_host_percent`, which refers to a host's documents.

    A line is frequent if the number of its host's documents that contain it exceeds `max_documents` and also exceeds
    either `max_host_percent` or the absolute limit `max_on_any_host`. A document must have at least `min_words`
    words, both before and after frequent lines are removed, and must retain `min_kept_percent` of its words. At most
    `max_repeat_percent` of its words may be in repeated n-grams of `window` words.
    """

    max_documents: int = 5
    max_host_percent: float = 0.5
    min_words: int = 10
    min_kept_percent: int = 30
    window: int = 5
    max_repeat_percent: int = 20
    max_on_any_host: int = 100


def text_statistics(text: Column, window: int = 5) -> Column:
    """Return a struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`.

    Words are delimited by ASCII whitespace. A duplicate line is a non-blank line that exactly matches an earlier one.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))

    def compute_stats(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            "n_repeat_words": _count_repeated_words(words, window),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(_words(text), compute_stats)


def hash_lines(docs: DataFrame, host: str = "source") -> DataFrame:
    """Return (document, host, number, line, n_words) for each non-blank line. `host` and `line` are 64-bit hashes.

    Lines are normalized before hashing by lowercasing, collapsing whitespace and replacing each run of digits with 0.
    """
    numbered = posexplode(split(sanitize_text(), "\n")).alias("number", "line")
    keyed = docs.select(
        document_key().alias("document"), xxhash64(host).alias("host"), "text"
    )
    normalized = trim(
        regexp_replace(
            regexp_replace(lower("line"), "[0-9]+", "0"),
            _IRREGULAR_WHITESPACE_PATTERN,
            " ",
        )
    )
    lines = (
        keyed.select("document", "host", numbered)
        .filter(col("line").rlike(_WORD_PATTERN))
        .withColumn("line", normalized)
    )
    space_count = octet_length("line") - octet_length(replace("line", lit(" ")))
    return lines.withColumns({"line": xxhash64("line"), "n_words": space_count + 1})


def find_frequent_lines(lines: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return (host, line, documents) for the lines from `hash_lines` that are frequent according to `rules`.

    Counts are exact. Partial aggregation in each task keeps large hosts and very common lines from becoming hot keys.
    """
    line_counts = lines.groupBy("host", "line").agg(
        count_distinct("document").alias("documents")
    )
    host_counts = lines.groupBy("host").agg(
        count_distinct("document").alias("host_documents")
    )
    candidates = lookup(
        line_counts.filter(col("documents") > rules.max_documents),
        host_counts,
        ["host"],
        "line",
        "inner",
    )
    exceeds_host_percent = 100 * col("documents") > rules.max_host_percent * col(
        "host_documents"
    )
    frequent = candidates.filter(
        exceeds_host_percent | (col("documents") > rules.max_on_any_host)
    )
    return frequent.drop("host_documents")


def apply_line_rules(
    docs: DataFrame, host: str = "source", rules: LineRules = LineRules()
) -> DataFrame:
    """Add `text_statistics`, `base_failed`, `removed_lines`, `removed_words`, `kept` and `clean_text` to every row.

    Null hosts are grouped as one host, and only documents with at least one word count towards a host's total. Rows
    with the same id and text count as one document and get the same result; null ids are treated like any other id.
    Null or empty texts have no words and are not kept. Texts are shuffled only if `text` or `clean_text` is used
    downstream. Empty input returns no rows. Other columns pass through, but any that share a name with an output
    column are overwritten.
    """
    lines = materialize(hash_lines(docs, host), "lines")
    removed_lines = lookup(
        lines,
        find_frequent_lines(lines, rules).drop("documents"),
        ["host", "line"],
        "document",
        "inner",
    )
    summary = struct(
        collect_list("number").alias("numbers"), F.sum("n_words").alias("n_words")
    )
    key_col = unique_column_name(docs, "document")
    removal_col = unique_column_name(docs, "loss")
    removals = (
        removed_lines.distinct()
        .groupBy(struct("document", "host").alias(key_col))
        .agg(summary.alias(removal_col))
    )

    keyed = docs.withColumn(
        key_col, struct(document_key().alias("document"), xxhash64(host).alias("host"))
    )
    with_stats = expand_struct(
        keyed, text_statistics(sanitize_text(), rules.window)
    ).join(removals, key_col, "left")
    word_count = col("n_words")
    removed_indices = coalesce(col(removal_col)["numbers"], array())
    removed_words = coalesce(col(removal_col)["n_words"], lit(0))
    base_failed = (word_count < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    too_few_remaining = (word_count - removed_words < rules.min_words) | (
        100 * (word_count - removed_words) < rules.min_kept_percent * word_count
    )
    result_columns = {
        "base_failed": base_failed,
        "removed_lines": size(removed_indices).cast("long"),
        "removed_words": removed_words,
        "kept": ~base_failed & ~too_few_remaining,
        "clean_text": let(
            split(sanitize_text(), "\n"),
            lambda all_lines: _remove_lines(all_lines, removed_indices),
        ),
    }
    return with_stats.withColumns(result_columns).drop(key_col, removal_col)


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _remove_lines(lines: Column, removed_indices: Column) -> Column:
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed_indices)
    return array_join(transform(retained_indices, lambda index: lines[index]), "\n")


def _count_repeated_words(words: Column, window: int) -> Column:
    """Count the words covered by n-grams of length `window` that occur more than once.

    A cheap check for distinct hashes rules out repetition in most texts. For the rest, sorting the n-grams makes
    duplicates adjacent, so the cost is never quadratic.
    """
    starts = sequence(lit(0), size(words) - window)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(window)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, index - 1)["words"],
                get(sorted_ngrams, index + 1)["words"],
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        lengths = transform(
            repeated_starts,
            lambda start, index: least(
                lit(window), get(repeated_starts, index + 1) - start
            ),
        )
        return aggregate(lengths, lit(0), lambda total, count: total + count)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    all_distinct = size(array_distinct(hashes)) == size(words) - window + 1
    exact_count = let(
        let(sort_array(transform(starts, build_ngram_struct)), find_repeated_starts),
        count_covered_words,
    )
    return when(size(words) <= window, 0).when(all_distinct, 0).otherwise(exact_count)
