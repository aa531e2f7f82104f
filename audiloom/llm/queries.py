"""Predefined queries. Each applies one operator with its standard settings to a full table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    element_at,
    least,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from audiloom.llm.chunk_dedup import remove_repeated_passages
from audiloom.llm.decontamination import find_overlap
from audiloom.llm.divergence import audit_sources
from audiloom.llm.line_rules import apply_line_rules
from audiloom.llm.main_text import extract_main_text, fit_block_labeller
from audiloom.llm.manifest import build_manifest
from audiloom.llm.mixing import Mixture, Temperature, mix, with_tokens_and_topic
from audiloom.llm.piece_model import PieceModel
from audiloom.llm.pieces import round_trip
from audiloom.llm.quality_classifier import fit_quality_model, score_quality
from audiloom.llm.secret_ledger import SecretLedger
from audiloom.llm.secret_rules import BASE_RULES, REPORT_RULES
from audiloom.llm.simhash import near_duplicate_groups
from audiloom.llm.tables import read_table
from audiloom.llm.token_counts import TokenCounter, count_tokens, resolve_tokenizer_path
from audiloom.llm.toxicity import fit_toxicity_model, score_toxicity
from audiloom.sources.scratch import materialize, new_scratch_path

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
QUALITY_THRESHOLD = 0.3
# Sample half of the tokens, split equally across sources, slightly upweighting rare languages and topics.
BALANCED_MIXTURE = Mixture(
    {"source": Temperature(0), "lang": Temperature(0.8), "topic": Temperature(0.8)},
    budget=0.5,
)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the 2,048-token context window."""
    counter = TokenCounter.prove(resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), counter)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Return the secret spans in each document, with counts and a digest for the three base rules.

    An assignment's span runs from the start of its name to the end of its value.
    If `ledger_dir` is set, texts scanned by an earlier call are not rescanned.
    """
    ledger = SecretLedger(
        spark, ledger_dir or new_scratch_path(spark, "secret-ledger"), REPORT_RULES
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


SECRET_COUNTS_SQL = r"""
SELECT doc_id,
    len([v FOR v IN regexp_extract_all(coalesce(text, ''),
        '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2) IF length(v) >= 6]
    ) AS n_assign,
    len(regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]{16,}')) AS n_access,
    len(regexp_extract_all(coalesce(text, ''), '[0-9a-f]{24,}')) AS n_hex
FROM documents
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and report what was removed from each document."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    has_repeats = (col("removed_chars") > 0).alias("has_repeats")
    return deduped_df.select(
        "doc_id", has_repeats, "removed_chars", "removed_spans", "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of a deterministic 20% split for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "weakest_term"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the per-category probabilities that contribute to it.

    The categories are two severity levels and `n_kinds` abuse types (zero if the labelled documents contain none).
    """
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels"), discover=True
    )
    n_kinds = lit(len(model.kinds)).alias("n_kinds")
    return score_toxicity(docs, model).select(
        "doc_id", "toxic", "toxicity", "category_scores", n_kinds
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a count and digest of the matched items, and the spans to remove."""
    overlap_df = find_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return overlap_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated", "spans"
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sized AS (
    SELECT *, unnest(if(is_item, [least(len(words), 13)],
        (SELECT list(DISTINCT least(len(words), 13)) FROM texts WHERE is_item))) AS size
    FROM texts
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM sized WHERE size > 0
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
        FROM windows d JOIN windows b USING (phrase) WHERE b.is_item AND NOT d.is_item
    ) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, dropping boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extract_main_text(pages, fit_block_labeller(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def balanced_sample(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's sampling probability and selection flag, balancing by source, language and topic.

    `shortfall` is the fraction of the token budget that the corpus cannot supply, and `misplaced` is the fraction
    that it cannot supply in the target proportions.
    """
    counter = TokenCounter.prove(resolve_tokenizer_path(TOKENIZER, tokenizer_dir))
    enriched_df = with_tokens_and_topic(
        read_table(spark, data_dir, "documents"), counter
    )
    metadata_df = materialize(
        enriched_df.select("doc_id", "source", "lang", "topic", "n_tokens"),
        "described-documents",
    )
    return mix(metadata_df, BALANCED_MIXTURE)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules after per-source boilerplate removal, with its metrics."""
    results_df = apply_line_rules(
        read_table(spark, data_dir, "documents"), host="source"
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "removed_lines", "removed_words"
    )


LINE_RULE_VERDICTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS phrase
    FROM docs
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS word
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1))
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, source, regexp_extract_all(regexp_replace(lower(unnest(lines)), '[0-9]+', '0', 'g'),
        '[^\x20\x09-\x0D]+') AS line
    FROM docs
), losses AS (
    SELECT doc_id, count(*) AS lost_lines, sum(len(line))::BIGINT AS lost_words
    FROM (FROM lines QUALIFY count(DISTINCT doc_id) OVER (PARTITION BY source, line)
        > greatest(5, least(100, count(DISTINCT doc_id) OVER (PARTITION BY source) / 200)))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words - coalesce(lost_words, 0) >= greatest(10, 0.3 * n_words) AS kept,
    coalesce(lost_lines, 0) AS removed_lines, coalesce(lost_words, 0) AS removed_words
FROM docs LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
"""


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digest and its inclusion proof against the table's root hash."""
    return build_manifest(read_table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from every other source and its top 200 overrepresented terms, per language."""
    return audit_sources(read_table(spark, data_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, text FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, 1 + 1000000000 * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, q, coalesce(n, 0) AS used,
        1 + 1000000000 * (used + 1) // sum(used + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
), items AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item, coalesce(distance, 0) AS value
    FROM sources own JOIN sources other ON own.lang = other.lang AND own.source <> other.source
    LEFT JOIN (
        SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS distance
        FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
    ) summed ON (summed.lang, summed.source, summed.item) = (own.lang, own.source, other.source)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE used > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Hash each document's SentencePiece ids and decoded text, and count the bytes that fit in 2,048 tokens."""
    model = PieceModel.read(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    return round_trip(
        read_table(spark, data_dir, "documents"), model, keep=["doc_id"]
    ).select(
        "doc_id",
        size("ends").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        element_at("ends", least(size("ends"), lit(CONTEXT_TOKENS))).alias(
            "context_bytes"
        ),
    )
