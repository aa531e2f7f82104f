"""Incremental secret scanning across all versions of all files.

Each text is a blob, content-addressed by its SHA-256. The ledger records which rule versions have been applied to each
blob, along with their findings. A scan applies each rule once to every blob it has not yet processed, then joins the
findings back to all occurrences of those blobs. The ledger stores only offsets, never the secrets themselves.
"""

import uuid
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    element_at,
    flatten,
    inline,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from audiloom.llm.columns import blockwise_udf, unique_column_name, sanitize_text
from audiloom.llm.joins import lookup, salted_join
from audiloom.llm.secret_rules import RULES, SecretRule
from audiloom.llm.spans import replace_spans
from audiloom.operators.frames import broadcast_if_small, fits_broadcast
from audiloom.sources.folders import Folder
from audiloom.sources.literals import create_local_df
from audiloom.sources.scratch import materialize

_FINDINGS_SCHEMA = "array<struct<rule: string, start: int, end: int>>"
_ENTRY_SCHEMA = f"blob binary, rules array<string>, findings {_FINDINGS_SCHEMA}"
_COMPLETE = "_COMPLETE"
_REPLACES = "_REPLACES"


class SecretLedger:
    """A ledger of scan results, used with one rule set and stored in a folder accessible to all executors.

    Each scan writes a subfolder that is ignored until marked complete, so a failed scan is safe to retry.
    Findings from rule versions no longer in the set are retained but not reported. A small scan shuffles only the
    entries for its own blobs. Use `compact` to reduce the number of active subfolders.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Sequence[SecretRule] = RULES
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._rules = tuple(rules)
        self._versions = lit([rule.version for rule in rules])

    def entries(self) -> DataFrame:
        """Return (blob, rules, findings), with one row per processed blob in each active scan or compaction."""
        return self._read(self._live_scans())

    def compact(self) -> list[str]:
        """Merge all complete scans into one with a single row per blob, and return the superseded folder paths.

        No files are deleted. The commit is atomic, so compaction can safely fail or run concurrently with a scan.
        """
        if len(live_scans := self._live_scans()) > 1:
            merge_aggs = (
                array_distinct(flatten(collect_list(name))).alias(name)
                for name in ("rules", "findings")
            )
            self._add(
                self._read(live_scans).groupBy("blob").agg(*merge_aggs),
                replaces=[*live_scans, *self._replaced_scans()],
            )
        return [(self._folder / name).path for name in self._replaced_scans()]

    def scan(self, df: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Scan for secrets and return each row's `keys` (e.g. path and revision), hex `blob` hash and `spans`.

        Spans are (kind, start, end) in code points, sorted by start and then by rule order. Keys may be null or
        duplicated: each row gets the spans of its own text. Null text is treated as the empty blob.
        Texts are never truncated, other columns are ignored, and empty input returns no rows.
        A key column named `blob` or `spans` is renamed to `blob_` or `spans_`.
        """
        blob_index, entries = self._catch_up(df, keys)
        joined_df = salted_join(
            blob_index, self._spans(entries), ["blob"], "site", "left"
        )
        key_aliases = {
            key: (
                unique_column_name(df, key.lower())
                if key.lower() in ("blob", "spans")
                else key
            )
            for key in keys
        }
        key_cols = [col("place")[key].alias(name) for key, name in key_aliases.items()]
        blob_hex = lower(F.hex("blob"))
        return joined_df.select(
            *key_cols, blob_hex.alias("blob"), coalesce("spans", array()).alias("spans")
        )

    def redact(
        self, df: DataFrame, keys: Sequence[str] = ("doc_id",), mask: str = "[REDACTED]"
    ) -> DataFrame:
        """Replace every secret with `mask`, preserving all rows and columns. Rows without secrets are unchanged."""
        _, entries = self._catch_up(df, keys)
        blob_col, site_col, spans_col = (
            unique_column_name(df, name) for name in ("blob", "site", "spans")
        )
        hashed_df = df.withColumns(
            {blob_col: _content_hash(), site_col: xxhash64(*keys)}
        )
        joined_df = lookup(
            hashed_df,
            self._spans(entries).toDF(blob_col, spans_col),
            [blob_col],
            site_col,
            "left",
        )
        return replace_spans(joined_df, col(spans_col), mask).drop(
            blob_col, site_col, spans_col
        )

    def _complete_scans(self) -> list[str]:
        return [
            name
            for name in self._folder.names("scan-")
            if (self._folder / name).is_marked(_COMPLETE)
        ]

    def _live_scans(self) -> list[str]:
        complete = self._complete_scans()
        return sorted(set(complete) - self._replaced_by(complete))

    def _replaced_scans(self) -> list[str]:
        complete = self._complete_scans()
        return sorted(set(complete) & self._replaced_by(complete))

    def _replaced_by(self, scans: Sequence[str]) -> set[str]:
        compactions = (
            scan_dir
            for name in scans
            if (scan_dir := self._folder / name).is_marked(_REPLACES)
        )
        return {
            name
            for compaction in compactions
            for name in compaction.read_text(_REPLACES).split()
        }

    def _read(self, scans: Sequence[str]) -> DataFrame:
        paths = [(self._folder / name).path for name in scans]
        return (
            self._spark.read.schema(_ENTRY_SCHEMA).parquet(*paths)
            if paths
            else create_local_df(self._spark, [], _ENTRY_SCHEMA)
        )

    def _add(self, entries: DataFrame, replaces: Sequence[str] = ()) -> None:
        scan_dir = self._folder / f"scan-{uuid.uuid4().hex}"
        entries.write.parquet(scan_dir.path)
        if replaces:
            scan_dir.write_text(_REPLACES, "\n".join(replaces))
        scan_dir.mark(_COMPLETE)

    def _catch_up(
        self, df: DataFrame, keys: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Scan and record all unprocessed (blob, rule version) pairs.

        Return a (place, site, blob) index of the input rows and a superset of the ledger entries for those blobs.
        `place` is a struct of the key columns, and `site` is their hash.
        """
        key_struct = struct(*keys).alias("place")
        key_hash = xxhash64(*keys).alias("site")
        hashed_df = df.select(
            key_struct, key_hash, _content_hash().alias("blob"), "text"
        )
        blob_index = materialize(hashed_df.drop("text"), "blob-index")
        can_prefilter = bool(self._live_scans()) and fits_broadcast(
            blob_index.select("blob")
        )

        def load_entries() -> DataFrame:
            ledger_df = self.entries()
            return (
                ledger_df.join(
                    broadcast(blob_index.select("blob")), "blob", "left_semi"
                )
                if can_prefilter
                else ledger_df
            )

        assignments = materialize(
            self._orders(blob_index, load_entries()), "scan-orders"
        )
        if not assignments.filter(size("rules") > 0).isEmpty():
            pending_df = _with_pending_rules(hashed_df, assignments).filter(
                size("rules") > 0
            )
            findings = blockwise_udf(
                partial(_apply_rules, self._rules), _FINDINGS_SCHEMA
            )(sanitize_text(), "rules")
            new_entries = pending_df.select(
                "blob", "rules", findings.alias("findings")
            ).dropDuplicates(["blob"])
            rule_versions = transform(
                "rules", lambda rule_idx: self._versions[rule_idx]
            )
            self._add(new_entries.withColumn("rules", rule_versions))
        return blob_index, load_entries()

    def _orders(self, blob_index: DataFrame, entries: DataFrame) -> DataFrame:
        """Return (blob, site, rules), assigning all of a blob's pending rule indices to just one of its sites."""
        rule_indices = transform(
            "rules",
            lambda version: array_position(self._versions, version).cast("int") - 1,
        )
        applied_df = entries.groupBy("blob").agg(
            flatten(collect_list(rule_indices)).alias("seen")
        )
        pending_rules = array_except(
            lit(list(range(len(self._rules)))), coalesce("seen", array())
        )
        blobs = (
            blob_index.groupBy("blob")
            .agg(F.min("site").alias("site"))
            .join(applied_df, "blob", "left")
        )
        assignments = blobs.select("blob", "site", pending_rules.alias("rules"))
        sites = (
            blob_index.select("blob", "site")
            .distinct()
            .join(assignments, ["blob", "site"], "left")
        )
        return sites.withColumn("rules", coalesce("rules", array()))

    def _spans(self, entries: DataFrame) -> DataFrame:
        """Return (blob, spans) for blobs with findings from the current rule versions."""
        findings = entries.select("blob", inline("findings"))
        rule_pos = array_position(self._versions, col("rule")).cast("int")
        sorted_spans = sort_array(
            collect_set(struct("start", rule_pos.alias("listed"), "end"))
        )
        kinds = lit([rule.kind for rule in self._rules])

        def label_span(span: Column) -> Column:
            kind = element_at(kinds, span["listed"])
            return struct(
                kind.alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
            )

        return (
            findings.filter(rule_pos > 0)
            .groupBy("blob")
            .agg(transform(sorted_spans, label_span).alias("spans"))
        )


def _content_hash() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _with_pending_rules(hashed_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Attach each text's pending rules from `orders`, joining only assignments that differ from the most common one.

    Most sites need the same rules: all on the first scan, none on later scans, and one after a rule changes. Texts
    are shuffled only if the overrides are too large to broadcast, and then `site` in the join key prevents skew.
    """
    default_rules = lit(
        orders.groupBy("rules").count().orderBy(desc("count")).first()["rules"]
    ).cast("array<int>")
    overrides = broadcast_if_small(orders.filter(col("rules") != default_rules))
    return hashed_df.join(overrides, ["blob", "site"], "left").withColumn(
        "rules", coalesce("rules", default_rules)
    )


def _apply_rules(
    rules: Sequence[SecretRule], texts: pa.Array, orders: pa.Array
) -> list[list[tuple]]:
    findings = [[] for _ in range(len(texts))]
    row_indices = pc.list_parent_indices(orders)
    rule_indices = orders.flatten()
    for rule_idx, rule in enumerate(rules):
        pending_rows, version = (
            row_indices.filter(pc.equal(rule_indices, rule_idx)),
            rule.version,
        )
        for row_idx in pending_rows.filter(
            pc.match_substring_regex(texts.take(pending_rows), rule.hint)
        ).to_pylist():
            findings[row_idx] += [
                (version, start, end)
                for start, end in rule.spans(texts[row_idx].as_py())
            ]
    return findings
