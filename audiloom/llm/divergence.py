"""Measure term distribution divergence between sources in the same language and find their distinctive terms.

A term's share (scaled, smoothed frequency) is `1 + floor(SCALE * (count + 1) / (total + vocabulary))`. The distance
between shares p and q is `floor((p - q)^2 / q)`, a smoothed chi-square term. Integer arithmetic keeps the result
deterministic across machines and aggregation orders.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    substring_index,
)

from audiloom.llm.term_counts import SEPARATOR, TermCountConfig, TermCounts, count_terms
from audiloom.operators.frames import broadcast_if_small, repartition_by_keys
from audiloom.sources.scratch import materialize

SCALE = 1000**3
TOP_TERMS = 200
PANEL_SOURCES = 32

_VALUES_SCHEMA = "lang string, source string, item string, value bigint"


def audit_sources(
    docs: DataFrame,
    top_terms: int = TOP_TERMS,
    count_config: TermCountConfig = TermCountConfig(),
    panel_sources: int = PANEL_SOURCES,
) -> DataFrame:
    """Return the union of `source_distances` (part `pair`) and `distinctive_terms` (part `term`).

    The output columns are (lang, source, part, item, value, rank). Only the text, language and source columns are
    read, with nulls treated as empty strings. Duplicate rows are counted each time. Ties are broken by item in byte
    order. Empty input returns no rows.
    """
    counts = count_terms(docs, count_config)
    pairs = source_distances(counts, panel_sources).withColumn("part", lit("pair"))
    terms = distinctive_terms(counts, top_terms, panel_sources).withColumn(
        "part", lit("term")
    )
    return pairs.unionByName(terms).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def source_distances(
    counts: TermCounts, panel_sources: int = PANEL_SOURCES
) -> DataFrame:
    """Return pairwise source distances, summed over the vocabulary, as (lang, source, item, value, rank).

    Sources with no retained terms are included, and all distances are zero if the vocabulary is empty. Each task
    compares two panels (hash buckets of about `panel_sources` sources) on one shard, so its memory use does not
    grow with the number of sources or terms.
    """
    groups = _assign_panels(counts.groups, panel_sources)
    # Shard -1 computes a baseline as if neither source used any term. The real shards add corrections for their terms.
    shards = (
        counts.pages.select("lang", "shard")
        .union(groups.select("lang", lit(-1)))
        .distinct()
    )
    source_pages = shards.join(broadcast_if_small(groups), "lang").join(
        counts.pages, ["lang", "source", "shard"], "left"
    )
    replicated = source_pages.withColumn(
        "other", explode(sequence(lit(0), col("panels") - 1))
    )
    tiled = replicated.withColumns(
        {"low": least("panel", "other"), "high": greatest("panel", "other")}
    )
    tile_keys = ["lang", "shard", "low", "high"]
    partial_distances = (
        repartition_by_keys(tiled, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(_compare_panels, _VALUES_SCHEMA)
    )
    return _with_rank(
        partial_distances.groupBy("lang", "source", "item").agg(
            F.sum("value").alias("value")
        )
    )


def distinctive_terms(
    counts: TermCounts, top: int = TOP_TERMS, panel_sources: int = PANEL_SOURCES
) -> DataFrame:
    """Return each source's `top` most overrepresented terms relative to its language as a whole.

    The output columns are (lang, source, item, value, rank).
    """
    if top < 1:
        raise ValueError("at least one term must be asked for")
    pages = counts.pages.join(broadcast_if_small(counts.groups), ["lang", "source"])
    num_panels = counts.groups.count() // panel_sources + 1
    pages = pages.withColumn("panel", pmod(F.hash("lang", "source"), lit(num_panels)))
    shards = counts.shards.withColumn(
        "panel", explode(sequence(lit(0), lit(num_panels - 1)))
    )
    pages, shards = (
        repartition_by_keys(df, "shard", "panel").groupBy("shard", "panel")
        for df in (pages, shards)
    )
    candidates = pages.cogroup(shards).applyInArrow(
        partial(_top_terms_in_shard, top), _VALUES_SCHEMA
    )
    return _with_rank(
        candidates.withColumn("item", substring_index("item", SEPARATOR, 1))
    ).filter(col("rank") <= top)


def shares(counts: np.ndarray, smoothed_total: np.ndarray | int) -> np.ndarray:
    """Convert counts to scaled, smoothed frequencies. `smoothed_total` is the total count plus the vocabulary size.

    Long division keeps the result exact for up to 9e15 occurrences.
    """
    quotient = 0
    remainder = counts + 1
    smoothed_total = np.maximum(smoothed_total, 1)
    for _ in range(3):
        digits, remainder = np.divmod(remainder * 1000, smoothed_total)
        quotient = quotient * 1000 + digits
    return quotient + 1


def _chi_square_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _assign_panels(groups: DataFrame, panel_sources: int) -> DataFrame:
    panel_counts = groups.groupBy("lang").agg(
        ceil(count("*") / panel_sources).cast("int").alias("panels")
    )
    panel = pmod(F.hash("source"), col("panels"))
    return materialize(
        groups.join(panel_counts, "lang").withColumn("panel", panel), "source-panels"
    )


def _with_rank(df: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    return df.withColumn("rank", row_number().over(rank_window))


def _compare_panels(tile: pa.Table) -> pa.Table:
    slots, counts = (tile[name].combine_chunks() for name in ("slots", "counts"))
    smoothed_totals = tile["group_total"].to_numpy() + tile["vocabulary"].to_numpy()
    used_slots, col_indices = np.unique(slots.flatten().to_numpy(), return_inverse=True)
    row_indices = pc.list_parent_indices(slots).to_numpy()
    baseline = shares(np.zeros_like(smoothed_totals), smoothed_totals)
    dense = np.repeat(baseline[:, None], len(used_slots), axis=1)
    dense[row_indices, col_indices] = shares(
        counts.flatten().to_numpy(), smoothed_totals[row_indices]
    )
    baseline_weight = (
        tile["vocabulary"][0].as_py()
        if tile["shard"][0].as_py() < 0
        else -len(used_slots)
    )
    distances = np.stack(
        [_chi_square_terms(row, dense).sum(axis=1) for row in dense]
    ) + baseline_weight * _chi_square_terms(baseline[:, None], baseline)

    pair_mask = tile["other"].to_numpy()[:, None] == tile["panel"].to_numpy()
    source_indices, item_indices = np.nonzero(
        pair_mask & ~np.eye(len(tile), dtype=bool)
    )
    pairs = (
        tile.select(["lang", "source"])
        .take(source_indices)
        .append_column("item", tile["source"].take(item_indices))
    )
    return pairs.append_column(
        "value", pa.array(distances[source_indices, item_indices])
    )


def _top_terms_in_shard(top: int, pages: pa.Table, shard: pa.Table) -> pa.Table:
    keys = shard["keys"][0].values
    totals = shard["totals"][0].values.to_numpy()
    vocab_sizes = pages["vocabulary"].to_numpy()
    source_denominators, lang_denominators = (
        pages[name].to_numpy() + vocab_sizes for name in ("group_total", "lang_total")
    )
    results = [
        pa.schema(
            {"page": pa.int64(), "item": keys.type, "value": pa.int64()}
        ).empty_table()
    ]
    for page in range(len(pages)):
        slots, counts = (
            pages[name][page].values.to_numpy() for name in ("slots", "counts")
        )
        p = shares(counts, source_denominators[page])
        q = shares(totals[slots], lang_denominators[page])
        slots = slots[p > q]
        scores = _chi_square_terms(p, q)[p > q]
        is_top = scores >= np.sort(scores)[-top:].min(initial=SCALE**2)
        candidates = pa.table(
            {
                "page": np.full(is_top.sum(), page),
                "item": keys.take(slots[is_top]),
                "value": scores[is_top],
            }
        )
        results.append(
            candidates.sort_by([("value", "descending"), ("item", "ascending")])[:top]
        )
    candidates = pa.concat_tables(results)
    groups = pages.select(["lang", "source"]).take(candidates["page"])
    return groups.append_column("item", candidates["item"]).append_column(
        "value", candidates["value"]
    )
