"""Corpus sampling that matches target token shares along several dimensions at once.

Tokens are summed per cell, a combination of values such as source, language and topic. Iterative proportional
fitting (raking) then adjusts each cell's probability until the expected tokens of every value meet its target.
Each document is sampled with the probability of its cell.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from audiloom.llm.columns import (
    blockwise_udf,
    language_hash,
    named,
    unique_column_name,
    sanitize_text,
    expand_struct,
)
from audiloom.llm.joins import lookup
from audiloom.llm.raking import Factors, MarginalSums, log_weights, rake, sum_cells
from audiloom.llm.samples import lot
from audiloom.llm.sharing import share
from audiloom.llm.token_counts import TokenCounter
from audiloom.llm.topics import NUM_TOPICS, fit_topic_model
from audiloom.operators.frames import union_all
from audiloom.sources.scratch import materialize

log = logging.getLogger(__name__)

# Limit on distinct values across all dimensions, whose factors are held in memory and sent to tasks. Cells have no limit.
MAX_VALUES = 4_000_000

_DERIVED_COLUMN_TYPES = {"n_tokens": "bigint", "topic": "int"}


class UnmetTargetsError(ValueError):
    """Raised when the corpus cannot meet the targets of a strict mixture."""


@dataclass(frozen=True)
class Temperature:
    """Shares proportional to each value's token count raised to `exponent`: 1 keeps the distribution, 0 is uniform."""

    exponent: float


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration: `budget` is the fraction of all tokens to sample, and `targets` gives shares by column.

    A target is a `Temperature` or a mapping of value to weight, where None matches null and unlisted values get zero.
    Sampling is without replacement. A value with too few tokens is included in full, and its deficit is redistributed
    to the others in proportion to their weights. If targets conflict, the first column takes priority.

    Unmet targets are reported in the `Calibration`. A deviation above `allowed_miss` of the budget logs a warning, or
    raises if `strict`. Up to `local_cells` cells are aggregated on the driver, and more in Spark, with equal results.
    """

    targets: Mapping[str, Temperature | Mapping[object, float]]
    budget: float = 0.5
    seed: int = 0
    tolerance: float = 1e-6
    allowed_miss: float = 1e-3
    strict: bool = False
    local_cells: int = 200_000

    def __post_init__(self):
        if not self.targets or not 0 < self.budget <= 1 or self.tolerance < 1e-12:
            raise ValueError(
                "a mixture needs a target, a budget in (0, 1] and a tolerance of at least 1e-12"
            )
        explicit_targets = [
            target
            for target in self.targets.values()
            if not isinstance(target, Temperature)
        ]
        if any(weight < 0 for target in explicit_targets for weight in target.values()):
            raise ValueError("target weights cannot be negative")


@dataclass(frozen=True)
class Calibration:
    """The fitted `probabilities` of a mixture, as (cell, probability), and their deviation from the targets.

    `shortfall` is the fraction of the budget that no targeted value can supply. `misplaced` is the fraction allocated
    to values in excess of their targets, in the column where that is largest.
    """

    mixture: Mixture
    probabilities: DataFrame
    shortfall: float
    misplaced: float


def with_tokens_and_topic(
    docs: DataFrame, counter: TokenCounter, num_topics: int = NUM_TOPICS
) -> DataFrame:
    """Add `n_tokens` and a learned `topic`, skipping any that already exists. Materialize the result before mixing."""
    existing_cols = {name.lower() for name in docs.columns}
    column_fns = {}
    if "n_tokens" not in existing_cols:
        # Broadcast the counter so that its cache of tokenized words is reused across tasks.
        broadcast_counter = share(docs.sparkSession, counter)
        column_fns["n_tokens"] = lambda texts, _: broadcast_counter.value.count(texts)
    if "topic" not in existing_cols:
        column_fns["topic"] = fit_topic_model(docs, num_topics).topics

    def derive_columns(texts: pa.Array, languages: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [fn(texts, languages) for fn in column_fns.values()], list(column_fns)
        )

    schema = ", ".join(f"{name} {_DERIVED_COLUMN_TYPES[name]}" for name in column_fns)
    return (
        expand_struct(
            docs,
            blockwise_udf(derive_columns, schema)(sanitize_text(), language_hash(docs)),
        )
        if column_fns
        else docs
    )


def calibrate(
    docs: DataFrame, mixture: Mixture, tokens: str = "n_tokens"
) -> Calibration:
    """Fit sampling probabilities by raking the token counts of all rows. Null or negative counts are treated as zero."""
    cells, marginals = _compute_cells_and_marginals(docs, mixture, tokens)
    values = [marginal["value"].to_numpy() for marginal in marginals]
    budget = mixture.budget * marginals[0]["tokens"].to_numpy().sum()
    if cells.count() <= mixture.local_cells:
        sum_fn = partial(
            sum_cells, *_index_cells(values, cells.toArrow().sort_by("cell"))
        )
    else:
        sum_fn = partial(_sum_cells_distributed, cells, values)
    raked = rake(
        sum_fn,
        [marginal["wish"].to_numpy() for marginal in marginals],
        budget,
        mixture.tolerance,
    )

    shortfall = max(budget - raked.expected[0].sum(), 0) / (budget or 1)
    misplaced = max(
        (fitted - target).clip(0).sum()
        for fitted, target in zip(raked.expected, raked.targets)
    ) / (budget or 1)
    if max(shortfall, misplaced) > mixture.allowed_miss:
        message = f"{shortfall:.1%} of the budget cannot be supplied, and {misplaced:.1%} falls on the wrong values"
        if mixture.strict:
            raise UnmetTargetsError(message)
        log.warning(message)
    probabilities = cells.mapInArrow(
        partial(_compute_probabilities, values, raked.factors),
        "cell bigint, probability double",
    )
    return Calibration(mixture, probabilities, float(shortfall), float(misplaced))


def with_probabilities(docs: DataFrame, calibration: Calibration) -> DataFrame:
    """Add each row's sampling `probability`, which is zero for cells that had no tokens during calibration."""
    cell_col, draw_col, rate_col = (
        unique_column_name(docs, name) for name in ("cell", "draw", "rate")
    )
    keyed = docs.withColumns(
        {
            cell_col: _cell_key(calibration.mixture),
            draw_col: _sampling_draw(calibration.mixture),
        }
    )
    joined = lookup(
        keyed,
        calibration.probabilities.toDF(cell_col, rate_col),
        [cell_col],
        draw_col,
        "left",
    )
    return joined.withColumn("probability", coalesce(col(rate_col), lit(0.0))).drop(
        cell_col, draw_col, rate_col
    )


def is_sampled(mixture: Mixture) -> Column:
    """Return whether a row is sampled, given its `probability`. The random draw depends only on the seed and `doc_id`."""
    return _sampling_draw(mixture) < col("probability")


def mix(docs: DataFrame, mixture: Mixture, tokens: str = "n_tokens") -> DataFrame:
    """Add each row's calibrated `probability`, a `selected` flag, and the overall `shortfall` and `misplaced`
    fractions of the calibration.

    Sampling is deterministic, and rows with the same id (including null) get the same random draw. Null is treated
    as a regular value in target columns. Empty input gives empty output. Other columns pass through, unless an
    output column of the same name replaces them.
    """
    calibration = calibrate(docs, mixture, tokens)
    metric_cols = {
        name: lit(round(getattr(calibration, name), 5))
        for name in ("shortfall", "misplaced")
    }
    return with_probabilities(docs, calibration).withColumns(
        {"selected": is_sampled(mixture)} | metric_cols
    )


def draw_sample(
    docs: DataFrame, mixture: Mixture, tokens: str = "n_tokens"
) -> DataFrame:
    """Return the rows that `mix` selects, adding only their `probability`."""
    return with_probabilities(docs, calibrate(docs, mixture, tokens)).filter(
        is_sampled(mixture)
    )


def mixture_report(
    mixed: DataFrame, columns: Sequence[str], tokens: str = "n_tokens"
) -> DataFrame:
    """Aggregate the output of `mix` into available, expected and selected tokens for each value of each column."""
    values = [
        struct(lit(name).alias("dimension"), named(name).cast("string").alias("value"))
        for name in columns
    ]
    unpivoted = mixed.select(
        inline(array(*values)), named(tokens).alias("tokens"), "probability", "selected"
    )
    return unpivoted.groupBy("dimension", "value").agg(
        F.sum("tokens").alias("available"),
        F.sum(col("tokens") * col("probability")).alias("expected"),
        F.sum(col("tokens") * col("selected").cast("int")).alias("selected"),
    )


def _cell_key(mixture: Mixture) -> Column:
    return xxhash64(*(xxhash64(named(name)) for name in mixture.targets))


def _sampling_draw(mixture: Mixture) -> Column:
    return lot(lit(mixture.seed), "doc_id")


def _compute_cells_and_marginals(
    docs: DataFrame, mixture: Mixture, tokens: str
) -> tuple[DataFrame, list[pa.Table]]:
    """Return the materialized cells (cell, tokens, value_0, ...) and each dimension's marginal (value, tokens, wish).

    All values are hashed, and marginals are sorted by that hash. `wish` is the target weight.
    """
    names = [f"value_{i}" for i in range(len(mixture.targets))]
    values = [
        named(column).alias(name)
        for column, name in zip(mixture.targets, names, strict=True)
    ]
    total = F.sum(greatest(named(tokens).try_cast("double"), lit(0))).alias("tokens")
    cells = (
        docs.groupBy(_cell_key(mixture).alias("cell"), *values)
        .agg(total)
        .filter(col("tokens") > 0)
    )
    cells = materialize(cells, "mixture-cells")
    marginals = union_all(
        _compute_marginal(cells, i, target)
        for i, target in enumerate(mixture.targets.values())
    )
    if cells.count() * len(names) > MAX_VALUES and marginals.count() > MAX_VALUES:
        raise ValueError(
            f"shares for over {MAX_VALUES:,} values cannot be fitted; group the small ones first"
        )
    table = marginals.toArrow().sort_by("value")
    by_dimension = [
        table.filter(table["dimension"].to_numpy() == i) for i in range(len(names))
    ]
    return cells.withColumns({name: xxhash64(name) for name in names}), by_dimension


def _compute_marginal(
    cells: DataFrame, dimension: int, target: Temperature | Mapping[object, float]
) -> DataFrame:
    if isinstance(target, Temperature):
        target_weight = F.pow("tokens", target.exponent)
    else:
        weight_cases = [
            when(col("value").eqNullSafe(value), float(weight))
            for value, weight in target.items()
        ]
        target_weight = coalesce(*weight_cases, lit(0.0))
    totals = cells.groupBy(col(f"value_{dimension}").alias("value")).agg(
        F.sum("tokens").alias("tokens")
    )
    return totals.withColumn("wish", target_weight).withColumns(
        {"value": xxhash64("value"), "dimension": lit(dimension)}
    )


def _index_cells(
    values: Sequence[np.ndarray], cells: pa.Table | pa.RecordBatch
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the cells' indices into each dimension's sorted `values`, along with the cells' token counts."""
    indices = [
        np.searchsorted(dim_values, cells[f"value_{i}"].to_numpy())
        for i, dim_values in enumerate(values)
    ]
    return indices, cells["tokens"].to_numpy()


def _sum_cells_distributed(
    cells: DataFrame, values: Sequence[np.ndarray], dimension: int, factors: Factors
) -> MarginalSums:
    """Run `sum_cells` in one scan of the materialized cells, shuffling one row per value per batch and writing nothing."""

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = sum_cells(*_index_cells(values, batch), dimension, factors)
            indices = np.flatnonzero(sums.possible)
            yield pa.record_batch(
                [indices, *(column[indices] for column in sums)],
                ["place", *MarginalSums._fields],
            )

    batch_sums = cells.mapInArrow(
        sum_batches,
        ", ".join(
            ["place bigint", *(f"{name} double" for name in MarginalSums._fields)]
        ),
    )
    indices, *totals = (
        batch_sums.groupBy("place").sum(*MarginalSums._fields).toArrow().columns
    )
    return MarginalSums(
        *(
            np.bincount(indices.to_numpy(), column.to_numpy(), len(values[dimension]))
            for column in totals
        )
    )


def _compute_probabilities(
    values: Sequence[np.ndarray], factors: Factors, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_log_weights = log_weights(factors, _index_cells(values, batch)[0])
        yield pa.record_batch(
            [batch["cell"], np.exp(np.minimum(cell_log_weights, 0))],
            ["cell", "probability"],
        )
