"""Query rules: audiences defined by stored Spark SQL that returns an `scode` column.

Queries reference input tables by their names in `Inputs`, and the evaluation day as `'{day}'` or `:day`. Non-query
statements are never executed. This guards against mistakes but is not a sandbox: a query has the same
privileges as the session, so only trusted authors should be able to store rules.
"""

import logging
import re
import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    sequence,
    struct,
    when,
)

from audiloom.functions.days import parse_day
from audiloom.functions.identity import device_id_type, is_eligible
from audiloom.operators.frames import union_all
from audiloom.operators.query_faults import describe_query_error
from audiloom.sources.inputs import Inputs
from audiloom.sources.literals import create_local_df
from audiloom.sources.scratch import materialize

log = logging.getLogger(__name__)

DAY_PLACEHOLDER = "{day}"
QUERIES_PER_JOB = 32

_RULE_SCHEMA = (
    "custom_segment string, day string, copies int, query_id int, problem string"
)
_RESULT_SCHEMA = "query_id int, scode string, row_count bigint"
_VIEWS_LOCK = threading.Lock()


class RejectedQueryError(ValueError):
    """Raised when stored SQL is not a single valid query that returns an `scode` column."""


class RuleOutcome(NamedTuple):
    """Evaluation outcome of a rule row that occurs `copies` times. `problem` is None if it was accepted."""

    custom_segment: str
    day: str
    copies: int
    query_id: int
    problem: str | None


@dataclass(frozen=True)
class QueryRuleRun:
    """The outcome of every rule row, plus (query_id, scode, row_count) results for the accepted queries."""

    outcomes: Sequence[RuleOutcome]
    results: DataFrame

    @property
    def rejected(self) -> list[RuleOutcome]:
        return [outcome for outcome in self.outcomes if outcome.problem]

    def matches(self) -> DataFrame:
        """Return (scode, custom_segment, scode_type) per distinct query. Keeps all non-null IDs, eligible or not."""
        audiences = defaultdict(set)
        for outcome in self.outcomes:
            audiences[outcome.query_id].add(outcome.custom_segment)
        lookup = lit(
            [sorted(audiences[query_id]) for query_id in sorted(audiences)]
        ).cast("array<array<string>>")
        return self.results.filter(col("scode").isNotNull()).select(
            "scode",
            explode(lookup[col("query_id")]).alias("custom_segment"),
            device_id_type(col("scode")).alias("scode_type"),
        )

    def members(self) -> DataFrame:
        """Return matches deduplicated across all rule versions of each audience."""
        return self.matches().distinct()

    def report(self) -> DataFrame:
        """Return one row per rule row, with result counts if accepted or the reason if rejected."""
        aggs = {
            "row_count": F.sum("row_count"),
            "devices": count("scode"),
            "eligible_devices": count_if(is_eligible(col("scode"))),
        }
        query_stats = self.results.groupBy("query_id").agg(
            *(expr.alias(name) for name, expr in aggs.items())
        )
        accepted = col("problem").isNull()
        counts = (when(accepted, coalesce(name, lit(0))).alias(name) for name in aggs)
        rules = create_local_df(self.results.sparkSession, self.outcomes, _RULE_SCHEMA)
        df = rules.join(query_stats, "query_id", "left").withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        return df.select(
            "custom_segment", "day", accepted.alias("accepted"), *counts, "problem"
        )


def run_query_rules(rules: DataFrame, inputs: Inputs, day: str) -> QueryRuleRun:
    """Run the given rules for `day`. Rejected rules are logged and skipped without affecting the others.

    The distinct rules, which are hand-written, are collected to the driver so that Spark can plan their SQL.
    Query results stay on the cluster, and identical queries run only once.
    """
    rows = (
        rules.groupBy(
            "custom_segment", "day", coalesce("query", lit("")).alias("query")
        )
        .count()
        .collect()
    )
    query_ids = {
        query: index for index, query in enumerate(sorted({row.query for row in rows}))
    }

    plans, errors = {}, {}
    with _tables_as_temp_views(inputs, list(query_ids)):
        for query, query_id in query_ids.items():
            try:
                plans[query_id] = _analyze_query(inputs.spark, query, day)
            except RejectedQueryError as error:
                errors[query_id] = str(error)

    results, execution_errors = _execute_plans(plans)
    errors |= execution_errors
    outcomes = [
        RuleOutcome(
            audience, rule_day, copies, query_ids[query], errors.get(query_ids[query])
        )
        for audience, rule_day, query, copies in rows
    ]
    run = QueryRuleRun(
        outcomes,
        (
            union_all(results)
            if results
            else create_local_df(inputs.spark, [], _RESULT_SCHEMA)
        ),
    )
    for outcome in run.rejected:
        log.warning(
            "rejected the query of %s stored on %s: %s",
            outcome.custom_segment,
            outcome.day,
            outcome.problem,
        )
    return run


def validate_query(query: str, inputs: Inputs, day: str) -> None:
    """Raise RejectedQueryError unless `query` is a single query over the inputs returning `scode`. Reads no data."""
    with _tables_as_temp_views(inputs, [query]):
        _analyze_query(inputs.spark, query, day)


def _analyze_query(spark: SparkSession, query: str, day: str) -> DataFrame:
    """Analyze a stored query without executing it, and return its (scode, computed) projection.

    `computed` is always true, but forces evaluation of every column so that column pruning cannot hide errors.
    """
    parse_day(day)
    if not query.strip():
        raise RejectedQueryError("the rule has no text")
    rendered_sql = query.replace(DAY_PLACEHOLDER, day)
    params = {"day": day} if ":day" in rendered_sql else None
    with _reject_on_query_error():
        # `spark.sql` executes commands eagerly, so validate with DESCRIBE QUERY, which only accepts a single query.
        spark.sql(f"DESCRIBE QUERY {rendered_sql}", params)
        result = spark.sql(rendered_sql, params)
        computed = (
            octet_length(struct("*").cast("string")) > 0
            if len(result.columns) > 1
            else lit(True)
        )
        return result.select(
            col("scode").cast("string").alias("scode"), computed.alias("computed")
        )


def _execute_plans(
    plans: Mapping[int, DataFrame],
) -> tuple[list[DataFrame], dict[int, str]]:
    """Materialize the plans and return their results, plus error messages keyed by query ID.

    Plans are batched into shared jobs. If a batch fails with a data error, each of its plans is retried individually.
    """
    results, errors = [], {}
    batches = list(batched(plans, QUERIES_PER_JOB))
    while batches:
        query_ids = batches.pop()
        try:
            with _reject_on_query_error():
                batch_df = union_all(
                    plans[query_id].withColumn("query_id", lit(query_id))
                    for query_id in query_ids
                )
                counts_df = batch_df.groupBy("query_id", "scode").agg(
                    count_if("computed").alias("row_count")
                )
                results.append(materialize(counts_df, "query-results"))
        except RejectedQueryError as error:
            if len(query_ids) == 1:
                errors[query_ids[0]] = str(error)
            else:
                batches += batched(query_ids, 1)
    return results, errors


@contextmanager
def _reject_on_query_error() -> Iterator[None]:
    """Re-raise errors caused by the query as RejectedQueryError.

    Cluster and storage errors propagate: they must fail the run rather than produce an empty audience.
    """
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if (reason := describe_query_error(error)) is None:
            raise
        raise RejectedQueryError(reason) from error


@contextmanager
def _tables_as_temp_views(inputs: Inputs, texts: Sequence[str]) -> Iterator[None]:
    """Register the input tables referenced in `texts` as temp views, restoring any shadowed views on exit."""
    spark = inputs.spark
    catalog = inputs.spark.catalog
    tokens = set(re.findall(r"\w+", " ".join(texts).lower()))
    tables = {name: inputs[name] for name in inputs.names if name.lower() in tokens}
    with _VIEWS_LOCK:
        existing_names = [
            name
            for name in tables
            if catalog.tableExists(name) and catalog.getTable(name).isTemporary
        ]
        shadowed_views = {name: spark.table(name) for name in existing_names}
        try:
            for name, table in tables.items():
                table.createOrReplaceTempView(name)
            yield
        finally:
            for name in tables:
                catalog.dropTempView(name)
            for name, table in shadowed_views.items():
                table.createTempView(name)
