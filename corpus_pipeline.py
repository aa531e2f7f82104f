"""Build a training sample from raw documents: filter toxicity, deduplicate, decontaminate, redact secrets and balance.

Each stage takes the SparkSession, the previous stage's output and the directory of the corpus tables. All stages
preserve extra columns, process texts without truncation, and return an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from audiloom.llm.decontamination import drop_contaminated
from audiloom.llm.mixing import draw_sample, with_tokens_and_topic
from audiloom.llm.queries import BALANCED_MIXTURE, TOKENIZER
from audiloom.llm.secret_ledger import SecretLedger
from audiloom.llm.simhash import SimHash, drop_near_duplicates
from audiloom.llm.tables import read_table
from audiloom.llm.token_counts import TokenCounter, resolve_tokenizer_path
from audiloom.llm.toxicity import drop_toxic, fit_toxicity_model
from audiloom.session import build_session
from audiloom.sources.folders import Folder
from audiloom.sources.scratch import materialize, new_scratch_path, scratch_scope

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024 * 1024

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Decorate a stage to cap the session's Arrow batches at `ARROW_BATCH_BYTES`, unless a size is already set.

    Operators process blocks of that size anyway. With Spark's 64 MB default, each task holds several off-heap copies
    of a much larger batch.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
            spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
        return stage(spark, docs, sf_dir)

    return wrapper


@in_small_batches
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on all labelled documents and drop the rows it classifies as toxic.

    Rows are classified by text only, regardless of id. If there are no toxic examples, all rows are kept.
    """
    return drop_toxic(
        docs,
        fit_toxicity_model(
            docs, read_table(spark, sf_dir, "labels"), discover=True, max_rows=None
        ),
    )


@in_small_batches
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Identical rows also count as duplicates, and all null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=3))


@in_small_batches
def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% of their words in benchmark passages, regardless of id. Keep texts without words."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


@in_small_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret and update `n_chars`. No row is dropped, and null texts stay null."""
    return SecretLedger(spark, new_scratch_path(spark, "secret-ledger")).redact(docs)


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced by source, language and topic, and add or replace `probability`.

    The `n_tokens` and `topic` columns are computed if missing. Any shortfall in a small source is redistributed to
    the others. A null source, language or topic is treated as a separate category.
    """
    enriched_df = with_tokens_and_topic(
        docs, TokenCounter.prove(resolve_tokenizer_path(TOKENIZER))
    )
    return draw_sample(
        materialize(enriched_df, "described-documents"), BALANCED_MIXTURE
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, each reading the previous stage's Parquet output.

    A stage's scratch tables and intermediate input are deleted once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = Folder(spark, new_scratch_path(spark, name))
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(output.path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(output.path)
        previous_output = output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a clean, balanced training sample."
    )
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sample, as Parquet")
    args = parser.parse_args()
    with scratch_scope():
        run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
