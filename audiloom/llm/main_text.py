"""Main text extraction from web pages with a recurrent block labeller.

Each page is parsed into a sequence of leaf blocks, featurized by tag path, hashed words and shape.
A bidirectional LSTM runs over the whole sequence and classifies each block as article text or boilerplate.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from audiloom.llm.columns import blockwise_udf, sanitize_text, expand_struct
from audiloom.llm.html_blocks import Block, parse_page
from audiloom.llm.lstm import BiLSTM, TrainingConfig, fit_lstm
from audiloom.llm.page_lessons import LabelledPage, generate_training_pages
from audiloom.llm.samples import bounded_sample, lot
from audiloom.llm.tag_paths import featurize_pages

MAX_TRAINING_PAGES = 250
MAX_TRAINING_PAGE_BYTES = 256 * 1024
NUM_LAYOUTS = 5_000


def fit_labeller_on_pages(
    examples: Iterable[LabelledPage], config: TrainingConfig = TrainingConfig()
) -> BiLSTM:
    """Train a block labeller on complete labelled pages, from `generate_training_pages` or labelled manually."""
    examples = [example for example in examples if example.labels]
    labels = [np.array(example.labels, np.float32) for example in examples]
    return fit_lstm(
        [featurize_pages([example.page]) for example in examples], labels, config
    )


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
    layouts: int = NUM_LAYOUTS,
    config: TrainingConfig = TrainingConfig(),
) -> BiLSTM:
    """Train on `layouts` synthetic pages, filled with text from a deterministic sample of (page_id, html).

    The sample has at most `max_pages` rows and excludes pages larger than `max_page_bytes`.
    """
    eligible = pages.filter(octet_length("html").between(1, max_page_bytes))
    sample = bounded_sample(
        eligible.select("page_id", "html"), lot("page_id", "html"), max_pages
    )
    sample_html = sorted(
        {row[0] for row in sample.select(sanitize_text("html")).collect()}
    )
    return fit_labeller_on_pages(
        generate_training_pages(sample_html, layouts, config.seed), config
    )


def score_blocks(
    labeller: BiLSTM, pages: Sequence[str]
) -> list[tuple[list[Block], np.ndarray]]:
    """Return each page's blocks and the probability that each block belongs to the article."""
    parsed_pages = [parse_page(html) for html in pages]
    sequences = featurize_pages(parsed_pages)
    scores_by_page = np.split(
        labeller.probabilities(sequences), np.cumsum(sequences.lengths)
    )[:-1]
    return [
        (page.blocks, scores)
        for page, scores in zip(parsed_pages, scores_by_page, strict=True)
    ]


def extract_main_text(pages: DataFrame, labeller: BiLSTM) -> DataFrame:
    """Add `text`, the article's blocks joined by spaces, and the counts `n_blocks` and `n_kept_blocks`.

    Each page is processed in full and independently, without a shuffle, so null or duplicate ids and URLs have no
    effect. The text is empty if `html` is null or empty, or if the page has no article.
    Empty input gives empty output. Other columns pass through, unless an output column of the same name replaces them.
    """
    extract_udf = blockwise_udf(
        partial(_extract_articles, labeller),
        "text string, n_blocks bigint, n_kept_blocks bigint",
    )
    return expand_struct(pages, extract_udf(sanitize_text("html")))


def _extract_articles(labeller: BiLSTM, pages: pa.Array) -> list[tuple[str, int, int]]:
    extracted = []
    for blocks, scores in score_blocks(labeller, pages.to_pylist()):
        article_texts = [block.text for block in compress(blocks, scores >= 0.5)]
        extracted.append((" ".join(article_texts), len(blocks), len(article_texts)))
    return extracted
