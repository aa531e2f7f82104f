"""Feature extraction and holdout splitting for profiles."""

from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import md5, substring

from audiloom.operators.profiles import held_codes

HOLDOUT_DIGITS = ("0", "1", "2", "3")


def is_held_out(scode: Column) -> Column:
    """Return whether a device is in the deterministic 25% holdout set, whose labels are reserved for evaluation."""
    return substring(md5(scode), 1, 1).isin(*HOLDOUT_DIGITS)


def fit_code_vectorizer(profiles: DataFrame) -> Transformer | None:
    """Fit a vectorizer that encodes `segment_list` as sparse binary `features`. Return None if there are no codes."""
    vocab_size = held_codes(profiles).select("segment").distinct().count()
    if vocab_size == 0:
        return None
    return CountVectorizer(
        vocabSize=vocab_size, binary=True, inputCol="segment_list", outputCol="features"
    ).fit(profiles)
