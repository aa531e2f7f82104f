"""The segment dictionary: a single table that maps five taxonomies to global codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    inline,
    lit,
    nullif,
    struct,
)

from audiloom.operators.categories import (
    PINNED_EDITION,
    category_entries,
    filter_edition,
    override_labels,
)
from audiloom.operators.entries import CARRIER_NAMESPACE, EXPOSED, is_exposed
from audiloom.operators.frames import union_all
from audiloom.operators.regions import geo_entries
from audiloom.operators.targets import TargetPolicy, target_entries
from audiloom.sources.inputs import Inputs
from audiloom.sources.literals import create_local_df
from audiloom.sources.schemas import ENTRY_COLUMNS, ENTRY_SCHEMA

# Mobile carrier names by predicted code, plus the code prefix and description for their dictionary entries.
CARRIERS = {0: "SKT", 1: "KT", 2: "LGU", 3: "ETC"}
CARRIER_PREFIX = "112233"
CARRIER_DESCRIPTION = "112233 임의 접두사"

# Namespace for source codes that are already global and are therefore looked up by `new_code`.
GLOBAL_NAMESPACE = ""


def carrier_entries(spark: SparkSession) -> DataFrame:
    """Return one exposed dictionary entry per mobile carrier."""
    rows = (
        (
            str(code),
            f"{CARRIER_PREFIX}{code}",
            name,
            CARRIER_NAMESPACE,
            CARRIER_DESCRIPTION,
            EXPOSED,
        )
        for code, name in CARRIERS.items()
    )
    return create_local_df(spark, rows, ENTRY_SCHEMA)


def brand_entries(brands: DataFrame) -> DataFrame:
    """Return the prebuilt brand entries without their index. The only cleanup is replacing empty strings with null."""
    return brands.select(*ENTRY_COLUMNS).replace("", None)


def build_dictionary(
    inputs: Inputs,
    category_edition: str = PINNED_EDITION,
    target_policy: TargetPolicy = TargetPolicy(),
) -> DataFrame:
    """Union all five taxonomies, keeping duplicates and conflicts for `find_dictionary_conflicts` to report.

    The optional `label_corrections` input table (lv4_code, label) overrides product labels.
    """
    categories = filter_edition(inputs["categories"], category_edition)
    if "label_corrections" in inputs.names:
        categories = override_labels(categories, inputs["label_corrections"])
    return union_all(
        [
            target_entries(inputs["targets"], target_policy),
            category_entries(categories),
            geo_entries(inputs["regions"]),
            carrier_entries(inputs.spark),
            brand_entries(inputs["brands"]),
        ]
    )


def find_dictionary_conflicts(dictionary: DataFrame) -> DataFrame:
    """Find codes with multiple entries and summarize how those entries differ."""
    code_stats = (
        dictionary.filter(col("new_code").isNotNull())
        .groupBy("new_code")
        .agg(
            count("*").alias("entries"),
            count_distinct(struct(*ENTRY_COLUMNS)).alias("variants"),
            count_distinct("table_name").alias("namespaces"),
            (bool_or(is_exposed()) & bool_or(~is_exposed())).alias("mixed_exposure"),
        )
    )
    return code_stats.filter(col("entries") > 1)


def code_exposure(dictionary: DataFrame) -> DataFrame:
    """Return one (new_code, exposed) row per code. A code is exposed if any of its entries is exposed."""
    entries_with_code = dictionary.filter(col("new_code").isNotNull())
    return entries_with_code.groupBy("new_code").agg(
        bool_or(is_exposed()).alias("exposed")
    )


def lookup_keys(dictionary: DataFrame) -> DataFrame:
    """Return (namespace, code, new_code, exposed) for both lookup keys of each entry.

    An entry is keyed by its old code in its own namespace and by its new code in the global namespace. Having
    both in one table lets a single join translate the codes of all sources and check their exposure.
    """
    taxonomy_key = struct(
        nullif(col("table_name"), lit(GLOBAL_NAMESPACE)).alias("namespace"),
        col("old_code").alias("code"),
    )
    global_key = struct(
        lit(GLOBAL_NAMESPACE).alias("namespace"), col("new_code").alias("code")
    )
    keys = dictionary.select(
        inline(array(taxonomy_key, global_key)),
        "new_code",
        is_exposed().alias("exposed"),
    )
    return keys.dropna(subset=["namespace", "code"])


def build_exposed_lookup(dictionary: DataFrame) -> DataFrame:
    """Build a deduplicated (namespace, code, segment) lookup from source codes to exposed global codes."""
    exposed = lookup_keys(dictionary).filter(col("exposed") & (col("new_code") != ""))
    return exposed.select(
        "namespace", "code", col("new_code").alias("segment")
    ).distinct()
