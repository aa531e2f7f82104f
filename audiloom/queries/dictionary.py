"""Queries on the taxonomies and the segment dictionary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from audiloom.operators import categories, dictionary, regions, targets
from audiloom.operators.frames import union_all
from audiloom.operators.search import search_segments
from audiloom.queries import common_sql as sql
from audiloom.queries.common import EXAMPLE_WORDS
from audiloom.sources.brand_file import read_brand_file, write_brand_file
from audiloom.sources.inputs import Inputs
from audiloom.sources.scratch import new_scratch_path


def target_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dictionary entries for the interest, demographic and hidden target segments."""
    return targets.target_entries(Inputs(spark, data_dir)["targets"])


TARGET_ENTRIES_SQL = sql.TARGET_ENTRIES


def segment_name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the names of hidden target segments into top level, leaf and keyword."""
    return targets.split_segment_names(Inputs(spark, data_dir)["targets"])


SEGMENT_NAME_PARTS_SQL = f"""
SELECT tsegment_cd, split_part(replace(name, ' ', ''), '>', 1) AS depth1,
    trim(replace(regexp_replace(name, '(?s)^.* > ', ''), '-', ''), ' ') AS depth2,
    string_split(depth1, '_')[-1] AS keyword
FROM ({sql.FLAGGED_TARGETS}) WHERE hidden
"""


def segment_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target segment families, excluding test entries."""
    return targets.segment_families(Inputs(spark, data_dir)["targets"])


SEGMENT_FAMILIES_SQL = """
SELECT min(spelling) AS name
FROM (SELECT replace(name, ' ', '') AS compact, regexp_extract(compact, '^[^>_]*') AS spelling FROM targets)
WHERE compact IS NOT NULL AND lower(split_part(compact, '_', 1)) NOT IN ('test', '테스트')
GROUP BY lower(spelling)
"""


def category_entries(
    spark: SparkSession, data_dir: str, edition: str = categories.PINNED_EDITION
) -> DataFrame:
    """Return dictionary entries for the product taxonomy's leaf categories, with their full paths."""
    return categories.category_entries(
        categories.filter_edition(Inputs(spark, data_dir)["categories"], edition)
    )


CATEGORY_ENTRIES_SQL = sql.CATEGORY_ENTRIES


def category_nodes(
    spark: SparkSession, data_dir: str, edition: str = categories.PINNED_EDITION
) -> DataFrame:
    """Return the nodes at all four levels of the product taxonomy, keyed by global code."""
    return categories.category_nodes(
        categories.filter_edition(Inputs(spark, data_dir)["categories"], edition)
    )


CATEGORY_NODES_SQL = (
    f"SELECT code, level, min(name) AS name FROM ({sql.CATEGORY_ANCESTRY}) GROUP BY ALL"
)


def category_label_overrides(
    spark: SparkSession, data_dir: str, edition: str = categories.PINNED_EDITION
) -> DataFrame:
    """Return an edition's leaf categories with label overrides from the latest edition."""
    editions = Inputs(spark, data_dir)["categories"]
    corrected = categories.override_labels(
        categories.filter_edition(editions, edition),
        categories.get_latest_labels(editions),
    )
    return corrected.select(
        categories.global_code(categories.LEAF_LEVEL).alias("new_code"),
        col("lv4_name").alias("segment"),
        categories.category_path().alias("description"),
        "corrected",
    )


CATEGORY_LABEL_OVERRIDES_SQL = """
WITH corrections AS (
    SELECT lv4_code, min(lv4_name) AS correction FROM categories
    WHERE day = (SELECT max(day) FROM categories) AND lv4_name <> '' GROUP BY lv4_code)
SELECT '304' || lv4_code AS new_code, coalesce(correction, lv4_name) AS segment,
    lv1_name || '>' || lv2_name || '>' || lv3_name || '>' || segment AS description,
    segment IS DISTINCT FROM lv4_name AS corrected
FROM categories LEFT JOIN corrections USING (lv4_code) WHERE day = '20230701'
"""


def geo_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home and work dictionary entries for each region."""
    return regions.geo_entries(Inputs(spark, data_dir)["regions"])


GEO_ENTRIES_SQL = sql.GEO_ENTRIES


def with_brands_from_csv(inputs: Inputs) -> Inputs:
    """Return the inputs with `brands` round-tripped through the CSV format of the manually maintained brand file."""
    csv_dir = new_scratch_path(inputs.spark, "brand-file")
    write_brand_file(inputs["brands"], csv_dir)
    return inputs.replacing(brands=read_brand_file(inputs.spark, csv_dir))


def brand_file_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predefined brand entries as read from their CSV file."""
    return dictionary.brand_entries(
        with_brands_from_csv(Inputs(spark, data_dir))["brands"]
    )


BRAND_FILE_ENTRIES_SQL = sql.BRAND_ENTRIES


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate segment codes in the dictionary, where codes should be unique."""
    return dictionary.find_dictionary_conflicts(
        dictionary.build_dictionary(Inputs(spark, data_dir))
    )


DICTIONARY_CONFLICTS_SQL = f"""
SELECT new_code, sum(copies)::BIGINT AS entries, count(*) AS variants, count(DISTINCT table_name) AS namespaces,
    count(*) FILTER (exposure = 'yes') NOT IN (0, count(*)) AS mixed_exposure
FROM (SELECT *, count(*) AS copies FROM ({sql.DICTIONARY}) WHERE new_code IS NOT NULL GROUP BY ALL)
GROUP BY new_code HAVING entries > 1
"""


def segment_keyword_search(
    spark: SparkSession,
    data_dir: str,
    any_words: Sequence[str] = EXAMPLE_WORDS,
    all_words: Sequence[str] = ("Zorvelk", "누벨람"),
) -> DataFrame:
    """Return the codes whose entries match any of `any_words` (`way` = 'or') or all of `all_words` (`way` = 'and')."""
    entries = dictionary.build_dictionary(Inputs(spark, data_dir))
    return union_all(
        search_segments(entries, words, match_mode).select(
            lit(match_mode).alias("way"), "*"
        )
        for match_mode, words in (("or", any_words), ("and", all_words))
    )


SEGMENT_KEYWORD_SEARCH_SQL = f"""
SELECT way, new_code, new_code IN ({sql.EXPOSED_CODES}) AS exposed
FROM (
    SELECT 'or' AS way, new_code FROM ({sql.DICTIONARY}) WHERE {sql.entry_contains(EXAMPLE_WORDS, "OR")}
    UNION SELECT 'and', new_code FROM ({sql.DICTIONARY}) WHERE {sql.entry_contains(["Zorvelk", "누벨람"], "AND")})
WHERE new_code IS NOT NULL
"""
