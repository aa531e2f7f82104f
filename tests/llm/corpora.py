"""Small synthetic corpora, including edge cases that every operator must handle."""

from collections import Counter
from random import Random

import duckdb

from audiloom.sources.literals import create_local_df

SYLLABLES = "ka lo mi ren tu sha vé nor ßi pel quo din ba ex ul ñe".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "two words",
    "İSTANBUL ΟΔΥΣΣΕΥΣ é 😀 漢字\x00\x1f\x85 end",
    "\n\nx\r\n",
]
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "result Document fact salt found latest blob site loss cell draw row a.b".split()
)


def prose(seed, num_words=80):
    rng = Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding the `CONFLICTING_COLUMNS`."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    full_rows = [
        (*row, "en", None if row[1] is None else len(row[1]), *CONFLICTING_COLUMNS)
        for row in rows_with_source
    ]
    extra_fields = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    schema = f"doc_id bigint, text string, source string, lang string, n_chars bigint, {extra_fields}"
    return create_local_df(spark, full_rows, schema).coalesce(2)


def with_edge_case_rows(rows):
    """Return `rows` followed by the edge-case texts, a very long text, a duplicate row, a duplicate id and a null id."""
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, 9000)) + [
        (9100, prose("long", 25_000))
    ]
    return [
        *rows,
        *edge_cases,
        *[(9101, prose("twice"))] * 2,
        (9101, prose("reused")),
        (None, prose("nameless")),
    ]


def collect_and_check_extra_columns(df):
    """Collect the rows, asserting that all extra columns and their values are preserved."""
    rows = df.collect()
    assert set(CONFLICTING_COLUMNS) <= set(df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows


def assert_matches_reference_sql(df, query, data_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(query)
    assert Counter(map(tuple, df.select(*expected.columns).collect())) == Counter(
        expected.fetchall()
    )
