"""Test data builders and DataFrame comparison helpers. All ids, names and codes in the tests are synthetic."""

import contextlib
import hashlib
import io
import random
import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from audiloom.sources.inputs import Inputs
from audiloom.sources.literals import create_local_df
from audiloom.sources.schemas import ENTRY_SCHEMA, INPUT_SCHEMAS, PROFILES

ZERO_ID = "00000000-0000-0000-0000-000000000000"


def adid(seed: int) -> str:
    return str(uuid.UUID(hashlib.md5(str(seed).encode()).hexdigest()))


def idfa(seed: int) -> str:
    return hashlib.md5(str(seed).encode()).hexdigest().upper()


def table(spark, name: str, rows):
    """Create a DataFrame from `rows` with the schema of the named input table."""
    return create_local_df(spark, rows, INPUT_SCHEMAS[name])


def make_inputs(spark, **rows_by_table) -> Inputs:
    """Build `Inputs` from the given rows. Unspecified tables are empty."""
    return Inputs(
        spark,
        **{
            name: table(spark, name, rows_by_table.get(name, []))
            for name in INPUT_SCHEMAS
        },
    )


def entry(
    new_code,
    old_code=None,
    namespace="target",
    exposure="yes",
    label=None,
    description=None,
):
    return (old_code or new_code, new_code, label, namespace, description, exposure)


def make_dictionary(spark, *entries):
    return create_local_df(spark, entries, ENTRY_SCHEMA)


def make_profiles(spark, codes_by_device, day="20230730"):
    rows = [
        (scode, sorted(codes), day, "adid") for scode, codes in codes_by_device.items()
    ]
    return create_local_df(spark, rows, PROFILES.schema)


def make_device_segments(spark, codes_by_device):
    """Build (scode, segment) rows with each pair included twice, since the input may contain duplicates."""
    rows = [(scode, code) for scode, codes in codes_by_device.items() for code in codes]
    return create_local_df(spark, rows * 2, "scode string, segment string")


def make_members(spark, devices_by_audience):
    rows = [
        (scode, audience, "adid")
        for audience, devices in devices_by_audience.items()
        for scode in devices
    ]
    return create_local_df(
        spark, rows, "scode string, custom_segment string, scode_type string"
    )


def make_devices(spark, ids):
    return create_local_df(spark, [(scode,) for scode in ids], "scode string")


def make_code_rule(
    audience, codes, operator="or", stat="use", day="20230701", words=()
):
    return (audience, stat, words, codes, operator, day)


def make_query_rule(audience, query, stat="use", day="20230701"):
    return (audience, stat, query, day)


def event(
    device, name="purchase", price="100", time=None, day="20230730", platform="Android"
):
    return (device, platform, name, price, time and datetime.fromisoformat(time), day)


def write_dirty_sample(sample_dir: Path, output_dir: Path) -> None:
    """Copy the sample tables in random row order, adding duplicate rows, duplicate keys and nulls where allowed."""
    rng = random.Random(0)
    for name in INPUT_SCHEMAS:
        source_table = pq.read_table(sample_dir / f"{name}.parquet")
        rows = source_table.to_pylist()
        nullable = [
            column
            for column in source_table.column_names
            if column not in ("day", "tsegment_cd", "row_no")
        ]
        for row in rng.sample(rows, len(rows) // 20 + 5):
            column = rng.choice(nullable)
            rows += [
                row,
                row | {column: None},
                row | {column: rng.choice(rows)[column]},
            ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            output_dir / f"{name}.parquet",
        )


def collect_row_counts(df, *columns) -> Counter:
    """Collect a DataFrame and count the occurrences of each row. Lists are converted to tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def collect_unique_rows(df, *columns) -> set:
    """Collect rows into a set, asserting that there are no duplicates. Single-column rows are unwrapped."""
    row_counts = collect_row_counts(df, *columns)
    assert set(row_counts.values()) <= {
        1
    }, f"repeated rows: {row_counts.most_common(3)}"
    return {row[0] if len(row) == 1 else row for row in row_counts}


def collect_segment_lists(profiles) -> dict:
    """Return the segment list for each device, asserting that device ids are unique."""
    pairs = collect_unique_rows(profiles, "scode", "segment_list")
    assert len(dict(pairs)) == len(pairs)
    return {scode: list(codes) for scode, codes in pairs}


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()
