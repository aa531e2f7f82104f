import uuid
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from audiloom.operators.dictionary import brand_entries
from audiloom.sources.brand_file import read_brand_file, write_brand_file
from audiloom.sources.folders import Folder
from audiloom.sources.inputs import Inputs
from audiloom.sources.scratch import materialize, new_scratch_path, scratch_scope
from tests.builders import collect_row_counts, collect_unique_rows, table

HEADER = ",old_code,new_code,segment,table_name,description,exposure"


def test_day_partition_column_is_read_as_string(spark, tmp_path):
    table(spark, "carriers", [("a", 1, "20230730")]).write.partitionBy("day").parquet(
        f"{tmp_path}/carriers.parquet"
    )
    assert collect_unique_rows(Inputs(spark, str(tmp_path))["carriers"]) == {
        ("a", 1, "20230730")
    }


def test_unknown_input_raises_key_error(spark, tmp_path):
    with pytest.raises(KeyError):
        Inputs(spark, str(tmp_path))["coupons"]


def test_brand_values_round_trip_through_csv(spark, tmp_path):
    # Synthetic values that CSV readers are known to mangle.
    values = [
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        "\n",
        " padded ",
        " ",
        "007",
    ]
    values += ["NA", "null", "1e3", "\\N", "#note", "벨로쥰 👟", "\ttab", "x" * 50_000]
    rows = [
        (number, value, value, value, value, value, value)
        for number, value in enumerate([*values, "", None])
    ]
    write_brand_file(table(spark, "brands", rows * 2), str(tmp_path / "brands"))
    expected = Counter({(value,) * 6: 2 for value in values}) + Counter(
        {(None,) * 6: 4}
    )
    assert (
        collect_row_counts(
            brand_entries(read_brand_file(spark, str(tmp_path / "brands")))
        )
        == expected
    )


def test_reads_spreadsheet_exported_brand_file_with_bom_and_crlf(spark, tmp_path):
    path = tmp_path / "brands.csv"
    path.write_bytes(
        f'{HEADER}\r\n0,09,b1,"A, ""B""",category,,yes\r\n'.encode("utf-8-sig")
    )
    assert collect_unique_rows(read_brand_file(spark, str(path))) == {
        (0, "09", "b1", 'A, "B"', "category", None, "yes")
    }


def test_rejects_brand_file_with_swapped_columns(spark, tmp_path):
    path = tmp_path / "brands.csv"
    path.write_text(
        HEADER.replace("old_code,new_code", "new_code,old_code")
        + "\n0,b1,9,A,category,,yes\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_brand_file(spark, str(path)).collect()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert collect_unique_rows(materialized_df) == {0, 1, 2}
    assert all(
        str(Path(checkpoint_dir.removeprefix("file:"))) in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_tables_created_in_scope(spark):
    outer_df = materialize(spark.range(3), "numbers")
    with scratch_scope():
        scoped_files = materialize(outer_df, "numbers").inputFiles()
    assert scoped_files and not any(
        Folder(spark, path).exists() for path in scoped_files
    )
    assert collect_unique_rows(outer_df) == {0, 1, 2}


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(sparkContext=spark_context, conf={}), "anything"
        )
