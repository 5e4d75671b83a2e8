"""Tests for file-based tables and scratch storage. The corrupt files are synthetic."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chatterlake.sources.location import Location
from chatterlake.sources.scratch import discard, materialize, create_scratch_folder
from chatterlake.sources.table import DayTable, RecordTable, Table, day_folder
from tests.support import DAY, to_multiset, days_ago, get_file_mtimes, make_df

EARLIER_DAY = days_ago(10)


@pytest.fixture
def days(spark, tmp_path):
    return DayTable(Location(spark, str(tmp_path / "days")), {"n": "bigint"})


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, run_day="date", n="bigint")


def read_stored_rows(table):
    return to_multiset(table.read().select("run_day", "n"))


def test_missing_table_reads_as_empty_with_schema(days, rows):
    empty_df = days.read()
    days.append(rows((DAY, 1)))
    assert empty_df.isEmpty() and empty_df.dtypes == days.read().dtypes


def test_dates_are_stored_only_in_zero_padded_partition_paths(spark, days, rows):
    assert days.append(rows((EARLIER_DAY, 1))) == (1, ["year=2024/month=01/day=05"])
    assert to_multiset(days.read()) == to_multiset(
        [(EARLIER_DAY, 1, "2024", "01", "05")]
    )
    (file,) = get_file_mtimes(days.location)
    assert spark.read.parquet(str(file)).columns == ["n"]


def test_replace_leaves_other_partitions_untouched(days, rows):
    days.append(rows((EARLIER_DAY, 1), (DAY, 2)))
    mtimes_before = get_file_mtimes(days.location / day_folder(EARLIER_DAY))
    days.replace(rows((DAY, 3)))
    assert read_stored_rows(days) == to_multiset([(EARLIER_DAY, 1), (DAY, 3)])
    days.replace(rows(), [day_folder(DAY)])
    assert read_stored_rows(days) == to_multiset([(EARLIER_DAY, 1)])
    assert get_file_mtimes(days.location / day_folder(EARLIER_DAY)) == mtimes_before


def test_replacing_partition_with_itself_compacts_it(days, rows):
    for n in range(3):
        days.append(rows((DAY, n)))
    days.replace(days.read_days([DAY]))
    assert (
        len(get_file_mtimes(days.location)) == 1 and read_stored_rows(days).total() == 3
    )


def test_replace_handles_partition_values_that_need_escaping(spark, tmp_path):
    table = Table(
        Location(spark, str(tmp_path)), {"n": "bigint", "site": "string"}, ["site"]
    )
    for n in range(2):
        table.replace(
            make_df(spark, [(n, "a/b:c")], **table.columns), table.partitions()
        )
    assert to_multiset(table.read()) == to_multiset([(1, "a/b:c")])


def test_replace_clears_partition_markers(days, rows):
    append_result = days.append(rows((EARLIER_DAY, 1), (DAY, 2)))
    days.mark(append_result.partitions, "_SEEN")
    days.replace(rows((DAY, 3)))
    assert days.unmarked("_SEEN") == [day_folder(DAY)]


@pytest.mark.parametrize("write", [DayTable.append, DayTable.replace])
def test_failed_write_leaves_table_unchanged(spark, days, rows, write):
    days.append(rows((DAY, 1)))
    failing_df = spark.range(100).select(
        F.lit(DAY).alias("run_day"), F.expr("1 DIV (99 - id) AS n")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write(days, failing_df, regroup=False)
    assert read_stored_rows(days) == to_multiset([(DAY, 1)])


def test_append_ignores_temporary_files_from_killed_job(days, rows):
    days.append(rows((DAY, 1)))
    root = Path(days.location.uri)
    shutil.copytree(
        root / "year=2024", root / "_temporary/0/task_1_0000_m_000000/year=2023"
    )
    days.append(rows((DAY, 2)))
    assert read_stored_rows(days) == to_multiset([(DAY, 1), (DAY, 2)])


def test_read_raises_on_corrupt_file(days, rows):
    days.append(rows((DAY, 1)))
    Path(days.location.uri, day_folder(DAY), "part-junk.parquet").write_text(
        "not Parquet"
    )
    with pytest.raises(Exception, match="part-junk"):
        days.read().collect()


def test_record_table_preserves_raw_json(spark, tmp_path):
    table = RecordTable(Location(spark, str(tmp_path)), {"n": "bigint"})
    raw_json = '{"z": 1.50,\r\n"a": {"deep": ["x\\ny", null]}}'
    table.append(
        make_df(
            spark, [(DAY, 7, raw_json)], run_day="date", n="bigint", record="string"
        )
    )
    (file,) = get_file_mtimes(table.location)
    assert (
        file.read_text()
        == '{"record":{"z": 1.50,"a": {"deep": ["x\\ny", null]}},"n":7}\n'
    )
    nested_col = F.variant_get("record", "$.a.deep[0]", "string")
    assert to_multiset(table.read().select("n", nested_col)) == to_multiset(
        [(7, "x\ny")]
    )


def test_materialized_rows_are_computed_once(spark):
    materialized_df = materialize(spark.range(5).select(F.current_timestamp()), "test")
    assert materialized_df.collect() == materialized_df.collect()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "test"
        )


def test_scratch_folder_falls_back_to_warehouse_dir_in_local_mode(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": str(tmp_path)}.get
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert Path(create_scratch_folder(spark, "test").uri).parent == tmp_path


def test_only_materialized_tables_are_discarded(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    external_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(spark.range(3), "test")
    scratch_file = Location(spark, materialized_df.inputFiles()[0])
    discard(external_df, materialized_df)
    assert (external_df.count(), scratch_file.exists()) == (3, False)
