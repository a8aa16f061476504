"""Tests for sinks, the demographics CSV reader, the shared folder and stored table merges."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from casetally.sources.demographics import SHEET_HEADERS, read_dimension
from casetally.storage import journal
from casetally.storage.sinks import write_table
from casetally.storage.stored_table import StoredTable
from casetally.storage.workspace import resolve_output_folder, get_shared_folder
from tests.support import rows, write_files

SCHEMA = "key int, value string"


def test_write_table_overwrites_own_output_but_not_unrelated_files(spark, tmp_path):
    write_table(spark.range(5).withColumn("part", F.col("id")), str(tmp_path), ["part"])
    assert rows(write_table(spark.range(1), str(tmp_path))) == [(0,)]
    (tmp_path / "thesis.txt").write_text("precious")
    with pytest.raises(FileExistsError, match="thesis.txt"):
        write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").read_text() == "precious"


def test_write_table_does_not_overwrite_output_of_another_job(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path / "theirs"))
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 3


def test_read_dimension_handles_bom_and_crlf(spark, tmp_path):
    header = ",".join(SHEET_HEADERS.values())
    write_files(
        tmp_path, {"sheet.csv": [f"\ufeff{header}\r", "India,Goa,150,70,30,0.75,\r"]}
    )
    assert rows(read_dimension(spark, str(tmp_path / "sheet.csv"))) == [
        ("India", "Goa", 150, 70, 30, 0.75, None)
    ]


def test_read_dimension_rejects_reordered_columns(spark, tmp_path):
    write_files(
        tmp_path,
        {"sheet.csv": [",".join(reversed(SHEET_HEADERS.values())), "1,1,1,1,1,1,1"]},
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_dimension(spark, str(tmp_path / "sheet.csv")).collect()


def test_output_folder_defaults_to_unique_path_under_shared_folder(spark):
    first_path = resolve_output_folder(spark)
    second_path = resolve_output_folder(spark)
    assert first_path != second_path
    assert get_shared_folder(spark) in first_path


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.fixture
def stored(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, shard=F.floor(F.col("key") / 10))
    table.replace(
        spark.createDataFrame([(1, "a"), (2, "b"), (11, "c"), (21, "d")], SCHEMA)
    )
    return table


def test_merge_upserts_and_deletes_idempotently(spark, stored):
    changes_df = spark.createDataFrame(
        [(1, "A"), (3, "new"), (11, None), (31, "far"), (41, None)], SCHEMA
    )
    for _ in range(2):
        stored.merge(changes_df, ["key"], delete=F.isnull("value"))
        assert rows(stored.read()) == [
            (1, "A"),
            (2, "b"),
            (3, "new"),
            (21, "d"),
            (31, "far"),
        ]
    assert rows(stored.read(version=1)) == [(1, "a"), (2, "b"), (11, "c"), (21, "d")]


def test_merge_rewrites_only_affected_shards(spark, stored):
    files_before = set(stored.read().inputFiles())
    stored.merge(spark.createDataFrame([(1, "A")], SCHEMA), ["key"])
    assert files_before & set(stored.read().inputFiles()) == {
        file for file in files_before if "shard=0" not in file
    }


def test_table_is_rebucketed_when_series_count_doubles(spark, tmp_path):
    def make_range_df(start, stop):
        return spark.range(start, stop).selectExpr(
            "int(id) AS key", "string(id) AS value"
        )

    table = StoredTable(
        spark, str(tmp_path), SCHEMA, series=["key"], series_per_bucket=20
    )
    table.merge(make_range_df(0, 5), ["key"])
    table.merge(make_range_df(5, 40), ["key"])
    assert table.read_buckets_of(make_range_df(0, 1)).count() == 40
    table.merge(make_range_df(30, 100), ["key"], delete=F.col("key") == 30)
    assert table.read_buckets_of(make_range_df(0, 1)).count() < 40

    files_before = set(table.read().inputFiles())
    table.merge(make_range_df(30, 31), ["key"])
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        5,
        1,
    )
    assert rows(table.read()) == rows(make_range_df(0, 100))
    assert rows(table.read(version=2)) == rows(make_range_df(0, 40))
    assert table.change_log(SCHEMA).count() == 5 + 35 + 70 + 1


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, stored, monkeypatch
):
    def fail_publish(_):
        raise InterruptedError

    rows_before = rows(stored.read())
    changes_df = spark.createDataFrame([(1, "A"), (21, "D")], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(journal, "publish", fail_publish)
        stored.merge(changes_df, ["key"])
    assert rows(stored.read()) == rows_before
    stored.merge(changes_df, ["key"])
    assert rows(stored.read()) == [(1, "A"), (2, "b"), (11, "c"), (21, "D")]
    assert stored.change_log(SCHEMA).count() == len(rows_before) + 2


def test_journal_rejects_conflicting_write(tmp_path):
    commit_log = journal.Journal(tmp_path.as_uri())
    commit_log.add(0, "first")
    with pytest.raises(RuntimeError, match="Another writer"):
        commit_log.add(0, "second")
    assert list(commit_log) == ["first"]
