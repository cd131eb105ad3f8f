"""Tests for table publishing, upserts and scratch tables in the shared checkpoint directory."""

import time
from collections import Counter
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from evenbooks.errors import ConcurrentWriteError
from evenbooks.scratch import (
    drop_materialized,
    materialize_as_table,
    new_scratch_path,
    get_checkpoint_dir,
    temporary_tables,
)
from evenbooks.sources.store import TableStore
from evenbooks.sources.upsert import PART_ROWS, Merge
from tests.helpers import (
    collect_row_counts,
    make_date,
    make_df,
    get_query_plan,
    session_settings,
)


def test_full_refresh_overwrites_table_and_keeps_earlier_versions_readable(
    spark, store
):
    original_df = store.full_refresh("numbers", spark.range(3))
    store.full_refresh("numbers", spark.range(5, 6))
    assert collect_row_counts(store.read("numbers")) == {(5,): 1}
    assert (
        collect_row_counts(original_df)
        == collect_row_counts(store.snapshot(1).read("numbers"))
        == Counter([(0,), (1,), (2,)])
    )
    assert [
        len(store.unused_folders(retained_versions)) for retained_versions in (1, 2)
    ] == [1, 0]


def test_failed_transaction_publishes_no_tables(spark, store):
    store.full_refresh("first", spark.range(1))
    failing_df = spark.range(100).select(
        F.when(F.col("id") == 99, F.raise_error("disk full")).otherwise(1).alias("id")
    )
    with pytest.raises(Exception, match="disk full"), store.transaction() as txn:
        txn.replace("first", spark.range(7))
        txn.replace("second", failing_df)
    assert store.read("first").count() == 1
    with pytest.raises(LookupError):
        store.read("second")


def test_commit_fails_after_concurrent_write(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_txn:
        stale_txn.replace("numbers", spark.range(1))
        store.full_refresh("numbers", spark.range(2))
    assert store.read("numbers").count() == 2


def test_partitions_can_be_read_individually(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a folder=with signs"))
    store.full_refresh("numbers", spark.range(6), part=F.col("id") % 3)
    assert collect_row_counts(store.read("numbers", ["1"])) == Counter([(1,), (4,)])
    assert store.read("numbers", ["7"]).dtypes == [("id", "bigint")]
    store.snapshot().create_views("stored_")
    assert spark.sql("SELECT sum(id) FROM stored_numbers").first()[0] == 15


def test_writes_one_file_per_month_and_prunes_partitions_by_date_range(spark, store):
    dates_df = spark.range(0, 3650, numPartitions=16).select(
        F.lit(make_date(1, 1)) + (F.col("id") % 365).cast("int")
    )
    month = F.trunc("posting_date", "month")
    stored_df = store.full_refresh(
        "days", dates_df.toDF("posting_date"), part=month, order=["posting_date"]
    )
    assert len(stored_df.inputFiles()) == 12
    period_df = store.snapshot().read_days("days", make_date(31, 3), make_date(1, 4))
    assert (len(period_df.inputFiles()), period_df.count()) == (2, 20)


def merge_sums(store, rows) -> Merge:
    with session_settings(store.spark, {PART_ROWS: "25"}), store.transaction() as txn:
        merge = Merge(
            txn, "sums", make_df(store.spark, "key long, value long", rows), ["key"]
        )
        merge.apply(
            lambda union_df: union_df.groupBy("key")
            .agg(F.sum("value").alias("value"))
            .filter("value != 0")
        )
    return merge


def test_merge_reads_and_rewrites_only_affected_partitions(store):
    merge_sums(store, [(key, 1) for key in (None, *range(399))])
    files_before = set(store.read("sums").inputFiles())
    scanned_df = merge_sums(store, [(None, 2), (0, -1), (1, 5), (2**63 - 1, 9)]).stored
    rewritten_files = files_before - set(store.read("sums").inputFiles())
    assert (len(files_before), len(rewritten_files)) == (8, 2) and set(
        scanned_df.inputFiles()
    ) == rewritten_files
    assert dict(store.read("sums").collect()) == {
        **dict.fromkeys(range(2, 399), 1),
        None: 3,
        1: 6,
        2**63 - 1: 9,
    }


def test_upsert_keeps_latest_and_returns_discarded_rows_in_one_pass(store):
    def upsert_latest(rows) -> tuple[Counter, str]:
        with session_settings(
            store.spark, {PART_ROWS: "25"}
        ), store.transaction() as txn:
            txn.write = Mock(wraps=txn.write)
            changes_df = make_df(store.spark, "key long, sent long, note string", rows)
            discarded_df = Merge(txn, "notes", changes_df, ["key"]).keep_newest("sent")
        txn.write.assert_called_once()
        return (
            collect_row_counts(discarded_df),
            get_query_plan(txn.write.call_args.args[1]).partition("\n\n")[0],
        )

    existing_rows = [(key, 5, "stored") for key in (None, *range(99))]
    incoming_rows = [
        (None, 6, "newer"),
        (0, 6, "newer"),
        (1, 4, "older"),
        (2, 5, "tie"),
        (3, None, "blank"),
        (99, 1, "new"),
    ]
    assert not upsert_latest(existing_rows)[0]
    discarded_rows, plan = upsert_latest(incoming_rows)
    assert discarded_rows == Counter(existing_rows[:2] + incoming_rows[2:5])
    assert (
        collect_row_counts(store.read("notes"))
        == Counter(existing_rows + incoming_rows) - discarded_rows
    )
    assert (plan.count("Scan parquet"), plan.count("Exchange")) == (1, 1)


def test_merges_into_table_written_by_full_refresh(spark, store):
    store.full_refresh(
        "sums", make_df(spark, "key long, value long", [(key, 1) for key in range(100)])
    )
    merge_sums(store, [(99, 1)])
    merge_sums(store, [(99, 1)])
    assert dict(store.read("sums").collect()) == {**dict.fromkeys(range(99), 1), 99: 3}


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "test")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_materializing_table_cleans_up_shuffle_files(spark):
    def list_shuffle_files() -> set[str]:
        local_dirs = (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .blockManager()
            .diskBlockManager()
            .localDirs()
        )
        return {
            path.name
            for local_dir in local_dirs
            for path in Path(local_dir.getPath()).rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    materialize_as_table(
        spark.range(1000)
        .groupBy((F.col("id") % 7).alias("key"))
        .count()
        .repartition("count")
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before


def test_drop_materialized_deletes_only_scratch_tables(spark, store):
    tables = [
        materialize_as_table(spark.range(1)),
        store.full_refresh("numbers", spark.range(1)),
    ]
    files = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
    for table in tables:
        drop_materialized(table)
    assert [file.exists() for file in files] == [False, True]


def test_temporary_tables_drops_tables_created_in_scope_unless_retained(spark, store):
    def tables_exist(*tables) -> list[bool]:
        return [store.files.exists(table.inputFiles()[0]) for table in tables]

    existing_df = materialize_as_table(spark.range(3))
    with pytest.raises(OSError, match="made up"), temporary_tables():
        with temporary_tables() as retain:
            temp_df = materialize_as_table(existing_df)
            retained_df = retain(temp_df)
        assert (
            tables_exist(existing_df, temp_df, retained_df) == [True, False, True]
            and retained_df.count() == 3
        )
        raise OSError("crash made up for the test")
    assert tables_exist(existing_df, retained_df) == [True, False]
