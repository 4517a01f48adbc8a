"""Tests for journals, scratch storage and idempotent batch updates to tables."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from shopstrata import RunError, Settings
from shopstrata.plans.segmentation import Segmentation
from shopstrata.sources.scratch import (
    materialize,
    once_per_scope,
    scratch_path,
    scratch_scope,
)
from shopstrata.sources.storage import Journal
from shopstrata.sources.tables import create_local_dataframe
from shopstrata.sources.versioned import MergedTable, VersionedTable
from tests.support import to_sorted_tuples


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_journal_retains_all_entries_in_order(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.current() is None
    for version in range(1, 10):
        assert journal.append({"number": version}) == version
        assert journal.current() == {"number": version}
    assert journal.read(3) == {"number": 3}


def test_journal_rejects_conflicting_append(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    journal.append("faster", after=0)
    with pytest.raises(FileExistsError):
        journal.append("slower", after=0)
    assert journal.current() == "faster"


def test_scratch_path_is_under_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf = Mock(**{"get.return_value": str(tmp_path)})
    assert Path(scratch_path(session, "table")).is_relative_to(tmp_path)
    assert session.conf.get.call_args.args[0] == "spark.checkpoint.dir"


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RunError, match=r"spark\.checkpoint\.dir"):
        scratch_path(
            Mock(sparkContext=spark_context, **{"conf.get.return_value": None}), "table"
        )


def test_scope_cleans_up_only_its_own_scratch_tables(spark, tmp_path):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_file_uri = materialize(spark.range(4)).inputFiles()[0]
        output_df = materialize(spark.range(5), str(tmp_path / "output"))
    assert not Path(urlparse(inner_file_uri).path).exists()
    assert (outer_df.count(), output_df.count()) == (3, 5)


def test_step_result_is_cached_only_within_one_scope(spark):
    cached_step = once_per_scope(lambda argument: object())
    assert cached_step(1) is not cached_step(1)
    with scratch_scope(spark):
        first_result = cached_step(1)
        assert cached_step(1) is first_result is not cached_step(2)
        assert cached_step({}) is not cached_step({})
        with scratch_scope(spark):
            assert cached_step(1) is not first_result


def test_customer_measures_are_cached_per_scope_and_settings(spark, odd_dir):
    with scratch_scope(spark):
        run_settings = Settings(), Settings(), Settings().until()
        first, cached, earlier = (
            Segmentation.read(spark, odd_dir, settings).measures
            for settings in run_settings
        )
        assert cached is first is not earlier


def test_failed_or_replayed_batch_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(RunError):
        table.read()

    assert table.update("monday", lambda _: spark.range(3))
    with pytest.raises(Exception, match="lost halfway"):
        table.update(
            "tuesday", lambda rows: rows.where("id = 0 OR raise_error('lost halfway')")
        )
    assert not table.update("monday", lambda _: spark.range(9))
    assert table.read().count() == 3

    assert VersionedTable(spark, str(tmp_path)).update(
        "tuesday", lambda rows: rows.union(rows)
    )
    assert table.read().count() == 6


def test_small_batches_rarely_trigger_merged_table_compaction(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), add_up)
    base_dirs = set()
    for batch_id in range(7):
        rows = create_local_dataframe(
            spark, [("shared", 1), (f"own {batch_id}", 5)], "key string, amount long"
        )
        assert table.merge(batch_id, rows)
        assert not table.merge(batch_id, rows)
        expected = [(f"own {merged_id}", 5) for merged_id in range(batch_id + 1)]
        assert to_sorted_tuples(table.read()) == [*expected, ("shared", batch_id + 1)]
        base_dirs.add(min(Path(file).parent.name for file in table.read().inputFiles()))
    assert len(base_dirs) == 3


def test_only_versions_written_by_this_run_are_removed(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).update(0, lambda _: spark.range(1))
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in range(1, 6):
        table.update(batch_id, lambda rows: rows)
    versions = sorted(
        int(version_dir.name.split("-")[1])
        for version_dir in tmp_path.glob("version-*")
    )
    assert versions == [1, 4, 5, 6]
