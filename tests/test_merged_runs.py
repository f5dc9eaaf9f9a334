"""The merged run table: any split, replays, stops and compactions give the cleaned log."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from tests.compare import assert_same
from weatherloom.plans import cleaning as C
from weatherloom.plans import merged_runs as M
from weatherloom.sources.tables import read_table

SPLITS = ["2024-04-01T00:00:00Z", "2024-11-15T00:00:00Z", "2025-08-01T00:00:00Z"]


def test_whole_log_in_batches_with_compactions(spark, small_dir, tmp_path):
    raw, store = read_table(spark, small_dir, "raw_reads"), str(tmp_path / "store")
    expected = C.clean_runs(raw).toPandas()
    got = M.merge_batches(spark, raw, store, SPLITS, lambda number: M.compact_runs(spark, store) if number == 2 else None)
    assert_same(got.toPandas(), expected)
    M.merge_runs(spark, C.clean_runs(raw.where(F.col("received_at") < SPLITS[0])), store)  # a batch merged again
    M.compact_runs(spark, store)
    assert_same(M.read_runs(spark, store).toPandas(), expected)
    assert_same(M.merge_batches(spark, raw, str(tmp_path / "other"), SPLITS[1:2]).toPandas(), expected)


def runs(spark, *rows):
    """Clean runs from (run, day of March, temperature)."""
    return spark.createDataFrame([
        (run, 1, Decimal(t), None, None, None, None, datetime(2025, 3, day, 12, tzinfo=timezone.utc), 1.0, 0, None, "agreed")
        for run, day, t in rows], M.RUNS)


def test_compaction_rewrites_only_touched_days(spark, tmp_path):
    store = str(tmp_path / "store")

    def found():
        return {r.run_id: (r.created_at.day, str(r.ds1820_temp)) for r in M.read_runs(spark, store).collect()}

    assert found() == {}
    M.compact_runs(spark, store)
    M.merge_runs(spark, runs(spark, (1, 1, "1.000"), (2, 2, "2.000"), (3, 3, "3.000")), store)
    M.compact_runs(spark, store)
    first = M._version(spark, store)
    M.compact_runs(spark, store)  # nothing new
    assert M._version(spark, store) == first and len(first[2]) == 3
    M.merge_runs(spark, runs(spark, (2, 4, "2.500")), store)  # the run moves to another day
    M.merge_runs(spark, runs(spark, (4, 4, "4.000")), store)
    whole = {1: (1, "1.000"), 2: (4, "2.500"), 3: (3, "3.000"), 4: (4, "4.000")}
    assert found() == whole
    # What jobs leave that stopped before their last step: a part without its merge, and days without a version.
    runs(spark, (9, 9, "9.000")).write.parquet(f"{store}/parts/part=stopped")
    C.write_time_partitioned(runs(spark, (1, 1, "0.000")), f"{store}/days/folder=stopped")
    assert found() == whole
    M.compact_runs(spark, store)
    _, _, days = M._version(spark, store)
    assert found() == whole and [d.day for d in sorted(days)] == [1, 3, 4]
    assert {d.day for d in days if days[d] == first[2].get(d)} == {1, 3}
    assert all(f"folder={folder}" in " ".join(M.read_runs(spark, store).inputFiles()) for folder in days.values())
    assert "/parts/" not in " ".join(M.read_runs(spark, store).inputFiles())


def test_a_run_may_be_the_only_one(spark, tmp_path):
    store = str(tmp_path / "store")
    M.merge_runs(spark, runs(spark), store)
    M.compact_runs(spark, store)
    assert M.read_runs(spark, store).count() == 0
    M.merge_runs(spark, runs(spark, (1, 1, "1.000")), store)
    assert M.read_runs(spark, store).count() == 1
