"""Loading shipped logs: each batch and each file once, whatever the order, also after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir
from weatherloom import schemas
from weatherloom.functions.timecols import utc_date
from weatherloom.operators.attempts import attempt_table, quarantine_raw_reads
from weatherloom.plans import attempt_store as S
from weatherloom.sources.tables import read_table

SPAN = "read_at between '2024-03-01' and '2024-03-20'"  # few dates, so few files


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def raw(spark, request):
    return read_table(spark, data_dir(request.param), "raw_reads").where(SPAN)


def whole(raw):
    return attempt_table(raw).withColumn("read_date", utc_date("read_at")).toPandas()


def test_batches_in_any_order(spark, raw, tmp_path):
    store = str(tmp_path / "store")
    assert S.load_attempt_batches(spark, raw.limit(0), store).count() == 0
    S.load_attempt_batches(spark, raw.where("received_at >= '2024-03-12'"), store)
    attempt_table(raw).withColumn("read_date", utc_date("read_at")).limit(9).write.partitionBy("read_date") \
        .parquet(f"{store}/attempts/load=stopped")  # a load that stopped before its ledger entry
    ledger = S.load_attempt_batches(spark, raw, store).toPandas()
    assert_same(S.read_attempts(spark, store).toPandas(), whole(raw))
    assert_same(S.read_quarantine(spark, store).toPandas(), quarantine_raw_reads(raw).toPandas())
    assert_same(S.load_attempt_batches(spark, raw, store).toPandas(), ledger)
    rows = raw.toPandas()
    by_day, distinct = rows.groupby(rows["received_at"].dt.date), rows.drop_duplicates()
    known = distinct[distinct["sensor"].str.strip(" ").str.upper().isin(schemas.SENSORS)]
    found = ledger.set_index("batch_date")
    assert found["n_rows"].to_dict() == by_day.size().to_dict() and found["n_runs"].to_dict() == by_day["run_id"].nunique().to_dict()
    assert (found["n_rows"] - found["repeats"]).to_dict() == distinct.groupby(distinct["received_at"].dt.date).size().to_dict()
    assert found["loaded"][found["loaded"] > 0].to_dict() == known.groupby(known["received_at"].dt.date).size().to_dict()
    assert found["quarantined"].sum() == S.read_quarantine(spark, store).count()


def test_a_second_load_reads_new_files_only(spark, raw, tmp_path):
    source, store = str(tmp_path / "log"), str(tmp_path / "store")
    raw.where("run_id % 3 > 0").coalesce(1).write.parquet(source)
    S.ingest_raw_reads(spark, source, store)
    raw.where("run_id % 3 < 2").coalesce(1).write.mode("append").parquet(source)  # some rows come in both files
    assert_same(S.ingest_raw_reads(spark, source, store).toPandas(), whole(raw))
    assert_same(S.read_quarantine(spark, store).toPandas(), quarantine_raw_reads(raw).toPandas())
    files = spark.read.parquet(f"{store}/files")
    assert files.count() == 2 and files.select("load").distinct().count() == 2
    S.ingest_raw_reads(spark, source, store)
    assert spark.read.parquet(f"{store}/files").count() == 2
    raw.withColumn("attempt", F.col("attempt").cast("string")).write.mode("append").parquet(source)
    with pytest.raises(ValueError, match="attempt"):
        S.ingest_raw_reads(spark, source, store)
