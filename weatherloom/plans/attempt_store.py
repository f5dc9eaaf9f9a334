"""The attempt table, loaded from shipped logs as they come, each log once.

A store is a folder:

* ``attempts/load=<name>/read_date=<day>``: typed, flagged attempts of known sensors;
* ``quarantine/load=<name>``: log rows that give no reading, with the reason;
* ``batches`` or ``files``: the ledger, with what each load took in.

A load writes its rows first and its ledger entries last, as one file.  Readers take
only loads that the ledger names, so a load that stopped half way is never seen, and
the next one takes its logs again.  One job at a time may write to a store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherloom import schemas
from weatherloom.functions.timecols import utc_date
from weatherloom.operators.attempts import attempt_table, quarantine_raw_reads, tasks_for
from weatherloom.plans.storage import try_read
from weatherloom.sources.tables import check_schema

ATTEMPTS = T.StructType([*schemas.RAW_READS, T.StructField("parsed", T.BooleanType()), T.StructField("temperature", T.DoubleType()),
                         T.StructField("humidity", T.DoubleType()), T.StructField("pressure", T.DoubleType()),
                         T.StructField("sane", T.BooleanType())])
QUARANTINE = T.StructType([*schemas.RAW_READS, T.StructField("reason", T.StringType())])
LEDGER = ["batch_date", "n_rows", "repeats", "loaded", "quarantined", "n_runs"]


def _read(spark: SparkSession, store: str, table: str, layout: T.StructType, loads: list[str]) -> DataFrame:
    """The rows of ``loads`` in one of the two tables."""
    if not loads:
        return spark.createDataFrame([], layout)
    return spark.read.schema(layout).option("basePath", f"{store}/{table}").parquet(*(f"{store}/{table}/load={name}" for name in loads)) \
        .select(*layout.fieldNames())


def _loads(spark: SparkSession, store: str) -> list[str]:
    """The names of all whole loads."""
    ledgers = [found for name in ("batches", "files") if (found := try_read(spark, f"{store}/{name}")) is not None]
    return sorted({r.load for found in ledgers for r in found.select("load").distinct().collect()})


def read_attempts(spark: SparkSession, store: str) -> DataFrame:
    """The attempt table, with ``read_date``, the UTC date of the read; filters on it skip whole folders."""
    return _read(spark, store, "attempts", T.StructType([*ATTEMPTS, T.StructField("read_date", T.DateType())]), _loads(spark, store))


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Log rows that give no reading, each with the first reason that applies."""
    return _read(spark, store, "quarantine", QUARANTINE, _loads(spark, store))


def _write(attempts: DataFrame, refused: DataFrame, store: str, tasks: int) -> str:
    """Write the rows of a load, the attempts sorted by ``tasks`` tasks, and return its name."""
    load = uuid.uuid4().hex
    attempts.repartitionByRange(tasks, "read_at").sortWithinPartitions("read_date", "read_at") \
        .write.partitionBy("read_date").parquet(f"{store}/attempts/load={load}")
    refused.write.parquet(f"{store}/quarantine/load={load}")
    return load


def load_attempt_batches(spark: SparkSession, raw_reads: DataFrame, store: str) -> DataFrame:
    """Add the batches that ``store`` lacks, and return its ledger: what every batch brought.

    A batch is all that arrived on one UTC date.  Only the span of time that holds new
    batches is read.  ``repeats`` counts rows that repeat another one, ``loaded`` those
    added to the attempt table, ``quarantined`` those that give no reading.
    """
    known, batch = try_read(spark, f"{store}/batches"), utc_date("received_at").alias("batch_date")
    dates = raw_reads.select(batch).distinct()
    if known is not None:
        dates = dates.join(known, "batch_date", "left_anti")
    first, last = dates.agg(F.min("batch_date"), F.max("batch_date")).first()
    if first is not None:
        span = F.col("received_at").between(F.lit(f"{first}T00:00:00Z").cast("timestamp"), F.lit(f"{last}T23:59:59.999999Z").cast("timestamp"))
        rows = raw_reads.where(span)
        if known is not None:
            rows = rows.join(known.select(F.col("batch_date").alias("known")), F.col("known") == utc_date("received_at"), "left_anti")
        load = _write(attempt_table(rows).withColumn("read_date", utc_date("read_at")), quarantine_raw_reads(rows), store, tasks_for(rows))
        runs = rows.groupBy(batch, "run_id").count().groupBy("batch_date").agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_runs"))
        loaded = _read(spark, store, "attempts", ATTEMPTS, [load]).groupBy(batch).agg(F.count("*").alias("loaded"))
        refused = _read(spark, store, "quarantine", QUARANTINE, [load]).groupBy(batch).agg(
            F.count("*").alias("quarantined"), F.count_if(F.col("reason") == "unknown_sensor").alias("unknown"))
        entries = runs.join(loaded, "batch_date", "left").join(refused, "batch_date", "left").na.fill(0)
        entries.withColumn("repeats", F.col("n_rows") - F.col("loaded") - F.col("unknown")).withColumn("load", F.lit(load)) \
            .select(*LEDGER, "load").coalesce(1).write.mode("append").parquet(f"{store}/batches")
        known = spark.read.parquet(f"{store}/batches")
    if known is None:
        return spark.createDataFrame([], "batch_date date, n_rows long, repeats long, loaded long, quarantined long, n_runs long")
    return known.select(*LEDGER)


def ingest_raw_reads(spark: SparkSession, source: str, store: str) -> DataFrame:
    """Load the files at ``source`` that ``store`` hasn't taken in yet, and return the whole attempt table.

    A new file of another layout fails the job, while bad values never do: unusable rows
    go to the quarantine.  A row that came in an earlier file too isn't added again.
    """
    known = try_read(spark, f"{store}/files")
    taken = set() if known is None else {r.file for r in known.select("file").collect()}
    files = [f for f in spark.read.parquet(source).inputFiles() if f not in taken]
    if files:
        check_schema(spark, files, schemas.RAW_READS)
        raw = spark.read.schema(schemas.RAW_READS).parquet(*files)
        attempts, refused = attempt_table(raw).withColumn("read_date", utc_date("read_at")), quarantine_raw_reads(raw)
        if taken:
            old = read_attempts(spark, store)
            attempts = attempts.subtract(old.join(attempts.select("read_date").distinct(), "read_date", "left_semi").select(*attempts.columns))
            refused = refused.subtract(read_quarantine(spark, store))
        load = _write(attempts, refused, store, tasks_for(raw))
        spark.createDataFrame([(f, load) for f in files], "file string, load string").coalesce(1) \
            .write.mode("append").parquet(f"{store}/files")
    return read_attempts(spark, store)
