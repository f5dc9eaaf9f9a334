"""The one stored weather table, fed by cleaned runs and by received posts.

``<store>/rows`` holds the rows, partitioned by the UTC date of ``created_at``.
Every load has a name of its own, which ``<store>/loads`` lists once all its rows
are written.  Readers take listed loads only, so a load that stopped half way is
never seen and the next run adds its rows anew.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherloom import schemas
from weatherloom.operators import sql_names
from weatherloom.operators.sequence import running_count
from weatherloom.operators.submissions import enforce_schema, parse_submissions
from weatherloom.plans.cleaning import run_stages, split_clean, write_time_partitioned
from weatherloom.plans.storage import try_read
from weatherloom.session import cut_lineage

STORED = T.StructType([*schemas.WEATHER, T.StructField("run_id", T.LongType()), T.StructField("submission_id", T.LongType())])


def read_store(spark: SparkSession, store: str) -> DataFrame | None:
    """All stored rows, or None before the first load."""
    loads = try_read(spark, f"{store}/loads")
    if loads is None:
        return None
    layout = T.StructType([*STORED, T.StructField("load", T.StringType()), T.StructField("created_date", T.DateType())])
    return spark.read.schema(layout).parquet(f"{store}/rows").join(loads, "load", "left_semi").drop("load")


def _add(spark: SparkSession, rows: DataFrame, store: str) -> None:
    load = uuid.uuid4().hex
    write_time_partitioned(rows.select(*STORED.fieldNames(), F.lit(load).alias("load")), f"{store}/rows", mode="append")
    spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode("append").parquet(f"{store}/loads")


def _without(rows: DataFrame, known: DataFrame | None, *keys: str) -> DataFrame:
    return rows if known is None else rows.join(known.select(*keys).dropna(), [*keys], "left_anti")


def update_weather_store(spark: SparkSession, raw_reads: DataFrame, submissions: DataFrame, weather: DataFrame,
                         store: str, quarantine: str) -> DataFrame:
    """Add the clean runs and accepted posts that ``store`` lacks, and return the whole table.

    A new store starts with the rows of ``weather``.  New ids follow the largest
    stored one by ``created_at``, runs before posts, then by run or submission id.  A
    rerun adds nothing.  Rejected posts (``content`` is their body) and runs that
    don't fit the stored types (their values as JSON) go to ``quarantine``, once each.
    In the end the SQL names of ``operators.sql_names`` read this store, so the daily and
    hourly summaries cover all of it, and the rows of later loads too.
    """
    no_id = F.lit(None).cast("long")
    if read_store(spark, store) is None:
        _add(spark, weather.withColumns({"run_id": no_id, "submission_id": no_id}), store)
    stored = read_store(spark, store)
    runs, misfits = split_clean(cut_lineage(run_stages(raw_reads).wide))
    posts = cut_lineage(enforce_schema(parse_submissions(submissions.repartition("submission_id"))).withColumn(
        "created_at", F.coalesce("received_at", F.current_timestamp())))
    refused = posts.where("reject_reason is not null").join(submissions.select("submission_id", "body"), "submission_id")
    rejected = refused.select(F.lit("post").alias("source"), F.col("submission_id").alias("record_id"), "station_id",
                              "created_at", F.col("reject_reason").alias("reason"), F.col("body").alias("content")).unionAll(
        misfits.select(F.lit("run"), "run_id", "station_id", "created_at", "reason", F.to_json(F.struct(*schemas.MEASURES))))
    _without(rejected, try_read(spark, quarantine), "source", "record_id").write.mode("append").parquet(quarantine)

    columns = ["station_id", *schemas.MEASURES, "created_at", "run_id", "submission_id"]
    new = _without(runs, stored, "run_id").withColumn("submission_id", no_id).select(*columns).unionByName(
        _without(posts.where("reject_reason is null"), stored, "submission_id").withColumn("run_id", no_id).select(*columns))
    order = [F.col("created_at"), F.isnull("run_id"), F.coalesce("run_id", "submission_id")]
    last = F.coalesce(stored.select(F.max("id")).scalar(), F.lit(0))
    _add(spark, running_count(new, [], "created_at", order).withColumn("id", last + F.col("n")), store)
    sql_names.register(spark, f"(SELECT * FROM {sql_names.files(f'{store}/rows')} LEFT SEMI JOIN {sql_names.files(f'{store}/loads')} USING (load))")
    return read_store(spark, store).select(*STORED.fieldNames())
