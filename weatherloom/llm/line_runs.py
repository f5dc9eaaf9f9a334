"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

Documents come in batches.  A run is a table of line hashes, sorted and dealt into
buckets by hash, with the number of documents that hold each line.  A new batch
merge-anti-joins the runs: what they already know to be common needs no more
counting.  The rest becomes a run of its own.  When a level holds ``fan_in`` runs,
they are merged into one run of the next level, so few runs are ever joined.
Equal bucketing on both sides spares the runs a shuffle.
"""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.session import cut_lineage, work_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column, least_chars: int) -> Column:
    """A 128-bit hash of a line without white space at its ends and with A-Z lowered; null if it is shorter than ``least_chars``."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    return F.when(F.length(bare) >= least_chars,
                  F.unhex(F.md5(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))))


def lines(text: Column) -> Column:
    """The lines of a text; one empty line for null."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """The levelled runs, as bucketed tables ``<name>_<level>_<first batch>_<last batch>`` whose files lie in ``folder``.

    Add batches with the largest ids first: a line stays in the first document that has it.
    With a lasting catalog, a new object of the same name goes on where the last one stopped.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str, least_docs: int = 5, fan_in: int = 3):
        self.spark, self.name, self.folder, self.least_docs, self.fan_in = spark, name, folder, least_docs, fan_in
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def runs(self) -> list[tuple[int, int, int]]:
        """Level, first and last batch of each run, oldest first, without those that a merged run has replaced."""
        found = [tuple(map(int, t.name[len(self.name) + 1:].split("_"))) for t in self.spark.catalog.listTables(pattern=f"{self.name}_*")]
        return sorted((r for r in found if not any(o[0] > r[0] and o[1] <= r[1] and r[2] <= o[2] for o in found)), key=lambda r: r[1])

    def read(self, run: tuple[int, int, int]) -> DataFrame:
        return self.spark.table("_".join(map(str, (self.name, *run))))

    def _write(self, rows: DataFrame, run: tuple[int, int, int]) -> None:
        table = "_".join(map(str, (self.name, *run)))
        rows.write.bucketBy(self.buckets, "key").sortBy("key").option("path", os.path.join(self.folder, table)).saveAsTable(table)

    def add(self, held: DataFrame) -> None:
        """Add a batch: rows ``doc_id, key``, one for each document and line hash."""
        runs = self.runs()
        fresh = held.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
        for run in runs:
            fresh = fresh.join(self.read(run).where(F.col("docs") >= self.least_docs), "key", "left_anti")
        batch = runs[-1][2] + 1 if runs else 0
        self._write(fresh, (0, batch, batch))
        self._compact()

    def _compact(self) -> None:
        runs = self.runs()
        full = [r for r in runs if r[0] == runs[-1][0]]
        if len(full) == self.fan_in:
            self._write(self._merged(full), (full[0][0] + 1, full[0][1], full[-1][2]))
            self._compact()

    def _merged(self, runs: list[tuple[int, int, int]]) -> DataFrame:
        """The runs as one: a merge join for each, so that equal hashes add up."""
        rows = self.read(runs[0])
        for run in runs[1:]:
            more = self.read(run).withColumnsRenamed({"docs": "more", "keeper": "other"})
            rows = rows.join(more, "key", "full").select(
                "key", (F.coalesce("docs", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("docs"), F.greatest("keeper", "other").alias("keeper"))
        return rows

    def common(self) -> DataFrame:
        """Rows ``key, keeper`` for each line in ``least_docs`` documents or more, and the document in which it stays."""
        return self._merged(self.runs()).where(F.col("docs") >= self.least_docs).select("key", "keeper")


def drop_common_lines(docs: DataFrame, least_docs: int = 5, least_chars: int = 40, batches: int = 6,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``row`` (a row of ``docs`` as a struct), ``n_lines``, ``n_dropped`` and ``kept``, the text without its common lines.

    A line of ``least_chars`` characters or more that ``least_docs`` documents hold goes
    from all of them but the one with the largest id.  Lines are equal if they differ in
    A-Z and white space at the ends only.  The table is taken in ``batches`` ranges of the
    numeric id, the largest first.  A null or empty text is one empty line.  Repeated rows
    each count as a document; rows with the largest id all keep the line.  A null id is
    less than all others.  An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "line_runs")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.array_distinct(F.array_compact(F.transform(
        lines(F.col(text)), lambda line: line_key(line, least_chars)))).alias("keys"))
    edges = docs.agg(F.percentile_approx(doc_id, [n / batches for n in range(1, batches)], 1000)).first()[0] or []
    batch = sum((F.when(F.col("doc_id") > edge, 0).otherwise(1) for edge in edges), F.lit(0))
    rows.where(F.size("keys") > 0).withColumn("batch", batch).write.partitionBy("batch").parquet(f"{folder}/keys")
    held = spark.read.schema("doc_id long, keys array<binary>, batch int").parquet(f"{folder}/keys") \
        .select("batch", "doc_id", F.explode("keys").alias("key"))
    index = LineRuns(spark, f"line_run_{uuid.uuid4().hex[:12]}", folder, least_docs)
    for number in range(len(edges) + 1):
        index.add(held.where(F.col("batch") == number))
    common = cut_lineage(index.common())
    drops = held.join(common, "key").where(~F.col("doc_id").eqNullSafe(F.col("keeper"))) \
        .groupBy("doc_id").agg(F.collect_set("key").alias("drops"))
    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("id"))
    kept = F.when(F.isnull("drops"), F.col("lines")).otherwise(F.filter(
        "lines", lambda line: ~F.coalesce(F.array_contains("drops", line_key(line, least_chars)), F.lit(False))))
    return whole.join(drops, F.col("id").eqNullSafe(F.col("doc_id")), "left") \
        .withColumn("lines", lines(F.col("row")[text])).withColumn("left", kept).select(
        "row", F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("left")).cast("long").alias("n_dropped"),
        F.array_join("left", "\n").alias("kept"))
