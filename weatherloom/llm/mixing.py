"""Mixing of sources to target weights by weighted fair queueing.

Each source offers its documents in a shuffled order, then once more.  A document
finishes when its source has served it: the words of the source so far, divided by
the source's target.  All sources reach their targets at time 1, where the merged
order is cut, so the mix holds the total budget.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of the shuffled order of a source, so that no source is one task.
SLOTS = 4096
#: How often a document may be taken.
PASSES = 2


def n_words(text: str) -> Column:
    """Number of words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with the words each source should give, in ``target``.

    Sources by code point, null last, take ``weights`` in turn and share ``share``
    times all words.  None gives more than ``PASSES`` times its size; what is left is
    shared among the others by weight.  The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    most = F.lit(float(PASSES)) * F.col("source_size")
    # A source is full if, with all sources filled to its own level, the budget isn't used up.
    before = Window.orderBy("level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.partitionBy(F.lit(0))
    filled = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    others = F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    budget = F.lit(float(share)) * F.sum("source_size").over(all_rows)
    rows = sizes.withColumn("weight", weight).withColumn("most", most).withColumn("level", most / F.col("weight")) \
        .withColumn("budget", budget).withColumn("full", filled + F.col("level") * others <= budget)
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(all_rows), F.lit(0.0))
    level = rest / F.sum(F.when(~F.col("full"), F.col("weight"))).over(all_rows)
    return rows.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(level * F.col("weight"))) \
        .select("source", "source_size", "target")


def served(docs: DataFrame, row: Column, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, source: str = "source",
           text: str = "text", doc_id: str = "doc_id", seed: int = 7) -> DataFrame:
    """``row`` of each document, with ``size``, ``source_size``, ``target``, ``copies`` and ``finish`` as in ``mix``."""
    key = F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text))
    rows = docs.select(row.alias("row"), n_words(text).alias("size"), key.alias("key"),
                       F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name"), F.isnull(source).alias("missing")) \
        .withColumn("slot", F.pmod(F.shiftright("key", 20), F.lit(SLOTS)).cast("int"))
    slots = rows.groupBy("name", "missing", "slot").agg(F.sum("size").alias("slot_size"))
    targets = source_targets(slots.groupBy(F.when(~F.col("missing"), F.col("name")).alias("source")).agg(
        F.sum("slot_size").alias("source_size")), weights, share).select(
        F.coalesce("source", F.lit("")).alias("name"), F.isnull("source").alias("missing"), "source_size", "target")
    upto = Window.partitionBy("name", "missing").orderBy("slot")
    slots = slots.withColumn("before", F.sum("slot_size").over(upto) - F.col("slot_size")).drop("slot_size") \
        .join(targets, ["name", "missing"])
    served = F.sum("size").over(Window.partitionBy("name", "missing", "slot").orderBy("key").rowsBetween(
        Window.unboundedPreceding, 0))
    half = F.col("served") - F.col("size") / 2
    copies = sum((F.when((F.col("size") > 0) & (half + n * F.col("source_size") <= F.col("target")), 1).otherwise(0)
                  for n in range(PASSES)), F.lit(0))
    return rows.withColumn("served", served).join(slots, ["name", "missing", "slot"]) \
        .withColumn("served", F.col("served") + F.col("before")).withColumn("copies", copies) \
        .select("row", "size", "source_size", "target", "copies",
                F.when(F.col("target") > 0, F.col("served") / F.col("target")).alias("finish"))


def mix(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """``docs`` without ``text``, with ``size`` (words), ``source_size``, ``target``, ``copies`` (how often the mix takes it), ``taken`` (words) and ``finish``.

    A document stays whole.  It is taken if at least half of it is served by time 1,
    so a source misses its target by half a document at most.  ``finish`` is the time
    of its first pass; ``mixed_documents`` sorts by the time of each pass.  The shuffle follows
    ``seed``, id and text, so reruns agree.  Null texts have no words and are not
    taken.  A null source is a source of its own.  Equal rows are documents of their
    own.  An empty table gives no rows; columns of these names are replaced.
    ``options`` are those of ``served``.
    """
    left_out = [text, "size", "source_size", "target", "copies", "taken", "finish"]
    return served(docs, F.struct(*(c for c in docs.columns if c not in left_out)), text=text, **options).select(
        "row.*", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), "finish")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs``, all columns unchanged, for each time a document is taken, sorted by when that pass finishes."""
    passes = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return served(docs, F.struct(*docs.columns), **options).where("copies > 0").select(
        "row", "finish", (F.col("source_size") / F.col("target")).alias("pass_time"), passes.alias("pass")) \
        .orderBy(F.col("finish") + F.col("pass") * F.col("pass_time")).select("row.*")
