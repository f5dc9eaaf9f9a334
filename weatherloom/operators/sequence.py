"""Order-dependent steps over long time series without one task per key.

A window partitioned only by station (or not partitioned at all) sends every
row of that key to a single task, which fails when one station holds a large
share of the table.  These helpers cut each key's time line into fixed UTC
chunks, do the ordered work inside a ``(key, chunk)`` partition, and patch the
chunk boundaries from a small per-chunk summary (one row per non-empty chunk)
whose window runs per key over chunks only.  Results equal those of the plain
per-key window.

Group keys may be null; null forms its own group, as in ``GROUP BY``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherloom.functions.timecols import chunk_of

DEFAULT_CHUNK_SECONDS = 3600
CHUNK_ROWS = 50_000
"""Rows that a chunk holds on average where its length follows from the table."""
SPAN_CHUNKS = 3600
"""Chunks whose counts are summed in one task before the spans themselves are."""
NULL_CHUNK = -(2 ** 62)
"""Chunk of rows whose time is null: below every real chunk, as nulls sort first in ascending order."""


def even_chunk_seconds(df: DataFrame, ts: str, rows: int = CHUNK_ROWS) -> Column:
    """The length of chunks that hold about ``rows`` rows of ``df`` on average, a second at least; one value for the whole plan."""
    span = F.unix_seconds(F.max(ts)) - F.unix_seconds(F.min(ts))
    return df.select(F.greatest(F.floor(span * rows / F.greatest(F.count("*"), F.lit(1))), F.lit(1))).scalar()


def _chunk(ts: str, seconds: int | Column) -> Column:
    return F.coalesce(chunk_of(ts, seconds), F.lit(NULL_CHUNK).cast("bigint"))


def _default_for(dtype: T.DataType):
    if isinstance(dtype, (T.StringType,)):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.timestamp_seconds(F.lit(0))
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    return F.lit(0).cast(dtype)


def group_columns(df: DataFrame, keys: list[str], prefix: str = "_g") -> tuple[DataFrame, list[str]]:
    """Add null-safe grouping columns for ``keys``: a null flag and a non-null value per key.

    Plain equality on these columns groups null with null, so joins and
    windows can share one hash partitioning.
    """
    names = []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, k in enumerate(keys):
        flag, value = f"{prefix}{i}_null", f"{prefix}{i}_val"
        df = df.withColumn(flag, F.col(k).isNull()).withColumn(
            value, F.coalesce(F.col(k), _default_for(types[k])))
        names += [flag, value]
    return df, names


def running_count(df: DataFrame, keys: list[str], ts: str, order: list[Column], name: str = "n",
                  flag: Column | None = None, total: str | None = None,
                  chunk_seconds: int | Column | None = None) -> DataFrame:
    """Add ``name``: rows (or rows with ``flag`` true) up to and including each row.

    Rows are ordered by ``order`` within ``keys``; ``order`` must start with
    ``ts`` so that chunk order agrees with row order.  With ``total`` set, also
    add the key's total count under that name.  Chunks last an hour; without
    keys a second, since a whole fleet's hour is too much for one task.  Counts
    before a chunk are summed in two levels, within its span and over spans.
    """
    df, g = group_columns(df, keys)
    if chunk_seconds is None:
        chunk_seconds = DEFAULT_CHUNK_SECONDS if keys else 1
    df = df.withColumn("_chunk", _chunk(ts, chunk_seconds))
    unit = F.lit(1).cast("long") if flag is None else flag.cast("long")
    df = df.withColumn("_unit", F.coalesce(unit, F.lit(0).cast("long")))
    summary = df.groupBy(*g, "_chunk").agg(F.sum("_unit").alias("_chunk_count")).withColumn(
        "_span", F.floor(F.col("_chunk") / SPAN_CHUNKS))

    def before(count: str, order: str, *within: str) -> Column:
        earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(count).over(earlier), F.lit(0))

    spans = summary.groupBy(*g, "_span").agg(F.sum("_chunk_count").alias("_span_count")).withColumn(
        "_span_offset", before("_span_count", "_span", *g))
    if total:
        spans = spans.withColumn(total, F.sum("_span_count").over(Window.partitionBy(*g)))
    summary = summary.withColumn("_offset", before("_chunk_count", "_chunk", *g, "_span")).join(
        spans.drop("_span_count"), [*g, "_span"]).withColumn("_offset", F.col("_offset") + F.col("_span_offset")).drop(
        "_span", "_span_offset", "_chunk_count")
    inside = Window.partitionBy(*g, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = df.join(summary, on=[*g, "_chunk"], how="inner")
    out = out.withColumn(name, (F.col("_offset") + F.sum("_unit").over(inside)).cast("long"))
    return out.drop(*g, "_chunk", "_unit", "_offset")


def previous_row(df: DataFrame, keys: list[str], ts: str, order: list[str], carry: list[str],
                 prefix: str = "prev_", chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: its value on the previous row of the key.

    Also adds ``has_prev``.  ``order`` lists plain column names and must start
    with ``ts``; the first row of each chunk takes its predecessor from the last
    row of the key's latest earlier non-empty chunk.
    """
    df, g = group_columns(df, keys)
    df = df.withColumn("_chunk", _chunk(ts, chunk_seconds))
    inside = Window.partitionBy(*g, "_chunk").orderBy(*[F.col(c) for c in order])
    df = df.withColumn("_pos", F.row_number().over(inside))
    for c in carry:
        df = df.withColumn(f"_in_{c}", F.lag(c).over(inside))
    fields = list(dict.fromkeys([*order, *carry]))
    last = df.groupBy(*g, "_chunk").agg(F.max(F.struct(*[F.col(c).alias(c) for c in fields])).alias("_last"))
    by_chunk = Window.partitionBy(*g).orderBy("_chunk")
    last = last.withColumn("_before", F.lag("_last").over(by_chunk)).drop("_last")
    out = df.join(last, on=[*g, "_chunk"], how="inner")
    first = F.col("_pos") == 1
    for c in carry:
        out = out.withColumn(f"{prefix}{c}", F.when(first, F.col("_before")[c]).otherwise(F.col(f"_in_{c}")))
    out = out.withColumn("has_prev", F.when(first, F.col("_before").isNotNull()).otherwise(F.lit(True)))
    return out.drop(*g, "_chunk", "_pos", "_before", *[f"_in_{c}" for c in carry])
