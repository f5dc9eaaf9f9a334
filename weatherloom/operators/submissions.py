"""The insert endpoint as DataFrame steps: decode form bodies, fit stored types, assign ids.

Decoding runs on the JVM (split, percent-decode, validate numbers).  Ids
continue after the stored table's largest id: ``max(id)`` is a scalar
subquery, and numbering in (received_at, submission_id) order uses the
chunked running count, so no single task numbers the whole batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.functions.forms import form_pairs, last_value, strict_number
from weatherloom.functions.payloads import once
from weatherloom.operators.sequence import running_count
from weatherloom.schemas import MEASURE_TYPES, MEASURES


def parse_submissions(submissions: DataFrame) -> DataFrame:
    """Decode each body into the five measures; ``bad_value`` marks a present but unusable value.

    ``inline`` decodes a body once, however many later filters and columns use its values.
    """
    def decoded(pairs: Column) -> Column:
        values, bad = [], F.lit(False)
        for m in MEASURES:
            present, raw = last_value(pairs, m)
            ok, value = strict_number(raw)
            values.append(value.alias(m))
            bad = bad | (present & ~ok)
        return F.struct(*values, bad.alias("bad_value"))

    return submissions.select("submission_id", "station_id", "received_at", F.inline(F.array(once(form_pairs("body"), decoded))))


def enforce_schema(parsed: DataFrame) -> DataFrame:
    """Round measures half away from zero to their stored types and give a reject reason.

    Reasons in order: ``unknown_station``, ``bad_value``, ``overflow``.  No
    range check is made; overflowing columns stay null.
    """
    overflow = F.lit(False)
    df = parsed
    for m, t in MEASURE_TYPES.items():
        fitted = F.col(m).try_cast(t)
        overflow = overflow | (F.col(m).isNotNull() & fitted.isNull())
        df = df.withColumn(f"_fit_{m}", fitted)
    df = df.withColumn("_overflow", overflow)
    reason = (F.when(F.col("station_id").isNull(), F.lit("unknown_station"))
              .when(F.col("bad_value"), F.lit("bad_value")).when(F.col("_overflow"), F.lit("overflow")))
    return df.select("submission_id", "station_id", "received_at",
                     *[F.col(f"_fit_{m}").alias(m) for m in MEASURES], reason.alias("reject_reason"))


def assign_defaults(enforced: DataFrame, last_id=0, now=None) -> DataFrame:
    """Accepted rows with ids ``last_id + n`` in (received_at, submission_id) order and insert times.

    ``last_id`` is a number or a one-value Column (such as a scalar subquery
    over the stored table's ``max(id)``).  The insert time is the receipt
    time; where that is missing it is ``now``, or the current time.
    """
    ok = enforced.where(F.col("reject_reason").isNull())
    numbered = running_count(ok, [], "received_at", [F.col("received_at"), F.col("submission_id")], name="_n")
    base = last_id if hasattr(last_id, "alias") else F.lit(last_id)
    fallback = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return numbered.select((F.coalesce(base, F.lit(0)).cast("long") + F.col("_n")).alias("id"), "station_id",
                           *MEASURES, F.coalesce(F.col("received_at"), fallback).alias("created_at"),
                           "submission_id")
