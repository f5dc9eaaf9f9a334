"""Plausibility checks on parsed readings.

Bounds are strict: a temperature must lie strictly between -20 and 60 degC
and a pressure strictly between 800 and 1200 hPa; humidity always passes.
The sanity check skips null and zero measures, so a zero pressure is sane.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEMPERATURE_BOUNDS = (-20.0, 60.0)
PRESSURE_BOUNDS = (800.0, 1200.0)


def _inside(c: Column, bounds: tuple[float, float]) -> Column:
    return (c > F.lit(bounds[0])) & (c < F.lit(bounds[1]))


def flag_ranges(reads: DataFrame) -> DataFrame:
    """Per-measure range flags; a flag is null when its measure is null."""
    t, h, p = F.col("temperature"), F.col("humidity"), F.col("pressure")
    return reads.select("run_id", "sensor", "call_seq", "attempt", "temperature", "humidity", "pressure",
                        _inside(t, TEMPERATURE_BOUNDS).alias("temp_ok"),
                        F.when(h.isNotNull(), F.lit(True)).alias("humidity_ok"),
                        _inside(p, PRESSURE_BOUNDS).alias("pressure_ok"))


def _passes(c: Column, bounds) -> Column:
    return c.isNull() | (c == 0) | _inside(c, bounds)


def sane_expr() -> Column:
    """True when the attempt parsed and every non-null, non-zero measure is in range."""
    return (F.col("parsed")
            & _passes(F.col("temperature"), TEMPERATURE_BOUNDS)
            & _passes(F.col("pressure"), PRESSURE_BOUNDS))


def flag_sane(reads: DataFrame) -> DataFrame:
    """Add ``sane`` to normalised reads."""
    return reads.withColumn("sane", F.coalesce(sane_expr(), F.lit(False)))
