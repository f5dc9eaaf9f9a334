"""The six summary statistics shared by the daily, hourly and bucket summaries.

Means are taken as ``double(sum) / count`` over the stored decimals, which is
exact up to the final division; the deviation is the population standard
deviation of the values as doubles.  Nulls are skipped column by column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMMARY_MEASURES = [("temp", "ds1820_temp"), ("humidity", "am2302_humidity"), ("pressure", "bmp180_pressure")]
"""Output prefix and stored column of the three measures the summaries report."""


def mean(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c).cast("double") / F.count(c)


def pop_std(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.stddev_pop(c.cast("double"))


def six_stats(dev_suffix: str = "dev", measures=None) -> list[Column]:
    """Mean and population deviation of temperature, humidity and pressure, in that order."""
    out = []
    for name, column in measures or SUMMARY_MEASURES:
        out.append(mean(column).alias(f"{name}_avg"))
        out.append(pop_std(column).alias(f"{name}_{dev_suffix}"))
    return out
