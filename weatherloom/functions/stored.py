"""Checks against the stored table's declared column types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weatherloom.schemas import MEASURE_TYPES


def overflow_expr() -> Column:
    """True when some non-null measure does not fit its stored decimal type after rounding."""
    cond = F.lit(False)
    for c, t in MEASURE_TYPES.items():
        cond = cond | (F.col(c).isNotNull() & F.col(c).try_cast(t).isNull())
    return cond
