"""Decoding of ``application/x-www-form-urlencoded`` bodies on the JVM.

The body is split on ``&`` and each piece at its first ``=`` (a piece without
``=`` has an empty value); names and values are percent-decoded with ``+`` as
space.  A repeated name keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
"""A decimal number with '.' as point, optional sign and optional exponent."""

_PAIRS_SQL = """transform(split({body}, '&'), p -> named_struct(
  'name', try_url_decode(CASE WHEN instr(p, '=') > 0 THEN substring(p, 1, instr(p, '=') - 1) ELSE p END),
  'value', try_url_decode(CASE WHEN instr(p, '=') > 0 THEN substring(p, instr(p, '=') + 1) ELSE '' END)))"""


def form_pairs(body_column: str) -> Column:
    """Array of decoded (name, value) structs in body order; undecodable text becomes null."""
    return F.expr(_PAIRS_SQL.format(body=f"`{body_column}`"))


def last_value(pairs: Column, name: str) -> tuple[Column, Column]:
    """(present, value) of the last field called ``name``."""
    matches = F.filter(pairs, lambda p: p["name"] == F.lit(name))
    present = F.size(matches) > 0
    return present, F.try_element_at(matches, F.lit(-1))["value"]


def strict_number(value: Column) -> tuple[Column, Column]:
    """(valid, double) for a form value trimmed of white space; invalid text gives null."""
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    ok = F.coalesce(trimmed.rlike(NUMBER_PATTERN), F.lit(False))
    return ok, F.when(ok, trimmed.try_cast("double"))
