"""Recognisers for the sensors' raw output and the endpoint's responses, as built-in column expressions.

A sensor is declared by its name and the format of its output.  A format says
which payloads it can read and where each measure stands in them, so a new
sensor model takes one ``Sensor`` in the list that the readers are given.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

DS1820_PATTERN = r"(?s)crc=.{3}YES.*t=([0-9]+)\n?\z"
"""CRC flag ``YES`` three characters after ``crc=``, then trailing ``t=`` digits (thousandths of a degree)."""

DS1820_SIGNED_PATTERN = r"(?s)crc=.{3}YES.*t=(-?[0-9]+)\n?\z"
"""As ``DS1820_PATTERN`` but also reading sub-zero values."""

AM2302_PATTERN = r"([0-9]{2}\.[0-9]{2})[^\n]+([0-9]{2}\.[0-9]{2})"
"""Two ``dd.dd`` groups on one line: humidity first, then the line's last group as temperature."""

AM2302_BETWEEN_PATTERN = r"[0-9]{2}\.[0-9]{2}([^\n]+)[0-9]{2}\.[0-9]{2}"
"""The text between the two groups of ``AM2302_PATTERN``, which ends with the temperature's sign."""

SHT31_PATTERN = r"\A\s*T=(-?[0-9]+\.[0-9]+) RH=(-?[0-9]+\.[0-9]+)\s*\z"
"""Temperature, then humidity, and nothing else."""

NUMBER_PATTERN = r"-?(?<![0-9.])[0-9]+\.[0-9]+(?![0-9.])"
"""A whole stretch of digits and points that is one decimal number, with the minus sign right before it."""

MEASURES = ("temperature", "humidity", "pressure")

SENSOR_ORDER = {"DS1820": 0, "AM2302": 1, "BMP180": 2}
"""Position of each sensor in the collector's fixed order."""

JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def canonical_sensor(c: Column) -> Column:
    """Sensor name trimmed of spaces and upper-cased."""
    return F.upper(F.trim(c))


def is_json(text: Column) -> Column:
    """True if ``text`` is one JSON value by RFC 8259 with nothing after it, and that value isn't null."""
    return F.coalesce((F.size(_as_element(text, "string")) == 1) & _ends(text), F.lit(False))


def _as_element(text: Column, kind: str) -> Column:
    """``text`` read as the elements of an array.

    The reader ignores what follows a value.  Here that is what follows the closing
    bracket, so it can only be missed in a text with a bracket of its own.
    """
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>", JSON_OPTIONS)


def _ends(text: Column) -> Column:
    """For a text that is an array's only element: whether nothing follows its first value, which isn't null.

    As a field of an object, a value may be followed by a brace but not by a bracket.
    """
    field = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), "value string", JSON_OPTIONS)["value"]
    return F.when(_is_object(text) & ~text.contains("]"), True).otherwise(field.isNotNull())


def _is_object(text: Column) -> Column:
    return F.ltrim(text, F.lit(" \t\n\r")).startswith("{")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once for each row however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def reading(parsed: Column, values: Mapping[str, Column]) -> Column:
    """A struct of ``parsed`` (never null) and all three measures as doubles; those not in ``values`` are null."""
    none = F.lit(None).cast("double")
    return F.struct(F.coalesce(parsed, F.lit(False)).alias("parsed"), *(values.get(m, none).alias(m) for m in MEASURES))


class Format(Protocol):
    """How a sensor writes its measures."""

    def read(self, payload: Column) -> Column:
        """What ``reading`` gives for a payload."""


@dataclass(frozen=True)
class TextFormat:
    """Text that holds ``pattern``; each measure is one of its groups, never an empty one, divided by ``divisor``."""

    pattern: str
    groups: Mapping[str, int]
    divisor: int = 1

    def read(self, payload: Column) -> Column:
        texts = F.array(*(F.regexp_extract(payload, self.pattern, group) for group in self.groups.values()))
        return once(texts, lambda found: reading(found[0] != "", {
            measure: F.when(found[i] != "", found[i].cast("double") / self.divisor) for i, measure in enumerate(self.groups)}))


@dataclass(frozen=True)
class LineFormat:
    """Text with two or more decimal numbers on a line; the first such line gives measure ``first`` first and ``last`` last."""

    first: str
    last: str

    def read(self, payload: Column) -> Column:
        lines = F.transform(F.split(payload, "\n"), lambda line: F.regexp_extract_all(line, F.lit(NUMBER_PATTERN), F.lit(0)))
        return once(F.get(F.filter(lines, lambda found: F.size(found) >= 2), F.lit(0)), lambda numbers: reading(
            numbers.isNotNull(), {self.first: numbers[0].cast("double"), self.last: F.element_at(numbers, -1).cast("double")}))


@dataclass(frozen=True)
class JsonFormat:
    """One JSON value; measures are the numbers in ``fields`` of an object.

    With ``mixed_units``, pressures that can only be in Pa are given in hPa.
    """

    fields: Mapping[str, str]
    mixed_units: bool = False

    def read(self, payload: Column) -> Column:
        kind = ", ".join(f"`{field}`: double" for field in self.fields.values())

        def values(objects: Column) -> Column:
            measures = {measure: objects[0][field] for measure, field in self.fields.items()}
            if self.mixed_units:
                pressure = measures["pressure"]
                measures["pressure"] = F.when((pressure > 80_000) & (pressure < 120_000), pressure / 100).otherwise(pressure)
            return reading(F.lit(True), measures)

        objects = _as_element(payload, f"struct<{kind}>")
        return F.when(_is_object(payload), once(objects, lambda found: F.when(
            (F.size(found) == 1) & _ends(payload), values(found)).otherwise(reading(F.lit(False), {})))
        ).otherwise(reading(is_json(payload), {}))


@dataclass(frozen=True)
class Sensor:
    """A sensor model: its name in the log, in capitals, and the format of its output."""

    name: str
    payload: Format


DS1820 = Sensor("DS1820", TextFormat(DS1820_PATTERN, {"temperature": 1}, 1000))
AM2302 = Sensor("AM2302", TextFormat(AM2302_PATTERN, {"humidity": 1, "temperature": 2}))
BMP180 = Sensor("BMP180", JsonFormat({"temperature": "temp", "pressure": "pressure"}))
SHT31 = Sensor("SHT31", TextFormat(SHT31_PATTERN, {"temperature": 1, "humidity": 2}))

SIGNED_DS1820 = Sensor("DS1820", TextFormat(DS1820_SIGNED_PATTERN, {"temperature": 1}, 1000))

COLLECTOR_SENSORS = (DS1820, AM2302, BMP180)
"""The sensors of the collector, in its order and as it reads them."""

CORRECTED_SENSORS = (
    SIGNED_DS1820,
    Sensor("AM2302", LineFormat("humidity", "temperature")),
    Sensor("BMP180", JsonFormat({"temperature": "temp", "pressure": "pressure"}, mixed_units=True)),
)
"""The same sensors, read with their minus signs, one-digit values and pressures in Pa."""


def response_outcome(response: Column) -> Column:
    """Class of an endpoint response body: transport_failed, undecodable, api_error or ok."""
    error = F.from_json(response, "error string", JSON_OPTIONS)["error"]
    return (F.when(response.isNull(), "transport_failed").when(~is_json(response), "undecodable")
            .when(_is_object(response) & error.isNotNull(), "api_error").otherwise("ok"))
