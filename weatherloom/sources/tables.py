"""Typed scans of the weather tables.

Each reader applies the declared schema, so Parquet column pruning and filter
pushdown work and no schema inference runs over many files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from weatherloom import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``: a ``name.parquet`` file or folder."""
    return os.path.join(folder, f"{name}.parquet")


def check_schema(spark: SparkSession, path: str | list[str], expected: T.StructType) -> None:
    """Fail when any of the files at ``path``, or of a list of files, lacks a declared column or stores it with another type."""
    for file in spark.read.parquet(path).inputFiles() if isinstance(path, str) else path:
        found = {f.name: f.dataType for f in spark.read.parquet(file).schema.fields}
        for field in expected.fields:
            if field.name not in found:
                raise ValueError(f"{file}: column {field.name} is missing")
            if found[field.name] != field.dataType:
                raise ValueError(f"{file}: column {field.name} is {found[field.name].simpleString()}, "
                                 f"expected {field.dataType.simpleString()}")


def read_table(spark: SparkSession, folder: str, name: str, strict: bool = False) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema.

    With ``strict=True`` the file footers are checked first, so a file written
    with other column types fails the job instead of yielding nulls.
    """
    path = table_path(folder, name)
    schema = schemas.TABLES[name]
    if strict:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def scan_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored weather table at ``path`` (a file, or a date-partitioned folder)."""
    df = spark.read.schema(schemas.WEATHER).parquet(path)
    return df.select(*schemas.WEATHER.fieldNames())
