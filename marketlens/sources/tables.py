"""Schema-checked readers for the Parquet tables of one snapshot folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it under another type."""


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in the snapshot folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, actual: StructType, declared: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column exists with its type."""
    found = {field.name: field.dataType for field in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str, path: str | None = None) -> DataFrame:
    """Read one table with its declared schema.

    The file schema comes from the Parquet footer (no data is read); the result
    selects exactly the declared columns, so Catalyst prunes everything else at
    the scan.
    """
    declared = SCHEMAS[name]
    df = spark.read.parquet(path or table_path(root, name))
    check_schema(name, df.schema, declared)
    return df.select(*declared.fieldNames())


def read_tables(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Read several tables, checking every schema before returning any of them."""
    return {name: read_table(spark, root, name) for name in names}
