"""A catalog of the stored warehouse tables: columns, types, tags and NULL counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dabba.operators.governance import MASKS
from dabba.sources.schemas import conform


def stored_notes(spark: SparkSession, path: str, schema: T.StructType, table: str, partition: str | None = None) -> dict[str, dict]:
    """Comments and tags in the files of a stored table, after holding their columns against ``schema``.

    Fails if a name, a type or a place departs from the declaration.  ``partition`` is
    the column that the folders hold instead of the files.
    """
    files = spark.read.option("recursiveFileLookup", "true").parquet(path)
    conform(files, T.StructType([f for f in schema.fields if f.name != partition]), table)
    return {f.name: f.metadata for f in files.schema.fields}


def column_catalog(rows: DataFrame, schema: T.StructType, notes: dict[str, dict], table: str) -> DataFrame:
    """One row per column of a table, from one aggregation over it.

    Tags that no mask belongs to do not mark sensitive columns and are left out.
    """
    counts = rows.agg(F.count("*").alias("_rows"), *(F.count(f"`{name}`").alias(name) for name in schema.names))
    entries = []
    for place, column in enumerate(schema.fields, 1):
        tag = notes.get(column.name, {}).get("tag")
        kind = {"bigint": "long"}.get(column.dataType.simpleString(), column.dataType.simpleString())
        entries.append(F.struct(
            F.lit(table).alias("table_name"), F.lit(place).alias("position"), F.lit(column.name).alias("column_name"), F.lit(kind).alias("data_type"),
            F.lit(tag if tag in MASKS else None).cast("string").alias("tag"), F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.col(f"`{column.name}`")).alias("null_count")))
    return counts.select(F.inline(F.array(*entries)))


def catalog(spark: SparkSession, tables: dict[str, tuple[str, str | None]], schemas: dict[str, T.StructType]) -> DataFrame:
    """The catalog of stored tables, given each one's path and partition column."""
    def one(table: str) -> DataFrame:
        path, partition = tables[table]
        notes = stored_notes(spark, path, schemas[table], table, partition)
        return column_catalog(spark.read.schema(schemas[table]).parquet(path), schemas[table], notes, table)

    return reduce(DataFrame.union, map(one, tables))
