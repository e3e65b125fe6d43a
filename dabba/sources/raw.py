"""Reading raw feed tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dabba.sources.feeds import LINEAGE, FeedSpec


def raw_schema(spec: FeedSpec) -> T.StructType:
    """Declared schema of a raw table: text fields, then lineage."""
    fields = [T.StructField(f, T.StringType(), True) for f in spec.raw_fields]
    fields += [
        T.StructField("_stg_file_name", T.StringType(), True),
        T.StructField("_stg_file_load_ts", T.TimestampNTZType(), True),
        T.StructField("_stg_file_md5", T.StringType(), True),
        T.StructField("_copy_data_ts", T.TimestampNTZType(), True),
    ]
    return T.StructType(fields)


def raw_path(folder: str, spec: FeedSpec) -> str:
    """Where a raw table lives in a folder of tables."""
    return f"{folder.rstrip('/')}/{spec.raw_table}.parquet"


def read_raw(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    """A raw table with its declared columns, in declared order."""
    df = spark.read.parquet(raw_path(folder, spec))
    return df.select(*spec.raw_fields, *LINEAGE)
