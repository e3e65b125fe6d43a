"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dabba.session import scratch_path


def settle(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet to shared storage and read it back.

    Cuts the lineage: work above it is not repeated when an executor is lost
    or when several branches read the table.  The files are packed tightly:
    such tables take most of the disk of a run.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
