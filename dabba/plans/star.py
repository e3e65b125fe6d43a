"""The warehouse star: curated tables, dimension histories, calendar and fact.

:func:`build_star` declares the whole star as lazy DataFrames over a folder
of raw tables.  :func:`write_star` stores it as Parquet tables, layer by
layer (the fact partitioned by order month), and returns DataFrames that
read the stored tables, so reports run against stored tables and their plans
stay short.  :func:`materialize_star` keeps one stored star per input in the
session's shared checkpoint folder, keyed by the raw files it was built from
(path, size, modification time): the same input is built once, and changed
input is never served from an old build.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dabba.operators.calendar import calendar
from dabba.operators.curate import curate
from dabba.operators.fact import FACT_COLUMNS, FACT_SCHEMA, order_item_fact
from dabba.operators.history import history
from dabba.session import apply_required_conf, checkpoint_root
from dabba.sources.feeds import DIMENSION_FEEDS, FEEDS
from dabba.sources.raw import raw_path, read_raw
from dabba.sources.schemas import WAREHOUSE_TABLES, conform

#: Table builds submitted to Spark at the same time.
CONCURRENT_TABLES = 8

#: Last day of the calendar unless a caller gives another.
DEFAULT_AS_OF = dt.date(2025, 1, 10)


@dataclass
class Star:
    """The tables of one warehouse build."""

    curated: dict[str, DataFrame]
    dims: dict[str, DataFrame]
    calendar: DataFrame
    fact: DataFrame


def build_star(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> Star:
    """Declare every table of the star over the raw tables in ``folder``."""
    curated = {name: curate(read_raw(spark, folder, spec), spec) for name, spec in FEEDS.items()}
    dims = {name: history(read_raw(spark, folder, FEEDS[name]), FEEDS[name])
            .select(*FEEDS[name].history_columns)
            for name in DIMENSION_FEEDS}
    fact = order_item_fact(curated, dims)
    return Star(curated=curated, dims=dims, calendar=calendar(curated["orders"], as_of), fact=fact)


def _exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists; planning the read lists it, no job runs."""
    try:
        spark.read.format("text").load(path)
    except AnalysisException:
        return False
    return True


def stored_table(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                 partition: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """The table at ``path``, written from ``build()`` unless already complete."""
    if not _exists(spark, f"{path}/_SUCCESS"):
        writer = build().write.mode("overwrite")
        if partition:
            writer = writer.partitionBy(partition)
        writer.parquet(path, compression="zstd")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def declared(frame: DataFrame, table: str) -> DataFrame:
    """``frame`` with the comments and tags of a warehouse table; fails if its columns are not the declared ones."""
    return conform(frame, WAREHOUSE_TABLES[table], table)


def stored_curated(spark: SparkSession, folder: str, target: str, name: str) -> DataFrame:
    """The curated table of one feed under ``target``."""
    spec = FEEDS[name]
    return stored_table(spark, f"{target}/curated/{name}", lambda: declared(curate(read_raw(spark, folder, spec), spec), f"curate_{name}"))


def stored_history(spark: SparkSession, folder: str, target: str, name: str) -> DataFrame:
    """The type-2 history of one dimension feed under ``target``."""
    spec = FEEDS[name]
    return stored_table(spark, f"{target}/history/{name}",
                        lambda: declared(history(read_raw(spark, folder, spec), spec).select(*spec.history_columns), f"history_{name}"))


def write_star(spark: SparkSession, folder: str, target: str,
               as_of: dt.date | str = DEFAULT_AS_OF) -> Star:
    """Store the star of ``folder`` table by table under ``target``.

    Each layer is written and read back before the next is built from it, so
    no table's plan recomputes an upstream layer.  A table already complete
    under ``target`` (a rerun over the same input) is read, not rewritten;
    a failure leaves the tables completed before it intact.
    """
    # The nine curations and six histories are independent jobs; submitted
    # together, their stages share the cluster instead of queueing one by one.
    with ThreadPoolExecutor(max_workers=CONCURRENT_TABLES) as pool:
        curated_jobs = {name: pool.submit(stored_curated, spark, folder, target, name) for name in FEEDS}
        dim_jobs = {name: pool.submit(stored_history, spark, folder, target, name) for name in DIMENSION_FEEDS}
        curated = {name: job.result() for name, job in curated_jobs.items()}
        dims = {name: job.result() for name, job in dim_jobs.items()}
    cal = stored_table(spark, f"{target}/calendar", lambda: declared(calendar(curated["orders"], as_of), "calendar_dim"))
    fact = stored_table(spark, f"{target}/fact", lambda: declared(order_item_fact(curated, dims), "order_item_fact"),
                        partition="order_month", schema=FACT_SCHEMA).select(*FACT_COLUMNS)
    return Star(curated=curated, dims=dims, calendar=cal, fact=fact)


def code_fingerprint() -> str:
    """A digest of the warehouse's source, so a stored build is tied to the code that made it."""
    global _CODE
    if _CODE is None:
        root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        digest = hashlib.sha256()
        for dirpath, _, names in sorted(os.walk(root)):
            if os.path.relpath(dirpath, root).split(os.sep)[0] == "llm":  # has no part in the warehouse
                continue
            for name in sorted(names):
                if name.endswith((".py", ".sql")):
                    with open(os.path.join(dirpath, name), "rb") as fh:
                        digest.update(name.encode() + fh.read())
        _CODE = digest.hexdigest()[:12]
    return _CODE


_CODE: str | None = None


def input_signature(spark: SparkSession, folder: str) -> str:
    """A digest of the raw files under ``folder`` and of the code that reads them.

    The file listing (paths, sizes, modification times) reads metadata only;
    the content column is pruned.
    """
    paths = [raw_path(folder, spec) for spec in FEEDS.values()]
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
               .select("path", "length", F.col("modificationTime").cast("long").alias("mtime"))
               .orderBy("path").collect())
    digest = hashlib.sha256(code_fingerprint().encode())
    for row in listing:
        digest.update(f"{row.path}|{row.length}|{row.mtime}\n".encode())
    return digest.hexdigest()[:24]


def star_folder(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> str:
    """Where the stored tables of ``folder``'s present input live."""
    return f"{checkpoint_root(spark)}/star-{input_signature(spark, folder)}-{as_of}"


def materialize_curated(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One curated table of the star, building no other table."""
    apply_required_conf(spark)
    return stored_curated(spark, folder, star_folder(spark, folder), name)


def materialize_history(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One dimension history of the star, building no other table."""
    apply_required_conf(spark)
    return stored_history(spark, folder, star_folder(spark, folder), name)


def materialize_star(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> Star:
    """The star of ``folder``, stored once in the shared checkpoint folder.

    Sets the session options that the build depends on, so a stored star does
    not vary with the session that happened to write it.
    """
    apply_required_conf(spark)
    target = star_folder(spark, folder, as_of)
    memo_key = (spark.sparkContext.applicationId, folder, target)
    if memo_key not in _BUILT:
        _BUILT[memo_key] = write_star(spark, folder, target, as_of)
    return _BUILT[memo_key]


def stored_paths(spark: SparkSession, folder: str, as_of: dt.date | str = DEFAULT_AS_OF) -> dict[str, tuple[str, str | None]]:
    """Path and partition column of each stored table of ``folder``'s star."""
    target = star_folder(spark, folder, as_of)
    return {**{f"curate_{name}": (f"{target}/curated/{name}", None) for name in FEEDS},
            **{f"history_{name}": (f"{target}/history/{name}", None) for name in DIMENSION_FEEDS},
            "calendar_dim": (f"{target}/calendar", None), "order_item_fact": (f"{target}/fact", "order_month")}


# Stars already opened in this process, by application, input folder and stored folder.
_BUILT: dict[tuple[str, str, str], Star] = {}
