"""Column tags, masked projections and data-quality checks.

Tags classify columns (``PII``, ``EMAIL``, ``SENSITIVE``, ``PRICE``) and
travel with them as column metadata.  A masked projection replaces every
value of a masked tag - NULL included - with a fixed text; untagged and
``PRICE`` columns pass unchanged.  Masking publishes a copy for readers who
must not see personal data; it is not access control, and reports read the
unmasked tables.

Checks return their findings as rows instead of failing a load: NULL counts
of required columns, counts of over-wide strings, shared values of a column
that should be unique, and fact references without a dimension row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags a column may carry.
TAGS = ("PII", "PRICE", "SENSITIVE", "EMAIL")

# Text that replaces the values of each masked tag.
MASKS = {"PII": "** PII **", "EMAIL": "** EMAIL **", "SENSITIVE": "** PHONE **"}


def tag_columns(df: DataFrame, tags: dict[str, str]) -> DataFrame:
    """Attach ``{"tag": ...}`` metadata to the named columns."""
    for name, tag in tags.items():
        if tag not in TAGS:
            raise ValueError(f"unknown tag {tag!r}")
        df = df.withMetadata(name, {"tag": tag})
    return df


def column_tags(df: DataFrame) -> dict[str, str]:
    """Tags carried by the columns of ``df``."""
    return {f.name: f.metadata["tag"] for f in df.schema.fields if "tag" in f.metadata}


def mask_columns(df: DataFrame) -> DataFrame:
    """Replace the values of every column whose tag has a mask."""
    tags = column_tags(df)
    cols = []
    for name in df.columns:
        tag = tags.get(name)
        if tag in MASKS:
            cols.append(F.lit(MASKS[tag]).alias(name, metadata={"tag": tag}))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def null_counts(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """One row per required column: ``table_name, column_name, null_count``.

    All counts come from one aggregation over the table.
    """
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(columns)}, {pairs}) AS (column_name, null_count)",
    )


def width_violations(df: DataFrame, table: str, widths: dict[str, int]) -> DataFrame:
    """One row per column: declared width and rows whose text is longer (in characters)."""
    agg = df.agg(*[F.count_if(F.char_length(F.col(c)) > w).alias(c) for c, w in widths.items()])
    pairs = ", ".join(f"'{c}', {w}, `{c}`" for c, w in widths.items())
    return agg.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(widths)}, {pairs}) AS (column_name, max_width, over_count)",
    ).select("table_name", "column_name", F.col("max_width").cast("int"), "over_count")


def check_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with ``row_count``; no rows when unique."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


def shared_values(df: DataFrame, column: str, owner: str, name: str = "agent_count") -> DataFrame:
    """Non-NULL values of ``column`` held by two or more distinct ``owner`` values."""
    return (df.filter(F.col(column).isNotNull())
            .groupBy(column).agg(F.count_distinct(owner).alias(name))
            .filter(F.col(name) > 1))


def orphan_count(fact: DataFrame, column: str, target: DataFrame, target_key: str, name: str) -> DataFrame:
    """Non-NULL ``fact.column`` values without a ``target`` row, as one row.

    Fact values are counted per distinct value first, so only the distinct
    values (not every fact row) meet the dimension keys.
    """
    values = fact.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    keys = target.select(F.col(target_key).alias(column)).distinct()
    missing = values.join(keys, column, "left_anti")
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("orphan_count")).select(
        F.lit(name).alias("reference"), "orphan_count")
