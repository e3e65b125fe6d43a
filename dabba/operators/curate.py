"""Raw to curated: typing, per-batch deduplication and ordered upserts.

A raw table is an append-only log of load batches (one batch per distinct
``_copy_data_ts``).  The curated table is what applying the batches one after
another, in load order, as upserts would give.  Instead of looping over the
batches, the same result is computed in one pass:

1. every raw row is typed (:func:`typed_rows`);
2. each key keeps one row per batch (:func:`latest_per_batch`); the rows are
   dealt by key before they are grouped, so a whole table needs this shuffle
   alone, and rows are sorted in shuffle partitions, which fit in memory,
   rather than in whole file splits, which may not;
3. the per-key sequence of batch rows - at most one row per load batch - is
   folded by the feed's upsert mode (:func:`apply_batches`): the last batch
   overwrites, frozen columns come from the first batch, and an
   update-if-changed feed only takes batches whose compared columns differ.

The same fold accepts an existing curated table as the first element of every
key's sequence, which is how streaming micro-batches upsert into a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.keys import BUCKET, id_bucket, with_dense_ids, with_unique_ids
from dabba.sources.feeds import DERIVATIONS, IF_CHANGED, LINEAGE, OVERWRITE, PARTIAL, FeedSpec

#: Columns of every curated table after the business columns.
CURATED_TAIL = ("_sk", "_stg_file_name", "_copy_data_ts")

# Position of a row in a key's sequence: the existing table comes first.
_PRIOR, _NEW = 0, 1


def _typed(spec: FeedSpec) -> dict[str, Column]:
    """The curated columns as expressions of a feed's raw text fields."""
    exprs = {c.name: c.expr() for c in spec.columns}
    derive = DERIVATIONS.get(spec.name)
    if derive:
        exprs.update(derive(exprs))
    return exprs


def typed_rows(raw: DataFrame, spec: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type raw text into the curated columns; keep lineage and the raw text.

    The raw business text is kept as ``_raw_<field>`` because it breaks ties
    between rows of one batch; ``keep`` names further columns to pass through.
    """
    exprs = _typed(spec)
    return raw.select(
        *[exprs[name].alias(name) for name in spec.curated_columns],
        *[F.col(f).alias(f"_raw_{f}") for f in spec.raw_fields],
        *LINEAGE,
        *keep,
    )


def key_is_null(spec: FeedSpec) -> Column:
    """True when the key, or any part of a composite key, is NULL."""
    cond = None
    for k in spec.keys:
        cond = F.col(k).isNull() if cond is None else cond | F.col(k).isNull()
    return cond


def latest_per_batch(typed: DataFrame, spec: FeedSpec, numbered: bool = False) -> DataFrame:
    """One row per key and load batch.

    A batch's row is the one with the latest parsed modified time (NULL
    lowest), then the latest file time, the greatest file name and the
    greatest business text, compared field by field in file order.  With
    ``numbered``, rows are dealt by the bucket that will number their key, and
    keep it as a column.
    """
    # Rows travel as raw text, which the ranking needs anyway, and are typed where they arrive.
    deal = [BUCKET] if numbered else [f"_key_{k}" for k in spec.keys]
    dealt_by = [id_bucket(spec.keys)] if numbered else [F.col(k).alias(f"_key_{k}") for k in spec.keys]
    arrived = (
        typed.filter(~key_is_null(spec))
        .select(*dealt_by, *[F.col(f"_raw_{f}").alias(f) for f in spec.raw_fields], "_stg_file_name", "_stg_file_load_ts", "_copy_data_ts")
        .repartition(*deal)
    )
    exprs = _typed(spec)
    keys = [exprs[k].alias(f"_key_{k}") for k in spec.keys] if numbered else []
    # A strict column must fail the run on a bad value in any row, so each is looked at here.
    checked = F.array(*[exprs[c.name].isNull() for c in spec.columns if c.strict and c.name not in spec.keys]).alias("_checked")
    ranked = [exprs[spec.modified].alias("_modified"), "_stg_file_load_ts", "_stg_file_name",
              *[F.col(f).alias(f"_raw_{f}") for f in spec.raw_fields], checked]
    bucket = [BUCKET] if numbered else []
    latest = (
        arrived.select(*deal, *keys, "_copy_data_ts", F.struct(*ranked).alias("_row"))
        .groupBy(*bucket, *[f"_key_{k}" for k in spec.keys], "_copy_data_ts")
        .agg(F.max("_row").alias("_row"))
        .select(*bucket, *[f"_key_{k}" for k in spec.keys], "_copy_data_ts",
                *[F.col(f"_row._raw_{f}").alias(f) for f in spec.raw_fields],
                "_row._stg_file_name", "_row._stg_file_load_ts")
    )
    return latest.select(*bucket, *[F.col(f"_key_{k}").alias(k) for k in spec.keys], "_copy_data_ts",
                         *[exprs[c].alias(c) for c in spec.attributes], "_stg_file_name", "_stg_file_load_ts")


def apply_batches(
    batches: DataFrame,
    spec: FeedSpec,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Fold per-batch rows into curated rows (without ``_sk`` for new keys).

    ``batches`` has one row per key and ``_copy_data_ts``.  ``prior`` is an
    existing curated table; its rows keep their ``_sk`` and count as the
    state before every batch in ``batches``.  Returns one row per key with the
    curated columns, ``_sk`` (NULL for keys new to ``prior``) and lineage.
    """
    carried = [*spec.attributes, "_stg_file_name", "_copy_data_ts"]
    keys = [*([BUCKET] if prior is None and BUCKET in batches.columns else []), *spec.keys]
    rows = batches.select(*keys, *carried, F.lit(None).cast("long").alias("_sk"),
                          F.lit(_NEW).alias("_seq"))
    if prior is not None:
        rows = prior.select(*spec.keys, *carried, "_sk", F.lit(_PRIOR).alias("_seq")).unionByName(rows)
        # A batch older than the key's stored row was applied before; skipping
        # it makes re-applying a batch change nothing.
        stored = F.max(F.when(F.col("_seq") == _PRIOR, F.col("_copy_data_ts"))).over(
            Window.partitionBy(*spec.keys))
        rows = (rows.withColumn("_stored", stored)
                .filter((F.col("_seq") == _PRIOR) | F.col("_stored").isNull()
                        | (F.col("_copy_data_ts") >= F.col("_stored")))
                .drop("_stored"))
    order = F.struct(F.col("_seq"), F.col("_copy_data_ts"))
    updated = [c for c in carried if c not in spec.frozen]
    if spec.mode == IF_CHANGED:
        w = Window.partitionBy(*keys).orderBy("_seq", "_copy_data_ts")
        differs = None
        for c in spec.compared:
            d = ~F.col(c).eqNullSafe(F.lag(c).over(w))
            differs = d if differs is None else differs | d
        rows = rows.withColumn("_takes", (F.row_number().over(w) == 1) | differs)
        take_order = F.when(F.col("_takes"), order)
    elif spec.mode in (OVERWRITE, PARTIAL):
        take_order = order
    else:
        raise ValueError(f"unknown upsert mode {spec.mode!r}")
    aggs = [F.max_by(F.struct(*updated), take_order).alias("_last"), F.max("_sk").alias("_sk")]
    if spec.frozen:
        aggs.append(F.min_by(F.struct(*spec.frozen), order).alias("_first"))
    folded = rows.groupBy(*keys).agg(*aggs)
    cols = {c: F.col(f"_last.{c}") for c in updated}
    cols.update({c: F.col(f"_first.{c}") for c in spec.frozen})
    return folded.select(*keys, *[cols[c].alias(c) for c in carried], "_sk")


def assign_surrogates(folded: DataFrame, spec: FeedSpec, prior: DataFrame | None = None) -> DataFrame:
    """Give keys without ``_sk`` a unique number.

    A table built in one pass numbers its keys in one pass; keys new to an
    existing table are numbered densely above its largest ``_sk``.
    """
    if prior is None:
        numbered = with_unique_ids(folded.drop("_sk"), "_sk", spec.keys)
    else:
        top = prior.agg(F.coalesce(F.max("_sk"), F.lit(0)).alias("_top"))
        fresh = folded.filter(F.col("_sk").isNull()).drop("_sk").crossJoin(F.broadcast(top))
        numbered_fresh = with_dense_ids(fresh, "_sk", spec.keys, start=F.col("_top") + 1).drop("_top")
        numbered = folded.filter(F.col("_sk").isNotNull()).unionByName(numbered_fresh)
    return numbered.select(*spec.curated_columns, *CURATED_TAIL)


def curate(raw: DataFrame, spec: FeedSpec, prior: DataFrame | None = None) -> DataFrame:
    """Curated table after applying every load batch of ``raw`` in order.

    With ``prior``, the batches are upserted into that existing table.
    Rows whose key does not parse are left out; :func:`rejects` lists them.
    """
    batches = latest_per_batch(typed_rows(raw, spec), spec, numbered=prior is None)
    return assign_surrogates(apply_batches(batches, spec, prior), spec, prior)


def rejects(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Raw rows whose key (or a part of it) parses to NULL, one per raw row."""
    typed = raw.select(
        *[c.expr().alias(c.name) for c in spec.columns if c.name in spec.keys],
        F.col(spec.raw_fields[0]).alias("key_text"),
        "_stg_file_name",
        "_copy_data_ts",
    )
    return typed.filter(key_is_null(spec)).select(
        F.lit(spec.raw_table).alias("feed"), "key_text", "_stg_file_name", "_copy_data_ts")


def initial_load(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Typed raw rows appended without key matching: one row per raw row.

    Repeated rows and NULL keys are kept; every row gets its own ``_sk``.
    """
    # Numbered straight off the scan, before any shuffle: file splits and the
    # row order inside them are fixed, so a retried task gets the same ids,
    # and identical rows still get distinct ones without grouping them.
    numbered = raw.withColumn("_sk", F.monotonically_increasing_id())
    return typed_rows(numbered, spec, keep=("_sk",)).select(*spec.curated_columns, *CURATED_TAIL)
