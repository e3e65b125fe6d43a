"""Type-2 history of the dimension feeds.

After each load batch, a key's curated row is compared with its current
version on the tracked columns (null-safe).  A key without versions opens
one; a changed key closes its current version at the batch's load time and
opens the next at the same instant; unchanged and absent keys add nothing,
and nothing is deleted.

The whole run is computed without looping over batches.  A key's curated
state after every batch that touched it (:func:`batch_states`) is a per-key
sequence of at most one row per load batch; a version opens wherever the
tracked columns differ from the previous element (``lag``), and closes where
the next version opens (``lead``).  Both windows share one partitioning by
key, so the history costs one shuffle of per-batch rows.

:func:`apply_history` runs the same comparison with the current versions of
an existing history table prepended to each key's sequence, which is how a
streaming micro-batch extends a history table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.functions.keys import version_key
from dabba.operators.curate import latest_per_batch, typed_rows
from dabba.sources.feeds import FeedSpec

_PRIOR, _NEW = 0, 1


def batch_states(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Each key's curated tracked columns after each load batch that held it.

    Columns: the key, the tracked columns and ``_copy_data_ts`` (the batch).
    Frozen columns keep the value of the key's first batch, as the curated
    table does.
    """
    batches = latest_per_batch(typed_rows(raw, spec), spec)
    if spec.frozen:
        upto = (Window.partitionBy(*spec.keys).orderBy("_copy_data_ts")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        batches = batches.select(
            *spec.keys, "_copy_data_ts",
            *[(F.first(c).over(upto) if c in spec.frozen else F.col(c)).alias(c)
              for c in spec.attributes],
        )
    return batches.select(*spec.keys, *spec.tracked, "_copy_data_ts")


def _changed(spec: FeedSpec, w: Window) -> Column:
    differs = F.lit(False)
    for c in spec.tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    return (F.row_number().over(w) == 1) | differs


def _versions(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Versions of per-key state sequences (``_seq``, ``_clock`` ordered)."""
    w = Window.partitionBy(*spec.keys).orderBy("_seq", "_clock")
    opened = rows.withColumn("_opens", _changed(spec, w)).filter("_opens")
    start = F.col("_clock").cast("timestamp")
    hk = F.coalesce(F.col("_hk"), version_key(*spec.keys, start))
    end = F.lead(start).over(w)
    return opened.select(
        hk.alias(spec.history_key),
        *spec.keys,
        *spec.tracked,
        start.alias("eff_start_date"),
        end.alias("eff_end_date"),
        end.isNull().alias("is_current"),
    )


def history_from_states(states: DataFrame, spec: FeedSpec) -> DataFrame:
    """Full history from per-batch states (see :func:`batch_states`)."""
    rows = states.select(
        *spec.keys, *spec.tracked,
        F.col("_copy_data_ts").alias("_clock"),
        F.lit(None).cast("long").alias("_hk"),
        F.lit(_NEW).alias("_seq"),
    )
    return _versions(rows, spec)


def history(raw: DataFrame, spec: FeedSpec) -> DataFrame:
    """Type-2 history of a dimension feed after all of its load batches."""
    return history_from_states(batch_states(raw, spec), spec)


def apply_history(existing: DataFrame, states: DataFrame, spec: FeedSpec) -> DataFrame:
    """Extend an existing history table with new per-batch states.

    ``states`` holds one row per key and load batch (the key, the tracked
    columns and ``_copy_data_ts``), for example :func:`latest_per_batch` of
    a micro-batch.

    Keys absent from ``states`` keep their rows as they are.  For the other
    keys, the current version heads the sequence: it stays current when the
    new states match it, and is closed where the first differing state opens
    a new version.  Closed versions never change.
    """
    touched = states.select(*spec.keys).distinct()
    current = existing.filter(F.col("is_current"))
    heads = current.join(touched, list(spec.keys), "left_semi").select(
        *spec.keys, *spec.tracked,
        F.col("eff_start_date").cast("timestamp_ntz").alias("_clock"),
        F.col(spec.history_key).alias("_hk"),
        F.lit(_PRIOR).alias("_seq"),
    )
    fresh = states.select(
        *spec.keys, *spec.tracked,
        F.col("_copy_data_ts").alias("_clock"),
        F.lit(None).cast("long").alias("_hk"),
        F.lit(_NEW).alias("_seq"),
    )
    rows = heads.unionByName(fresh)
    # A state older than the key's current version was applied before and
    # superseded; dropping it makes re-applying a batch change nothing.
    head_clock = F.max(F.when(F.col("_seq") == _PRIOR, F.col("_clock"))).over(Window.partitionBy(*spec.keys))
    rows = (rows.withColumn("_head", head_clock)
            .filter((F.col("_seq") == _PRIOR) | F.col("_head").isNull() | (F.col("_clock") >= F.col("_head")))
            .drop("_head"))
    if spec.frozen:
        # Frozen columns keep the head's (or the first state's) value.
        upto = (Window.partitionBy(*spec.keys).orderBy("_seq", "_clock")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        rows = rows.withColumns({c: F.first(c).over(upto) for c in spec.frozen if c in spec.tracked})
    rebuilt = _versions(rows, spec)
    kept = existing.filter(~F.col("is_current")).unionByName(
        current.join(touched, list(spec.keys), "left_anti"))
    return kept.select(*spec.history_columns).unionByName(rebuilt.select(*spec.history_columns))


def current_versions(history_df: DataFrame) -> DataFrame:
    """The current version of every key."""
    return history_df.filter(F.col("is_current"))


def closed_versions(history_df: DataFrame) -> DataFrame:
    """Versions that have an end time."""
    return history_df.filter(F.col("eff_end_date").isNotNull())
