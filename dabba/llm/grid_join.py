"""Near-duplicate vectors by a similarity join in epsilon grid order.

Unit vectors with a cosine of at least t lie within epsilon = sqrt(2 - 2t) of
each other.  Vectors are sorted by the cells of a grid of that width on their
leading principal dimensions.  Intervals of the sorted sequence are joined by
halving them again and again; two intervals whose boxes lie further apart than
epsilon are skipped.  The dimensions left only ever add distance, so no link is
lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.components import connected_components
from dabba.llm.scratch import settle

#: Vectors in a block of the sequence, and in the smallest interval of a join.
BLOCK, LEAF = 2048, 512
#: Leading principal dimensions, and vectors they are fitted on, at most.
AXES, FIT_SAMPLE = 6, 20_000
#: Single-precision products this close to the threshold are computed again in double precision.
CLOSE = 1e-5


def unit_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and which rows can have links.

    Null, zero and wrongly sized vectors and those with null or non-finite
    components cannot.
    """
    values = np.zeros((len(column), width))
    good = np.zeros(len(column), bool)
    sizes = np.array([-1 if s is None else s for s in pc.list_value_length(column).to_pylist()])
    fit = np.flatnonzero(sizes == width)
    if width and len(fit):
        flat = column.take(pa.array(fit)).flatten().cast(pa.float64())
        values[fit] = flat.fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, width)
    with np.errstate(all="ignore"):
        largest = np.abs(values).max(axis=1, initial=0)
        good = np.isfinite(largest) & (largest > 0)
        values[good] /= largest[good, None]
        values[good] /= np.linalg.norm(values[good], axis=1)[:, None]
    values[~good] = 0
    return values, good


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Leading principal directions of a bounded sample, chosen by a hash of the id."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_SAMPLE).select("embedding").toArrow()
    sample, good = unit_rows(rows.column(0).combine_chunks(), width)
    sample = sample[good]
    if not len(sample):
        return np.eye(width)[:, :AXES]
    _, axes = np.linalg.eigh(np.cov(sample.T).reshape(width, width))
    return axes[:, ::-1][:, :AXES]


def _boxes_meet(a: np.ndarray, b: np.ndarray, epsilon: float) -> bool:
    """Whether two sets of projected points can hold a pair within epsilon."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(gap @ gap) <= epsilon * epsilon


def join_intervals(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of rows of two intervals with a cosine of at least ``least``."""
    epsilon = np.sqrt(max(0.0, 2 - 2 * least)) + 1e-6
    flat_a, flat_b = a @ axes, b @ axes
    small_a, small_b = a.astype(np.float32), b.astype(np.float32)
    stack = [(0, len(a), 0, len(b))]
    while stack:
        i, j, k, l = stack.pop()
        if i == j or k == l or not _boxes_meet(flat_a[i:j], flat_b[k:l], epsilon):
            continue
        if j - i <= LEAF and l - k <= LEAF:
            cosine = small_a[i:j] @ small_b[k:l].T
            x, y = np.nonzero(cosine >= least - CLOSE)
            if len(x):
                sure = cosine[x, y] > least + CLOSE
                near = np.flatnonzero(~sure)
                sure[near] = np.einsum("ij,ij->i", a[i + x[near]], b[k + y[near]]) >= least
                yield i + x[sure], k + y[sure]
            continue
        m, n = (i + j) // 2 if j - i > LEAF else j, (k + l) // 2 if l - k > LEAF else l
        stack += [(i, m, k, n), (i, m, n, l), (m, j, k, n), (m, j, n, l)]


def _hang(x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node it is connected with by links x - y."""
    lowest = np.arange(size)
    while True:
        least = np.minimum(lowest[x], lowest[y])
        before = lowest.copy()
        np.minimum.at(lowest, x, least)
        np.minimum.at(lowest, y, least)
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def near_blocks(packed: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks, each with itself too, that lie within ``reach`` of each other on the first axis.

    Each task reads the stored blocks that it compares.  Shuffled by pair, every
    block would be written once for each block near it.
    """
    side = lambda name: packed.select(F.col("block").alias(name), F.col("low").alias(f"{name}_low"), F.col("high").alias(f"{name}_high"),
                                      F.struct("ids", "copies", "units").alias(f"{name}_data"))
    near = ((F.col("one") <= F.col("two")) & (F.col("one_low") <= F.col("two_high") + reach)
            & (F.col("two_low") <= F.col("one_high") + reach))
    return side("one").join(side("two").hint("shuffle_replicate_nl"), near).select("one", "one_data", "two", "two_data")


def link_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Links and group of every vector: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    Vectors link when their cosine, in double precision, is at least ``least``.
    Only vectors of the same length are compared.  Vectors that are null or zero
    or that hold null or non-finite components link with nothing.  Equal vectors
    are compared once and counted as often as they occur.  The group's id is
    its smallest vector id; that vector is kept.  Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding")
    size = F.coalesce(F.size("embedding"), F.lit(0))
    widths = [r["n"] for r in vectors.where(size > 0).groupBy(size.alias("n")).count().where("count > 1").collect()]
    linked = vectors.where(~size.isin(widths)).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    for width in sorted(widths):
        linked = linked.union(_link_width(vectors.where(size == width), width, least))
    return linked


def _link_width(vectors: DataFrame, width: int, least: float) -> DataFrame:
    """``link_vectors`` for vectors of one length."""
    axes = principal_axes(vectors, width)
    cell = np.sqrt(max(1e-12, 2 - 2 * least))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, good = unit_rows(batch.column("embedding"), width)
            cells = np.floor(rows @ axes / cell).astype(np.int32)
            cells = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * cells.shape[1], pa.int32()), pa.array(cells.ravel()))
            body = pa.array([r.tobytes() if g else None for r, g in zip(rows, good, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").cast(pa.int64()), cells, body], ["vec_id", "cells", "unit"])

    placed = settle(vectors.mapInArrow(place, "vec_id long, cells array<int>, unit binary"), "unit-vectors")
    kinds = settle(placed.where("unit is not null").groupBy("unit").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("cells").alias("cells")), "distinct-vectors")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        names = ["ids", "copies", "units", "low", "high"]

        def block(table: pa.Table) -> pa.RecordBatch:
            units = b"".join(table.column("unit").to_pylist())
            line = np.frombuffer(units).reshape(-1, width) @ axes[:, 0]
            pick = lambda name: table.column(name).to_numpy().astype(np.int64).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([pick("id")]), pa.array([pick("copies")]), pa.array([units]),
                                               pa.array([line.min()]), pa.array([line.max()])], names)

        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= BLOCK:
                table = pa.Table.from_batches(held)
                whole = table.num_rows // BLOCK * BLOCK
                for start in range(0, whole, BLOCK):
                    yield block(table.slice(start, BLOCK))
                held = table.slice(whole).to_batches()
        if sum(b.num_rows for b in held):
            yield block(pa.Table.from_batches(held))

    # A few blocks to a partition: a partition's last block is seldom full, and every block meets all others near it.
    runs = max(1, -(-kinds.count() // (4 * BLOCK)))
    ordered = (kinds.repartitionByRange(runs, "cells", "id").sortWithinPartitions("cells", "id")
               .select("id", "copies", "unit"))
    packed = settle(ordered.mapInArrow(pack, "ids binary, copies binary, units binary, low double, high double")
                    .withColumn("block", F.monotonically_increasing_id()), "vector-blocks")

    pairs = near_blocks(packed, cell)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                pair = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                same = pair["one"] == pair["two"]
                ids, copies, units = ([np.frombuffer(pair[f"{s}_data"][k], t) for s in ("one", "two")]
                                      for k, t in (("ids", np.int64), ("copies", np.int64), ("units", np.float64)))
                a, b = (u.reshape(-1, width) for u in units)
                base = 0 if same else len(a)
                every = ids[0] if same else np.concatenate(ids)
                found = list(join_intervals(a, b, axes, least))
                x, y = (np.concatenate([f[i] for f in found]) if found else np.zeros(0, int) for i in (0, 1))
                if same:
                    x, y = x[x != y], y[x != y]
                counts = np.bincount(x, copies[1][y], len(every))
                if not same:
                    counts += np.bincount(base + y, copies[0][x], len(every))
                counts = counts.astype(np.int64)
                hung = _hang(x, base + y, len(every))
                at = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(every[at]), pa.array(counts[at]), pa.array(every[hung[at]])],
                                                 ["id", "links", "near"])

    found = settle(pairs.mapInArrow(compare, "id long, links long, near long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("id != near").select("id", "near").distinct(), "id", "near")
    known = (kinds.select("unit", "id", "copies").join(links, "id", "left")
             .join(groups, "id", "left")
             .select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return (placed.select("vec_id", "unit").join(known, "unit", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of all embeddings with a cosine of at least 0.9."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
