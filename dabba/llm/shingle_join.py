"""Near-duplicate documents by an exact set-similarity join on word shingles.

A document is the set of its distinct runs of words (shingles).  Two documents
are linked when their sets' Jaccard similarity reaches a threshold.  Shingles
are put in one global order, rare ones first; two similar sets must then share
a shingle in their short leading parts (prefixes).  Only documents that share
a prefix shingle are compared, after filters on set sizes, on the position of
the first shared shingle and on the sets' spread over the shingle space.

Equal sets are joined once, through a representative.  Inside a large group
of similar documents all pairs would be too many, so every document is first
compared with the most typical one that shares its prefix shingle.  Documents
still apart from a shingle's main group are compared with one member of that
group, drawn anew for each of their shingles.  Pairs left between groups are
then compared in full, so no link between two groups is lost.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.components import connected_components
from dabba.llm.membership import maybe_in
from dabba.llm.scratch import settle
from dabba.llm.words import blocks, shingle_hashes, text_bytes

#: Bits of a shingle's hash that name its load counter, and counters in a slice.
LOAD_BITS, SLICE = 22, 1 << 14
_HASH_MASK = np.uint64((1 << 56) - 1)


def _load_levels(documents: DataFrame, length: int) -> np.ndarray:
    """How often shingles occur in the corpus, as a level from 0 to 255 for each of 2**22 counters.

    Tasks count all shingles of all documents; sums per slice of counters meet
    on Spark.  Only the levels, one byte a counter, reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << LOAD_BITS, np.int32)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in blocks(offsets):
                hashes, _ = shingle_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
                np.add.at(total, (hashes >> np.uint64(64 - LOAD_BITS)).astype(np.int64), 1)
        if total.any():
            rows = total.reshape(-1, SLICE)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()),
                                              pa.array([zlib.compress(r, 1) for r in rows], pa.binary())], ["slice", "loads"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, loads in zip(batch.column("slice").to_pylist(), batch.column("loads").to_pylist(), strict=True):
                loads = np.frombuffer(zlib.decompress(loads), np.int32).astype(np.int64)
                sums[key] = sums[key] + loads if key in sums else loads
        levels = [np.minimum(np.log2(v + 1) * 6, 255).astype(np.uint8).tobytes() for v in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())],
                                         ["slice", "levels"])

    found = (documents.select("text").mapInArrow(count, "slice int, loads binary").repartition("slice")
             .mapInArrow(add, "slice int, levels binary").collect())
    levels = np.zeros(((1 << LOAD_BITS) // SLICE, SLICE), np.uint8)
    for row in found:
        levels[row["slice"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def prefix_size(size: int, percent: int) -> int:
    """Leading shingles that must meet those of any similar set."""
    return size - -(-percent * size // 100) + 1


def _shingle_sets(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """Size, digest, spread and ordered prefix of every document's shingle set."""
    levels = documents.sparkSession.sparkContext.broadcast(_load_levels(documents, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = levels.value.astype(np.uint64) << np.uint64(56)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in blocks(offsets):
                hashes, bounds = shingle_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], length)
                keys = rank[(hashes >> np.uint64(64 - LOAD_BITS)).astype(np.int64)] | (hashes & _HASH_MASK)
                sizes, digests, spreads, prefixes = [], [], [], []
                for i in range(b - a):
                    own = np.unique(keys[bounds[i]:bounds[i + 1]])
                    sizes.append(len(own))
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    parts = np.bincount((own & np.uint64(7)).astype(np.int64), minlength=8)
                    spreads.append(np.minimum(parts, 255).astype(np.uint8).view(np.int64)[0])
                    prefixes.append(own[:prefix_size(len(own), percent)].view(np.int64) if len(own) else own.view(np.int64))
                edges = np.concatenate(([0], np.cumsum([len(p) for p in prefixes])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a).cast(pa.int64()), pa.array(sizes, pa.int32()),
                     pa.array(digests, pa.binary()), pa.array(spreads, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(prefixes)))],
                    ["doc_id", "size", "digest", "spread", "prefix"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, size int, digest binary, spread long, prefix array<long>")


def _may_link(percent: int, a: str, b: str) -> Column:
    """Length, position and spread filters on two members ``a`` and ``b`` of one shingle.

    The position filter takes the shingle for the first that the sets share, so
    that only what follows it can be common.  A pair that fails at a later
    common shingle still passes at its first one if it can be similar at all.
    ``spread`` counts the set's shingles in eight parts of the shingle space; the
    counts' differences cannot exceed the shingles that only one set has.
    """
    part = lambda side, i: F.shiftright(F.col(f"{side}.spread"), 8 * i).bitwiseAND(255)
    apart = sum((F.abs(part(a, i) - part(b, i)) for i in range(1, 8)), F.abs(part(a, 0) - part(b, 0)))
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    need = F.ceil((size_a + size_b) * percent / (100 + percent) - 1e-9)
    return ((F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent)
            & (F.least(size_a - F.col(f"{a}.pos"), size_b - F.col(f"{b}.pos")) >= need)
            & (apart <= size_a + size_b - 2 * need))


def _pairs(left: DataFrame, right: DataFrame, percent: int, extra: Column) -> DataFrame:
    """Distinct candidate pairs of members with a common prefix shingle."""
    return (left.alias("l").join(right.alias("r"), F.col("l.key") == F.col("r.key"))
            .where((F.col("l.doc_id") != F.col("r.doc_id")) & extra & _may_link(percent, "l", "r"))
            .select(F.least("l.doc_id", "r.doc_id").alias("a"), F.greatest("l.doc_id", "r.doc_id").alias("b")).distinct())


def verify_pairs(pairs: DataFrame, documents: DataFrame, length: int, percent: int) -> DataFrame:
    """Pairs whose shingle sets, built from the whole texts, are similar enough."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = settle(documents.select("doc_id", "text").where(maybe_in("doc_id", ids))
                   .join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    rows = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            left, right = (text_bytes(batch.column(c)) for c in ("text_a", "text_b"))
            for i in range(batch.num_rows):
                one, two = (np.unique(shingle_hashes(d[o[i]:o[i + 1]], o[i:i + 2] - o[i], length)[0])
                            for d, o in (left, right))
                shared = len(np.intersect1d(one, two, assume_unique=True))
                keep.append(100 * shared >= percent * (len(one) + len(two) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicate_groups(documents: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Every document's shingle count and group: ``doc_id``, ``n_shingles``, ``component_id``.

    ``length`` is the number of words in a shingle and ``percent`` the least
    Jaccard similarity of linked documents.  A document with fewer words has
    one shingle of them all; one without words, or with a null text, has none
    and is alone in its group.  The group's id is its smallest document id.
    Repeated rows each get their row; other columns are ignored.
    """
    sets = settle(_shingle_sets(documents, length, percent), "shingle-sets")
    same = settle(sets.where("size > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id")), "equal-sets")
    first_sets = sets.where("size > 0").join(same.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    prefixes = first_sets.select("doc_id", F.posexplode("prefix").alias("pos", "key"))
    shared = prefixes.groupBy("key").count().where("count > 1").select("key")
    members = settle(prefixes.join(shared, "key"), "shared-prefixes")
    typical = (members.groupBy("doc_id").count().join(sets.select("doc_id", "size", "spread").dropDuplicates(["doc_id"]), "doc_id")
               .select("doc_id", "size", "spread", (F.col("count") / F.col("size")).alias("typical")))
    members = settle(members.join(typical, "doc_id"), "members")
    hubs = (members.groupBy("key").agg(F.max(F.struct("typical", -F.col("doc_id"), "doc_id", "size", "spread", "pos")).alias("hub"))
            .select("key", "hub.*"))
    compared, links = [], []

    def compare(pairs: DataFrame, name: str) -> None:
        """Verify pairs that were not compared before."""
        for known in compared:
            pairs = pairs.join(known, ["a", "b"], "left_anti")
        compared.append(settle(pairs, f"{name}-pairs"))
        links.append(settle(verify_pairs(compared[-1], documents, length, percent), f"{name}-links"))

    def apart_members(name: str) -> DataFrame:
        """Members of shingles that still meet in different groups, with their group and the shingle's ``main`` one."""
        groups = connected_components(reduce(DataFrame.union, links)).withColumnRenamed("id", "doc_id")
        labelled = members.join(groups, "doc_id", "left").select(members["*"], F.coalesce("component", "doc_id").alias("label"))
        main = labelled.groupBy("key").agg(F.max(F.struct("typical", -F.col("doc_id"), "label")).getField("label").alias("main"),
                                           F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        return settle(labelled.join(main.select("key", "main"), "key"), name)

    compare(_pairs(members, hubs, percent, F.lit(True)), "typical")
    mixed = apart_members("apart-once")
    drawn = (mixed.where("label = main").groupBy("key")
             .agg(F.max(F.struct(F.xxhash64("key", "doc_id"), "doc_id", "size", "spread", "pos")).alias("hub")).select("key", "hub.*"))
    compare(_pairs(mixed.where("label != main"), drawn, percent, F.lit(True)), "drawn")
    mixed = apart_members("apart-twice")
    apart = ((F.col("l.label") != F.col("r.label"))
             & ((F.col("r.label") == F.col("r.main")) | (F.col("l.doc_id") < F.col("r.doc_id"))))
    compare(_pairs(mixed.where("label != main"), mixed, percent, apart), "rest")

    groups = connected_components(reduce(DataFrame.union, links))
    classes = same.join(groups, same["first_id"] == groups["id"], "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id"))
    return (sets.join(classes, "digest", "left")
            .select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 85 percent."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), length=4, percent=85)
