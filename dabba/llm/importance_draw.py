"""Draws documents that resemble a target text collection, by importance resampling.

Texts become bags of hashed word runs.  A 256-byte table lower-cases A-Z and
blanks every ASCII character that is neither a letter nor a digit, so
``bytes.split`` yields the words.  ``crc32`` goes on from an earlier sum: the sum
of a run extended by one word starts from the sum of the run.  Comparing how
often the corpus and the target fill each hash bucket gives the bucket's gain, a
document's weight is the sum of its gains, and Gumbel noise on the weights makes
"the highest scores" a random draw in proportion to them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.llm.scratch import settle

#: Hash buckets, and the most words in a run.
BUCKETS, RUN = 10_000, 3
#: Bytes of one text turned into words at once.
PIECE = 1 << 20

_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists that each come from about ``PIECE`` bytes."""
    plain, start = text.translate(_TABLE), 0
    while start < len(plain):
        stop = plain.find(b" ", start + PIECE)
        stop = len(plain) if stop < 0 else stop
        yield plain[start:stop].split()
        start = stop


def run_buckets(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text: its number of words, and the buckets of all runs that end in it."""
    before: list[bytes] = []
    for piece in word_pieces(text):
        words = before + piece
        tails = [b" " + word for word in words]
        sums = list(map(crc32, words))
        found = sums[len(before):]
        for size in range(1, RUN):
            sums = list(map(crc32, tails[size:], sums))
            found += sums[max(0, len(before) - size):]
        yield len(piece), np.array(found, np.int64) % BUCKETS
        before = words[-(RUN - 1):]


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.large_binary()).to_pylist()]


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all ``text`` values fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[int] = Counter()
        for batch in batches:
            for text in _texts(batch):
                for _, buckets in run_buckets(text):
                    seen.update(buckets.tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], ["bucket", "n"])

    totals = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in totals.collect():  # one row a bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between target and corpus, one more run in each bucket, rounded down."""
    corpus_all, target_all = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * corpus_all / ((s + 1.0) * target_all)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Every document with its weight, and its rank if it is drawn.

    ``docs`` holds ``doc_id`` and ``text``, ``target`` holds ``text``; other columns
    are ignored.  Of the documents with at least ``least_words`` words, ``percent``
    per cent (rounded down) with the highest scores are drawn; equal scores go to the
    smaller ``doc_id``.  Returns ``doc_id, n_features, weight, score, rank``.

    A null or empty text has no runs and weight 0 and is never drawn.  A null id
    takes part like an empty one.  Repeated rows are drawn each for itself.  Long
    texts are read in pieces.  Without documents the result is empty; with an empty
    target the weights favour runs that are rare in the corpus.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in _texts(batch):
                words = runs = weight = 0
                for size, buckets in run_buckets(text):
                    words, runs, weight = words + size, runs + len(buckets), weight + int(gains.value[buckets].sum())
                rows.append((words, runs, weight))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else ((), (), ()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), *columns],
                                             ["doc_id", "words", "n_features", "weight"])

    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_by.cast("double") + 0.5) / 4294967296)))
    scored = (docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + noise)
              .withColumn("short", F.col("words") < least_words))
    # Ranks need no single ordered partition: rows are stored in ranges, and each range is numbered from its offset.
    order = [F.col("short"), F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    ranges = settle(scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "scored-ranges")
    sizes = ranges.groupBy("part").agg(F.count("*").alias("rows"), F.count_if(~F.col("short")).alias("long")).orderBy("part").collect()
    draws = percent * sum(r["long"] for r in sizes) // 100
    before = dict(zip((r["part"] for r in sizes), np.cumsum([0, *(r["rows"] for r in sizes)]).tolist(), strict=False))
    drawing = [part for part, first in before.items() if first < draws]
    offset = F.coalesce(*(F.when(F.col("part") == part, F.lit(before[part])) for part in drawing), F.lit(0)).cast("long")
    place = (offset + F.row_number().over(Window.partitionBy("part").orderBy(*order))).cast("long")
    names = ["doc_id", "n_features", "weight", "score"]
    ranked = ranges.where(F.col("part").isin(drawing)).select(*names, F.when(place <= draws, place).alias("rank"))
    return ranked.union(ranges.where(~F.col("part").isin(drawing)).select(*names, F.lit(None).cast("long")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Every document weighed against the benchmark texts, and the drawn twentieth ranked."""
    return draw_like(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
