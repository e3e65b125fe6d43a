"""Document quality learned from preference pairs (Bradley-Terry model).

A preference pair holds a document labelled good and one labelled bad.  The
model gives every document a strength, linear in features of its whole text,
and is fitted by logistic loss on the difference of a pair's features.  A
quantile of the labelled strengths is the threshold between good and bad.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.words import blocks, find_words, prefix_sums, span_hashes, text_bytes

#: Labelled documents and preference pairs the model is fitted on, at most.
SAMPLE_DOCUMENTS, SAMPLE_PAIRS = 20_000, 60_000

#: Byte classes whose shares are features, in this order; all other bytes are the last class.
CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:'\"-()",
           "!?", "|", "#$%&*@^~_=+<>/\\[]{}`")
_CLASS = np.full(256, len(CLASSES) + 1, np.int64)
_CLASS[128:] = len(CLASSES)
for _number, _letters in enumerate(CLASSES):
    _CLASS[list(_letters.encode())] = _number
N_FEATURES = len(CLASSES) + 2 + 8


def _distinct(hashes: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """Distinct hashes of each text."""
    keys = np.sort((text.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    first = np.ones(len(keys), bool)
    first[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[first] >> np.uint64(40)).astype(np.int64), minlength=count)


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Features of consecutive texts: byte shares, word shape and repetition."""
    count = len(offsets) - 1
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(count), sizes)
    kinds = len(CLASSES) + 2
    shares = np.bincount(text * kinds + _CLASS[data], minlength=count * kinds).reshape(count, kinds)
    starts, ends, first = find_words(data, offsets)
    hashes = span_hashes(prefix_sums(data), starts, ends)
    words = np.diff(first)
    of = np.repeat(np.arange(count), words)
    some = np.maximum(words, 1)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    pairs = hashes.copy()
    pairs[1:] += hashes[:-1] * np.uint64(31)
    lengths = ends - starts
    per = lambda values: np.bincount(of, values, minlength=count) / some
    last = _CLASS[data[ends - 1]] if len(ends) else np.zeros(0, np.int64)
    more = np.stack([np.log1p(sizes), np.log1p(words), per(lengths), per(lengths > 12), per(same),
                     _distinct(hashes, of, count) / some, _distinct(pairs, of, count) / some,
                     per((last == 6) | (last == 8))], axis=1)
    return np.hstack([np.sqrt(shares / np.maximum(sizes, 1)[:, None]), more])


def featurize(documents: DataFrame, *keep: str) -> DataFrame:
    """``features`` of every document's whole text beside the columns to keep."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in blocks(offsets):
                values = text_features(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                rows = pa.ListArray.from_arrays(pa.array(np.arange(last - first + 1) * N_FEATURES, pa.int32()),
                                                pa.array(values.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(k).slice(first, last - first) for k in keep), rows], [*keep, "features"])

    chosen = documents.select(*keep, "text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema if f.name != "text")
    return chosen.mapInArrow(run, f"{schema}, features array<double>")


@dataclass(frozen=True)
class PairModel:
    """Strength of a document: weighted, scaled features minus the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; 0.5 lies at the threshold."""
        strength = np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights
        return 1 / (1 + np.exp(np.clip(self.threshold - strength, -500, 500)))


def fit_pairs(features: np.ndarray, good: np.ndarray, pairs: int = SAMPLE_PAIRS, penalty: float = 1.0) -> PairModel:
    """Fit strengths on pairs of a good and a bad document drawn from a sample.

    The threshold is the quantile of the sample's strengths that parts good
    from bad with the best mean of both classes' hit rates.  Without both
    classes there is nothing to compare: every score is 0.5.
    """
    width = features.shape[1] if features.ndim == 2 else N_FEATURES
    if good.all() or not good.any():
        return PairModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    mean, scale = features.mean(0), features.std(0) + 1e-3
    scaled = np.clip((features - mean) / scale, -8, 8)
    draw = np.random.default_rng(0)
    gap = (scaled[draw.choice(np.flatnonzero(good), pairs)] - scaled[draw.choice(np.flatnonzero(~good), pairs)])
    weights = np.zeros(width)
    for _ in range(25):
        chance = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
        slope = gap.T @ chance - penalty * weights
        curve = (gap * (chance * (1 - chance))[:, None]).T @ gap + penalty * np.eye(width)
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    strength = scaled @ weights
    quantiles = np.unique(np.quantile(strength, np.linspace(0, 1, 401)))
    hits = [(strength[good] >= q).mean() + (strength[~good] < q).mean() for q in quantiles]
    best = int(np.argmax(hits))
    threshold = (quantiles[best] + quantiles[max(best - 1, 0)]) / 2
    return PairModel(mean, scale, weights, float(threshold))


def learn_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> PairModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    Rows of ``labels`` without an id or a quality of 0 or 1 are ignored, and
    so are labels whose document is missing.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (featurize(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "doc_id", "quality")
            .toPandas().sort_values("doc_id"))
    features = np.array(rows["features"].tolist(), float).reshape(len(rows), N_FEATURES)
    return fit_pairs(features, rows["quality"].to_numpy(int) == 1)


def _scores(batch: pa.RecordBatch, model: PairModel) -> np.ndarray:
    data, offsets = text_bytes(batch.column("text"))
    scores = [model.score(text_features(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]))
              for a, b in blocks(offsets)]
    return np.concatenate(scores) if scores else np.zeros(0)


def score_quality(documents: DataFrame, model: PairModel) -> DataFrame:
    """``doc_id`` and ``score`` of every document; a null text scores like an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(_scores(batch, model))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def keep_good(documents: DataFrame, model: PairModel, least: float = 0.5) -> DataFrame:
    """Documents, with all their columns, whose score is at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch, model) >= least))

    return documents.mapInArrow(run, documents.schema)


def is_held_out() -> Column:
    """Whether a document is kept from fitting: a third of all ids by their checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the held-out third of the labels."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_quality(documents, labels.where(~is_held_out()))
    return score_quality(documents, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
