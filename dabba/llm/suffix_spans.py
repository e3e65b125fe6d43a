"""Removal of long byte strings that occur more than once, by suffix arrays.

A string of ``least`` bytes can only repeat where the smallest hash among its
short grams repeats.  That gram is the string's key: neighbouring strings with
one key form a run, and equal strings always meet under the same key.  Runs that
equal another run repeat whole.  Runs that only share a key are compared in
shards of whole keys: a suffix array, built by induced sorting, puts equal
strings side by side, and the common prefix with the neighbour tells which
repeat.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dabba.llm.membership import attach
from dabba.llm.scratch import settle
from dabba.llm.words import blocks, code_sums, mix, prefix_sums, span_hashes, text_bytes

#: Bytes of a gram, and of the text that one suffix array covers.
GRAM, SHARD = 128, 4 << 20
#: Different runs under one key that a shard takes; beyond, strings meet by hash on Spark.
DENSE_KEY = 5_000


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    count = len(values) - width + 1
    padded = np.concatenate((values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64))).reshape(-1, width)
    before = np.minimum.accumulate(padded, 1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def find_runs(data: np.ndarray, least: int, gram: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one key in a text.

    Returns key, digest of the run's bytes, first string, number of strings,
    and whether a string might repeat inside the run.
    """
    empty = np.zeros(0, np.int64)
    if len(data) < least:
        return empty, empty, empty, empty, empty.astype(bool)
    sums = prefix_sums(data, exact=True)
    starts = np.arange(len(data) - gram + 1)
    grams, width = span_hashes(sums, starts, starts + gram), least - gram + 1
    keys = _smallest(grams, width)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    stop = np.append(first[1:], len(keys))
    digest = span_hashes(sums, first, stop + least - 1)
    inner = np.zeros(len(first), bool)
    for part in range(0, len(first), 4096):
        of = slice(part, part + 4096)
        reach = np.arange(width)
        left = (grams[first[of, None] + reach] == keys[first[of], None]).argmax(1) + first[of]
        right = stop[of] - 1 + width - 1 - (grams[stop[of, None] - 1 + reach[::-1]] == keys[first[of], None]).argmax(1)
        inner[of] = left != right
    return keys[first].view(np.int64), digest.view(np.int64), first, stop - first, inner


def induce(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes induced from the order of the leftmost-smaller ones.

    ``small`` tells suffixes smaller than their right neighbour.  The suffixes
    of one first letter are placed together, letter by letter.
    """
    letters = int(text.max()) + 1
    counts = np.bincount(text, minlength=letters)
    ends = np.cumsum(counts)
    starts = ends - counts
    large = np.bincount(text[~small], minlength=letters)
    order = np.full(len(text), -1, np.int64)
    begin = text[seeds]
    by_letter = seeds[np.argsort(begin, kind="stable")]
    edges = np.concatenate(([0], np.cumsum(np.bincount(begin, minlength=letters))))

    def place(suffixes: np.ndarray, kind: bool, front: np.ndarray, step: int) -> None:
        before = suffixes - 1
        before = before[before >= 0]
        before = before[small[before] == kind]
        if not len(before):
            return
        head = text[before]
        group = np.argsort(head, kind="stable")
        head, before = head[group], before[group]
        number = np.bincount(head, minlength=letters)
        rank = np.arange(len(head)) - (np.cumsum(number) - number)[head]
        order[front[head] + step * rank] = before
        front += step * number

    front = starts.copy()
    for letter in np.flatnonzero(counts):
        done = starts[letter]
        while done < front[letter]:
            done, batch = front[letter], order[done:front[letter]]
            place(batch, False, front, 1)
        place(by_letter[edges[letter]:edges[letter + 1]], False, front, 1)
    front = ends - 1
    for letter in np.flatnonzero(counts)[::-1]:
        done = ends[letter] - 1
        while done > front[letter]:
            done, batch = front[letter], order[front[letter] + 1:done + 1][::-1]
            place(batch, True, front, -1)
        place(order[starts[letter]:starts[letter] + large[letter]][::-1], True, front, -1)
    order[0] = len(text) - 1
    return order


def _rank_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a string with a large alphabet, by doubling sorted lengths."""
    rank, step = names.astype(np.int64), 1
    while True:
        ahead = np.concatenate((rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)))
        both = rank * (len(rank) + 2) + ahead
        order = np.argsort(both, kind="stable")
        fresh = np.concatenate(([0], np.cumsum(both[order][1:] != both[order][:-1])))
        rank = np.empty_like(rank)
        rank[order] = fresh
        step *= 2
        if fresh[-1] == len(rank) - 1 or step >= len(rank):
            return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order; the last letter must be the only 0.

    Leftmost-smaller substrings are sorted by induction and named; their order
    as suffixes then induces that of all others.
    """
    text = text.astype(np.uint16)
    if len(text) == 1:
        return np.zeros(1, np.int64)
    differs = np.flatnonzero(text[1:] != text[:-1])
    following = differs[np.searchsorted(differs, np.arange(len(text) - 1))]
    small = np.append(text[following] < text[following + 1], True)
    seeds = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    order = induce(text, small, seeds)
    chosen = np.zeros(len(text), bool)
    chosen[seeds] = True
    ranked = order[chosen[order]]
    number = np.empty(len(text), np.int64)
    number[seeds] = np.arange(len(seeds))
    stops = np.append(seeds[1:], len(text) - 1) + 1
    sums = code_sums(mix(text.astype(np.uint64) + np.uint64(7)))
    marks = np.stack([span_hashes(sums, seeds, stops), (stops - seeds).astype(np.uint64)])[:, number[ranked]]
    names = np.empty(len(seeds), np.int64)
    names[number[ranked]] = np.concatenate(([0], np.cumsum((marks[:, 1:] != marks[:, :-1]).any(0))))
    if names.max(initial=0) < len(seeds) - 1:
        ranked = seeds[_rank_names(names)]
    return induce(text, small, ranked)


def repeated_starts(texts: list[bytes], least: int) -> np.ndarray:
    """Where in the texts, joined with one separator each, a string starts that starts elsewhere too."""
    body = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16) + 2
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    body[ends] = 1
    text = np.append(body, 0)
    order = suffix_array(text)
    room = np.repeat(ends, np.diff(np.concatenate(([-1], ends)))) - np.arange(len(body)) >= least
    fits = order[np.append(room, False)[order]]
    sums = code_sums(mix(text.astype(np.uint64) + np.uint64(7)))
    prefix = span_hashes(sums, fits, fits + least)
    common = prefix[1:] == prefix[:-1]
    repeated = np.zeros(len(body), bool)
    repeated[fits[1:][common]] = True
    repeated[fits[:-1][common]] = True
    return repeated


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of true flags."""
    edge = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
    return edge[::2], edge[1::2]


def _compare_runs(runs: DataFrame, least: int) -> DataFrame:
    """Ranges of repeated strings inside runs (``key``, ``digest``, ``body``), a key's runs in one shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []

        def flush() -> pa.RecordBatch:
            flags, rows, at = repeated_starts([h[2] for h in held], least), [], 0
            for key, digest, body in held:
                rows += [(key, digest, int(a), int(b)) for a, b in zip(*_ranges(flags[at:at + len(body)]), strict=True)]
                at += len(body) + 1
            columns = zip(*rows, strict=True) if rows else ([],) * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "digest", "low", "high"])

        size = 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "digest", "body")), strict=True):
                if size > SHARD and held[-1][0] != row[0]:
                    yield flush()
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield flush()

    return (runs.repartition("key").sortWithinPartitions("key")
            .mapInArrow(run, "key long, digest long, low long, high long"))


def _compare_dense(runs: DataFrame, least: int) -> DataFrame:
    """The same for keys with very many runs: every string's hash is counted on Spark."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, digest, body in zip(*(batch.column(c).to_pylist() for c in ("key", "digest", "body")), strict=True):
                at = np.arange(len(body) - least + 1)
                hashes = span_hashes(prefix_sums(np.frombuffer(body, np.uint8), exact=True), at, at + least)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), key)), pa.array(np.full(len(at), digest)),
                                                  pa.array(at), pa.array(hashes.view(np.int64))], ["key", "digest", "low", "hash"])

    rows = runs.mapInArrow(strings, "key long, digest long, low long, hash long")
    again = rows.groupBy("hash").count().where("count > 1").select("hash")
    return rows.join(again, "hash").select("key", "digest", "low", (F.col("low") + 1).alias("high"))


def drop_repeated_strings(documents: DataFrame, least: int = 400, gram: int = GRAM, dense: int = DENSE_KEY) -> DataFrame:
    """Documents without the bytes that a repeated string of ``least`` bytes covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the
    remaining UTF-8 bytes, which may end inside a character).  All occurrences
    go, the first too.  Strings never cross documents; a null text is empty;
    repeated rows are documents of their own if their ids differ, and other
    columns are ignored.
    """
    documents = documents.select("doc_id", "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids = batch.column("doc_id").to_pylist()
            for first, last in blocks(offsets):
                found = [find_runs(data[offsets[i]:offsets[i + 1]], least, gram) for i in range(first, last)]
                doc = [i for i, f in zip(ids[first:last], found, strict=True) for _ in range(len(f[0]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), *(pa.array(np.concatenate([f[n] for f in found])) for n in range(5))],
                    ["doc_id", "key", "digest", "start", "strings", "inner"])

    runs = settle(documents.mapInArrow(
        scan, "doc_id long, key long, digest long, start long, strings long, inner boolean"), "string-runs")
    suspects = runs.groupBy("key").agg(F.count("*").alias("n"), F.max("inner").alias("any")).where("n > 1 or any").select("key")
    runs = settle(runs.join(suspects, "key"), "shared-runs")
    kinds = settle(runs.groupBy("key", "digest").agg(
        F.count("*").alias("copies"), F.max("inner").alias("inner"),
        F.min(F.struct("doc_id", "start", "strings")).alias("at")), "run-kinds")
    mixed = kinds.groupBy("key").agg(F.count("*").alias("kinds"), F.max("inner").alias("any")).where("kinds > 1 or any")
    wanted = (kinds.join(mixed.select("key", "kinds"), "key").groupBy("at.doc_id")
              .agg(F.collect_list(F.struct("key", "digest", "at.start", "at.strings", "kinds")).alias("wanted")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, parts in zip(batch.column("text"), batch.column("wanted"), strict=True):
                body = (text.as_py() or "").encode()
                rows = [(p["key"], p["digest"], body[p["start"]:p["start"] + p["strings"] + least - 1], p["kinds"])
                        for p in parts.as_py()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary(), pa.int64()), strict=True)],
                    ["key", "digest", "body", "kinds"])

    bodies = settle(attach(documents, "doc_id", settle(wanted, "wanted-runs")).where("wanted is not null")
                    .mapInArrow(cut, "key long, digest long, body binary, kinds long"), "run-bodies")
    parts = settle(_compare_runs(bodies.where(F.col("kinds") <= dense), least)
                   .union(_compare_dense(bodies.where(F.col("kinds") > dense), least)), "repeated-parts")
    whole = kinds.where("copies > 1").select("key", "digest", F.lit(0).cast("long").alias("low"), F.col("at.strings").alias("high"))
    ranges = (runs.select("key", "digest", "doc_id", "start").join(parts.union(whole), ["key", "digest"])
              .groupBy("doc_id").agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"),
                                                            (F.col("start") + F.col("high") + least - 1).alias("high"))).alias("ranges")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
                body = np.frombuffer((text.as_py() or "").encode(), np.uint8)
                change = np.zeros(len(body) + 1, np.int64)
                for part in ranges.as_py() or ():
                    change[part["low"]] += 1
                    change[part["high"]] -= 1
                gone = np.cumsum(change[:-1]) > 0
                rows.append((len(body), int(gone.sum()), len(_ranges(gone)[0]), body[~gone].tobytes()))
            columns = zip(*rows, strict=True) if rows else ([],) * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()),
                                              *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return attach(documents, "doc_id", settle(ranges, "repeated-ranges")).mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without strings of 400 bytes that occur elsewhere, as digests."""
    kept = drop_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
