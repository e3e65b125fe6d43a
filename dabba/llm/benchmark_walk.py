"""Benchmark passages inside documents, found by a complete search for edited copies.

An item with at most k edits is cut into parts so that one of them has at most
seven.  Halving such a part again and again leaves a half with at most three
edits, a quarter with at most one and an eighth with none.  So every edited copy
holds an eighth unchanged.  The search walks over all text, looks up the eighths
at every byte and checks the quarter, the half and the part around each hit.
Each check only drops what cannot belong to a passage within the k edits; what
is left is measured exactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dabba.llm.words import blocks, text_bytes

#: Benchmark items searched for in one pass over the documents.
ITEMS_PER_PASS = 5_000
#: Bytes of a part at most (the bits of a machine word), and of a seed that are looked up.
PART, SEED = 64, 6
#: Bits of a seed's slot in the index, and bytes of text looked up at once.
SLOT_BITS, STRETCH = 18, 1 << 15
#: Zero bytes around the texts of a block, more than a check reads beyond a seed.
MARGIN = 4 * PART


def passage_distance(item: bytes, text: bytes) -> int:
    """Least edit distance between an item and any passage of a text, bit-parallel."""
    if item in text:
        return 0
    masks: dict[int, int] = defaultdict(int)
    for place, letter in enumerate(item):
        masks[letter] |= 1 << place
    every, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = every, 0, len(item)
    best = score
    for letter in text:
        match = masks.get(letter, 0)
        level = (((match & up) + up) ^ up) | match
        rise, fall = down | (every & ~(level | up)), up & level
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall, match = (rise << 1) & every, (fall << 1) & every, match | down
        up, down = fall | (every & ~(match | rise)), rise & match
    return best


def plain(text: str | bytes | None) -> bytes:
    """A text's bytes with A-Z as a-z and one space between words."""
    return b" ".join((text.encode() if isinstance(text, str) else text or b"").lower().split())


def _slots(keys: np.ndarray) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class ItemIndex:
    """Benchmark items by the pieces of which an edited copy must hold one unchanged."""

    def __init__(self, items: list[tuple[int, str]], percent: int) -> None:
        self.ids = [i for i, _ in items]
        self.texts = [plain(text) for _, text in items]
        self.edits = [(100 - percent) * len(t) // 100 for t in self.texts]
        parts, seeds = [], defaultdict(list)
        for item, (text, edits) in enumerate(zip(self.texts, self.edits, strict=True)):
            count = max(edits // 8 + 1, -(-len(text) // PART))
            most = edits // count
            pieces = 1 << most.bit_length()
            for part in range(count):
                first, last = len(text) * part // count, len(text) * (part + 1) // count
                cuts = [first + (last - first) * i // pieces for i in range(pieces + 1)]
                for i in range(pieces):
                    a, b = cuts[i:i + 2]
                    near = far = -1
                    c, d = cuts[i ^ 1:(i ^ 1) + 2] if pieces > 1 else (0, 0)
                    if d - c >= 4:
                        near, far = (text[c:c + 2], text[c + 2:c + 4]) if c > a else (text[d - 2:d], text[d - 4:d - 2])
                        near, far = int.from_bytes(near, "little"), int.from_bytes(far, "little")
                    low, high = (cuts[i & 4], cuts[(i & 4) + 4]) if pieces == 8 else (first, last)
                    size = min(b - a, SEED)
                    seeds[size].append((int.from_bytes(text[a:a + size], "little"), item, a, len(parts), near, far,
                                        b if c > a else a - 2, 1 if c > a else -1,
                                        low, high - low, most // 2 if pieces == 8 else most, first, last - first, most))
                parts.append(text[first:last])
        self.masks = np.zeros((len(parts), 256), np.uint64)
        for part, text in enumerate(parts):
            for place, letter in enumerate(text):
                self.masks[part, letter] |= np.uint64(1 << place)
        self.seeds = {}
        for size, rows in sorted(seeds.items()):
            slots = _slots(np.array([r[0] for r in rows], np.uint64))
            order = np.argsort(slots, kind="stable")
            counts = np.bincount(slots, minlength=1 << SLOT_BITS)
            self.seeds[size] = counts, np.cumsum(counts) - counts, np.array([r[1:] for r in rows], np.int64)[order].T.copy()

    def _close(self, text: np.ndarray, at: np.ndarray, part: np.ndarray, skip: np.ndarray, size: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Whether a piece of a part, ``skip`` bytes into it, lies within ``most`` edits near each place of the text."""
        masks, one = self.masks.ravel(), np.uint64(1)
        base, skip, top = part * 256, skip.astype(np.uint64), (size - 1).astype(np.uint64)
        up, down = np.full(len(at), ~np.uint64(0)), np.zeros(len(at), np.uint64)
        score, at = size.copy(), at - most
        best = score.copy()
        for step in range(int((size + 2 * most).max(initial=0))):
            match = masks[base + text[at + step]] >> skip
            level = (((match & up) + up) ^ up) | match
            rise, fall = down | ~(level | up), up & level
            score += ((rise >> top) & one).view(np.int64) - ((fall >> top) & one).view(np.int64)
            np.minimum(best, score, out=best)
            rise, fall, match = rise << one, fall << one, match | down
            up, down = fall | ~(match | rise), rise & match
        return best <= most

    def hits(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items and the places of the text near which a copy of them may start."""
        pairs = text[:-1].astype(np.int64) | text[1:].astype(np.int64) << 8
        for start in range(MARGIN, len(text) - MARGIN, STRETCH):
            stop, keys, width = min(start + STRETCH, len(text) - MARGIN), np.uint64(0), 0
            for size, (counts, firsts, seeds) in self.seeds.items():
                for width in range(width, size):
                    keys = keys | text[start + width:stop + width].astype(np.uint64) << np.uint64(8 * width)
                width = size
                slots = _slots(keys)
                found = np.flatnonzero(counts[slots])
                slots = slots[found]
                many = counts[slots]
                seed = np.repeat(firsts[slots] - np.cumsum(many) + many, many) + np.arange(many.sum())
                at = np.repeat(found + start, many)
                near, far = seeds[3][seed], seeds[4][seed]
                edge, way = at + (seeds[5] - seeds[1])[seed], 2 * seeds[6][seed]
                beyond = edge + way
                keep = np.flatnonzero((near < 0) | (pairs[edge] == near) | (pairs[beyond] == far)
                                      | (pairs[beyond - 1] == far) | (pairs[beyond + 1] == far))
                at, seed = at[keep], seed[keep]
                for level in (7, 10):
                    item, place, part, low, length, most, first = (seeds[i][seed] for i in (0, 1, 2, level, level + 1, level + 2, 10))
                    keep = np.flatnonzero(self._close(text, at - place + low, part, low - first, length, most))
                    at, seed = at[keep], seed[keep]
                yield seeds[0][seed], at - seeds[1][seed], at

    def passages(self, texts: list[bytes]) -> dict[tuple[int, int], int]:
        """Least distance of every text and item within the item's edits."""
        margin = bytes(MARGIN)
        text = np.frombuffer(margin + b"\0".join(texts) + margin, np.uint8)
        starts = np.cumsum([MARGIN, *(len(t) + 1 for t in texts)])
        spans = set()
        for items, begins, places in self.hits(text):
            owners = np.searchsorted(starts, places, side="right") - 1
            spans.update(zip(owners.tolist(), items.tolist(), (begins - starts[owners]).tolist(), strict=True))
        best: dict[tuple[int, int], int] = {}

        def measure(owner: int, item: int, low: int, high: int) -> None:
            text, wanted = texts[owner], self.texts[item]
            passage = text[max(0, low):high]
            if self.edits[item] < 2:
                # Short items are bound to whole words: the blanks around them count as letters.
                wanted = b" " + wanted + b" "
                passage = (text[low - 1:low] if low > 0 else b" ") + passage + (text[high:high + 1] or b" ")
            distance = passage_distance(wanted, passage)
            if distance <= min(self.edits[item], best.get((owner, item), distance)):
                best[owner, item] = distance

        last = None
        for owner, item, begin in sorted(spans):
            low, high = begin - self.edits[item], begin + len(self.texts[item]) + self.edits[item]
            if last and last[:2] == (owner, item) and low <= last[3]:
                last = owner, item, last[2], high
                continue
            if last:
                measure(*last)
            last = owner, item, low, high
        if last:
            measure(*last)
        return best


def find_passages(documents: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``distance``, ``similarity``.

    Upper and lower case (A-Z) and the kind of white space make no difference.
    A passage counts when its edit distance to the item is at most
    ``100 - percent`` percent of the item's length (``percent`` is 50 or more).  It
    may start and end inside words, except for items too short for two edits: these must
    stand as words of their own, so "no" is not found in "know".  One row per document and item, with the least
    distance.  Items without words, null texts and other
    columns are ignored; repeated rows are found each.  The benchmark is read
    in passes of a fixed number of items; whole documents are searched in every
    pass and nothing is shuffled.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    schema = "doc_id long, item_id long, distance long, similarity double"
    found = None
    rows = ((r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").toLocalIterator() if (r["text"] or "").split())
    for part in batched(rows, ITEMS_PER_PASS):
        items = documents.sparkSession.sparkContext.broadcast(list(part))

        def run(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(items.value, percent)
            for batch in batches:
                data, offsets = text_bytes(batch.column("text"))
                ids = batch.column("doc_id").to_pylist()
                for a, b in blocks(offsets):
                    best = index.passages([plain(data[offsets[t]:offsets[t + 1]].tobytes()) for t in range(a, b)])
                    if best:
                        yield pa.RecordBatch.from_arrays([
                            pa.array([ids[a + t] for t, _ in best], pa.int64()),
                            pa.array([index.ids[i] for _, i in best], pa.int64()),
                            pa.array(list(best.values()), pa.int64()),
                            pa.array([1 - d / len(index.texts[i]) for (_, i), d in best.items()], pa.float64())],
                            ["doc_id", "item_id", "distance", "similarity"])

        one = documents.select("doc_id", "text").mapInArrow(run, schema)
        found = one if found is None else found.union(one)
    return documents.sparkSession.createDataFrame([], schema) if found is None else found


def leaked_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark passages in all documents."""
    return find_passages(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
