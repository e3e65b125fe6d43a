"""Token counts under a unigram language model, shared over common prefixes.

The model scores a segmentation of a pre-token by the sum of its pieces'
log-probabilities.  Each task puts its distinct pre-tokens in a trie, as sorted
arrays that are worked through letter by letter.  A prefix that many words share
is one node and is scored once; a word's last node gives its token count.

The probabilities are fitted to the documents: all their words are segmented
with probabilities assumed from the vocabulary's order, and each piece gets
its share of all pieces used.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dabba.llm.words import mix

#: Distinct words whose counts a task keeps before it starts afresh; this bounds memory, not results.
MAX_WORDS = 500_000
#: Letters of text that are split into words at once; a longer text is split alone.
BLOCK_LETTERS = 4_000_000
#: Words with more letters are segmented one by one.
LONG_WORD = 1_000
#: Marks the start of a pre-token in the vocabulary.
WORD_START = "▁"

_BASE = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = "doc_id long, n_words long, n_tokens long"


def load_pieces(path: str) -> dict[str, float]:
    """Log-probability of every piece of a ranked vocabulary by Zipf's law.

    The vocabulary lists pieces from frequent to rare without probabilities;
    the n-th piece gets a probability in proportion to 1 / (n + 1).
    """
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (n + 1) for n in range(1, len(pieces) + 1)))
    return {piece: -math.log(n + 1) - total for n, piece in enumerate(pieces, 1)}


def _letters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _codes(letters: np.ndarray) -> np.ndarray:
    return mix((letters.astype(np.uint64) + np.uint64(1)) * _BASE)


class Segmenter:
    """Best segmentations of words into scored pieces.

    A character outside the vocabulary costs one token per UTF-8 byte.  The best
    score wins, then fewer tokens.
    """

    def __init__(self, pieces: dict[str, float]) -> None:
        # Every ending of a piece leads on to longer ones; only whole pieces have a finite score.
        self.endings = {piece[start:]: -math.inf for piece in pieces for start in range(len(piece))} | pieces
        self.unknown = min(pieces.values(), default=-1.0) - 10.0
        texts = [*self.endings, ""]
        hashes, sizes = np.zeros(len(texts), np.uint64), np.array([*map(len, texts)])
        codes, ends = _codes(_letters("".join(texts))), np.cumsum(sizes)
        for back in range(1, int(sizes.max()) + 1):  # read from the last letter to the first
            on = np.flatnonzero(sizes >= back)
            hashes[on] = hashes[on] * _BASE + codes[ends[on] - back]
        hashes[-1] = np.uint64(2**64 - 1)  # so that every search ends at an entry
        order = np.argsort(hashes)
        self.texts = [texts[i] for i in order]
        self.hashes, self.sizes = hashes[order], sizes[order]
        self.values = np.array([*self.endings.values(), -math.inf])[order]
        self.uses = np.zeros(len(order), np.int64)

    def tokens(self, words: list[str], times: list[int] | None = None) -> list[int]:
        """Number of tokens of each distinct word; with ``times``, also count the uses of pieces."""
        found, weights = {}, dict(zip(words, times, strict=True)) if times else {}
        for word in words:
            if len(word) > LONG_WORD:
                found[word] = self._one(word, weights.get(word, 0))
        short = sorted(word for word in words if len(word) <= LONG_WORD)
        if short:
            found |= zip(short, self._many(short, np.array([weights.get(word, 0) for word in short])).tolist(), strict=True)
        return [found[word] for word in words]

    def _many(self, words: list[str], times: np.ndarray) -> np.ndarray:
        letters = _letters(WORD_START + WORD_START.join(words))
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        first = np.cumsum(sizes) - sizes
        codes = _codes(letters)
        widths = 1 + (letters >= 0x80).astype(np.int64) + (letters >= 0x800) + (letters >= 0x10000)
        # One place for each prefix of each word, the empty one included.
        origin = first + np.arange(len(words))
        scores = np.zeros(len(letters) + len(words))
        counts, lasts = np.zeros(len(scores), np.int64), np.full(len(scores), -1)
        live, shared = np.arange(len(words)), np.ones(len(words), bool)
        shared[0] = False
        for end in range(1, int(sizes.max()) + 1):
            live = live[sizes[live] >= end]
            # Words are sorted: those with a common prefix follow one another, and the first stands for its node.
            like = live[shared[live]]
            shared[like] = (sizes[like - 1] >= end) & (letters[first[like - 1] + end - 1] == letters[first[like] + end - 1])
            new = ~shared[live]
            nodes = live[new]
            start, place = first[nodes], origin[nodes]
            width = widths[start + end - 1]
            score, count = scores[place + end - 1] + self.unknown * width, counts[place + end - 1] + width
            last, on, hashes = np.full(len(nodes), -1), np.arange(len(nodes)), np.zeros(len(nodes), np.uint64)
            for back in range(1, end + 1):
                hashes = hashes * _BASE + codes[start[on] + end - back]
                at = np.searchsorted(self.hashes, hashes)
                known = self.hashes[at] == hashes
                on, hashes, at = on[known], hashes[known], at[known]
                if not len(on):
                    break
                before = place[on] + end - back
                value, tokens = self.values[at] + scores[before], counts[before] + 1
                better = (value > score[on]) | ((value == score[on]) & (tokens < count[on]))
                won = on[better]
                score[won], count[won], last[won] = value[better], tokens[better], at[better]
            node, here = np.cumsum(new) - 1, origin[live] + end
            scores[here], counts[here], lasts[here] = score[node], count[node], last[node]
        left, at = sizes.copy(), np.flatnonzero(times)
        while len(at):
            last = lasts[origin[at] + left[at]]
            np.add.at(self.uses, last[last >= 0], times[at[last >= 0]])
            left[at] -= np.where(last >= 0, self.sizes[last], 1)
            at = at[left[at] > 0]
        return counts[origin + sizes]

    def _one(self, word: str, times: int) -> int:
        marked = WORD_START + word
        scores, counts, lasts = [0.0], [0], [""]
        for end in range(1, len(marked) + 1):
            width = len(marked[end - 1].encode("utf-8", "surrogatepass"))
            score, count, last = scores[-1] + self.unknown * width, counts[-1] + width, ""
            for start in range(end - 1, -1, -1):
                value = self.endings.get(marked[start:end])
                if value is None:
                    break
                value += scores[start]
                if value > score or (value == score and counts[start] + 1 < count):
                    score, count, last = value, counts[start] + 1, marked[start:end]
            scores.append(score)
            counts.append(count)
            lasts.append(last)
        if times:
            used, end = Counter(), len(marked)
            while end:
                used[lasts[end]] += times
                end -= len(lasts[end]) or 1
            for at, text in enumerate(self.texts):
                self.uses[at] += used[text] if text else 0
        return counts[-1]

    def used(self) -> dict[str, int]:
        """Uses of each piece in all words counted so far."""
        return {self.texts[at]: int(self.uses[at]) for at in np.flatnonzero(self.uses)}


def _split(texts: pa.Array) -> Iterator[list[list[str]]]:
    """Words of each text, for some texts at a time."""
    group, letters = [], 0
    for text in texts:
        text = text.as_py() or ""
        group.append(text.split())
        letters += len(text)
        if letters > BLOCK_LETTERS:
            yield group
            group, letters = [], 0
    yield group


def fit_pieces(documents: DataFrame, pieces: dict[str, float]) -> dict[str, float]:
    """Log-probabilities of pieces by their use in the words of all documents.

    Words are segmented with the probabilities given.  A piece counts one use
    more than it has, so unused ones stay possible.  At most one number a piece
    reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, words = Segmenter(pieces), Counter()
        for batch in batches:
            for group in _split(batch.column("text")):
                for found in group:
                    words.update(found)
                if len(words) > MAX_WORDS:
                    segmenter.tokens(list(words), list(words.values()))
                    words.clear()
        segmenter.tokens(list(words), list(words.values()))
        used = segmenter.used()
        yield pa.RecordBatch.from_arrays([pa.array(used.keys(), pa.string()), pa.array(used.values(), pa.int64())], ["piece", "uses"])

    found = documents.select("text").mapInArrow(run, "piece string, uses long").groupBy("piece").agg(F.sum("uses").alias("uses"))
    uses = {row["piece"]: row["uses"] for row in found.collect()}
    total = math.log(sum(uses.get(piece, 0) + 1 for piece in pieces)) if pieces else 0.0
    return {piece: math.log(uses.get(piece, 0) + 1) - total for piece in pieces}


def count_tokens(documents: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Words and unigram tokens of every document: ``doc_id``, ``n_words``, ``n_tokens``.

    ``pieces`` holds the log-probability of each piece.  Words are separated by
    white space.  A null or empty text counts zero; repeated rows each get their
    row; an empty table gives none; other columns are ignored.  A text or word of
    any length is counted whole.  No data moves between tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter, known = Segmenter(pieces), {}
        for batch in batches:
            words, tokens = [], []
            for group in _split(batch.column("text")):
                if len(known) > MAX_WORDS:
                    known.clear()
                new = list(set().union(*group).difference(known))
                known.update(zip(new, segmenter.tokens(new), strict=True))
                words += map(len, group)
                tokens += (sum(map(known.__getitem__, found)) for found in group)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token counts of all documents, under a model fitted to them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assumed = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(documents, fit_pieces(documents, assumed))
