"""Sub-word encoding of whole texts that encodes repeated content once.

Texts are cut into chunks where a rolling hash of the last bytes meets a
condition, so the same passage is cut alike in every document.  A task encodes
each distinct chunk once and reuses its ids.  A cut can fall inside a word;
there the last piece of one chunk and the first piece of the next are joined
and encoded again, up to the white space on either side.  The tokenizer never
forms a token across white space, so the ids agree exactly with those of the
whole text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dabba.llm.words import blocks, prefix_sums, span_hashes, text_bytes

#: Bytes the rolling hash looks back on, and the mean length of a chunk.
WINDOW, MEAN_CHUNK = 24, 512
#: Entries a task keeps before it starts afresh; this bounds memory, not results.
MAX_WORDS, MAX_CHUNKS = 600_000, 50_000

SCHEMA = "doc_id long, n_tokens long, ids binary, decoded string"


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class ChunkEncoder:
    """Encodes texts to little-endian 32-bit ids with reuse of words and chunks."""

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        self.words: dict[bytes, bytes] = {b"": b""}
        self.chunks: dict[bytes, tuple[bytes, bytes, bytes | None]] = {}

    def learn(self, words: set[bytes]) -> None:
        """Encode words not met before."""
        new = [w for w in words if w not in self.words]
        if len(self.words) + len(new) > MAX_WORDS:
            self.words, self.chunks = {b"": b""}, {}
            new = list(words)
        if new:
            found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
            self.words.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, found, strict=True))

    def word(self, word: bytes) -> bytes:
        if word not in self.words:
            self.learn({word})
        return self.words[word]

    def chunk(self, chunk: bytes) -> tuple[bytes, bytes, bytes | None]:
        """First piece, ids of the words between, and last piece; last is None without white space."""
        found = self.chunks.get(chunk)
        if found is None:
            pieces = chunk.replace(b"\n", b" ").split(b" ")
            if len(pieces) == 1:
                found = (chunk, b"", None)
            else:
                inner = pieces[1:-1]
                try:
                    ids = b"".join(map(self.words.__getitem__, inner))
                except KeyError:
                    self.learn(set(inner))
                    ids = b"".join(map(self.words.__getitem__, inner))
                found = (pieces[0], ids, pieces[-1])
            if len(self.chunks) >= MAX_CHUNKS:
                self.chunks = {}
            self.chunks[chunk] = found
        return found

    def encode(self, text: bytes, cuts: list[int]) -> bytes:
        """Ids of a text cut at the given byte positions."""
        out, open_piece, start = [], b"", 0
        for cut in [*cuts, len(text)]:
            head, ids, tail = self.chunk(text[start:cut])
            open_piece += head
            if tail is not None:
                out += (self.word(open_piece), ids)
                open_piece = tail
            start = cut
        out.append(self.word(open_piece))
        return b"".join(out)


def chunk_cuts(data: np.ndarray) -> np.ndarray:
    """Positions after which the rolling hash of the last bytes asks for a cut."""
    if len(data) <= WINDOW:
        return np.zeros(0, np.int64)
    starts = np.arange(len(data) - WINDOW)
    hashes = span_hashes(prefix_sums(data, exact=True), starts, starts + WINDOW)
    return np.flatnonzero(hashes % np.uint64(MEAN_CHUNK) == 0) + WINDOW


def encode_batches(path: str):
    """A function for ``mapInArrow`` over columns ``doc_id`` and ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(path)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in blocks(offsets):
                part = data[offsets[first]:offsets[last]]
                marks = offsets[first:last + 1] - offsets[first]
                raw, cuts = part.tobytes(), chunk_cuts(part)
                near = np.searchsorted(cuts, marks)
                encoder.learn(set(raw.replace(b"\n", b" ").split(b" ")))
                rows = []
                for i in range(last - first):
                    own = cuts[near[i]:near[i + 1]]
                    start, stop = int(marks[i]), int(marks[i + 1])
                    own = own[(own >= start + WINDOW) & (own < stop)] - start
                    rows.append(encoder.encode(raw[start:stop], own.tolist()))
                ids = [np.frombuffer(r, "<u4") for r in rows]
                decoded = [encoder.tokenizer.decode(i.tolist(), skip_special_tokens=False) for i in ids]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, last - first).cast(pa.int64()),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array(rows, pa.binary()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids", "decoded"])

    return run


def encode_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids and decoded text of every document.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``decoded``.  A null or empty text has no tokens; repeated
    rows are encoded alike; other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(encode_batches(tokenizer_path), SCHEMA)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
