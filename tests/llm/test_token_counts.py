"""Unigram token counts against all segmentations of short words, and against the fitted model's definition."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from dabba.llm import trie_tokens
from dabba.llm.trie_tokens import Segmenter, count_tokens, fit_pieces

# Scores made up for the test; all ties are decided by the number of tokens.
PIECES = {"▁": -3.0, "a": -2.0, "b": -2.0, "c": -4.0, "ab": -2.5, "ba": -3.5, "▁ab": -4.0, "▁b": -4.5, "abab": -6.0, "cab": -5.0}


def best(word: str) -> list[str]:
    """The pieces of the best segmentation, found by trying all; unknown characters are left whole."""
    unknown = min(PIECES.values()) - 10

    def ways(rest: str):
        if not rest:
            yield 0.0, 0, []
        for end in range(1, len(rest) + 1):
            piece = rest[:end]
            if piece in PIECES or end == 1:
                width = len(piece.encode())
                score, tokens = (PIECES[piece], 1) if piece in PIECES else (unknown * width, width)
                for more, count, pieces in ways(rest[end:]):
                    yield score + more, tokens + count, [piece, *pieces]

    return min(ways("▁" + word), key=lambda way: (-way[0], way[1]))


def made_words(count: int) -> list[str]:
    draw = random.Random(3)
    return ["".join(draw.choices("abcé", (4, 4, 2, 1), k=draw.randint(1, 9))) for _ in range(count)]


@pytest.mark.parametrize("long_word", [1_000, 3])
def test_counts_equal_the_best_of_all_segmentations(monkeypatch, long_word):
    monkeypatch.setattr(trie_tokens, "LONG_WORD", long_word)
    words = list(dict.fromkeys(made_words(300)))
    assert Segmenter(PIECES).tokens(words) == [best(word)[1] for word in words]


@pytest.mark.parametrize("long_word", [1_000, 3])
def test_uses_of_pieces_explain_every_word(monkeypatch, long_word):
    monkeypatch.setattr(trie_tokens, "LONG_WORD", long_word)
    words = Counter(made_words(300))
    segmenter = Segmenter(PIECES)
    segmenter.tokens(list(words), list(words.values()))
    used = segmenter.used()
    scores = sum(PIECES[piece] * uses for piece, uses in used.items())
    unknown = min(PIECES.values()) - 10
    letters = sum(2 * word.count("é") * times for word, times in words.items())
    assert math.isclose(scores + unknown * letters, sum(best(word)[0] * times for word, times in words.items()))


def test_long_words_are_counted_whole():
    assert Segmenter(PIECES).tokens(["ab" * 50_000, "ab", ""]) == [50_000, 1, 1]


def test_documents_sum_their_words(spark):
    documents = spark.createDataFrame([(n, " ".join(made_words(n))) for n in range(40)], "doc_id long, text string")
    expected = {n: sum(best(word)[1] for word in made_words(n)) for n in range(40)}
    assert {row.doc_id: row.n_tokens for row in count_tokens(documents, PIECES).collect()} == expected


def test_fitted_model_over_odd_rows(spark):
    rows = [(1, "ab ab\tab\nb", "x"), (2, None, "x"), (3, "", None), (1, "ab ab\tab\nb", "y"), (4, "  ", "x"), (5, "é" * 3, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    fitted = fit_pieces(documents, PIECES)
    assert math.isclose(sum(map(math.exp, fitted.values())), 1.0)
    # "▁ab" is used six times, "▁b" twice and "▁" once; every piece counts one use more.
    assert {piece: round(math.exp(score) * 19) for piece, score in fitted.items()} == {
        piece: {"▁ab": 7, "▁b": 3, "▁": 2}.get(piece, 1) for piece in PIECES}
    counted = sorted(tuple(row) for row in count_tokens(documents, fitted).collect())
    assert counted == [(1, 4, 4), (1, 4, 4), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 1, 7)]
    none = documents.limit(0)
    assert count_tokens(none, fit_pieces(none, PIECES)).collect() == []
