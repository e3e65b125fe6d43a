"""Page text, importance resampling and clustering against answers by brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from dabba.llm import importance_draw
from dabba.llm.importance_draw import draw_like, run_buckets
from dabba.llm.path_ratios import extract_text, main_text
from dabba.llm.simplex_clusters import Simplex, cluster_vectors, nearest

LONG = "A sentence that runs on, with commas, and more. Then another one follows."


@pytest.mark.parametrize(("html", "text"), [
    (f"<nav><ul><li><a>Home</a></li></ul></nav><article><h1>Short</h1><p>{LONG}</p></article><footer>&copy; x</footer>", f"Short {LONG}"),
    ("<article><p><b>One &amp; two<br><p>  three\n four&#33;</p></article>", "One & two three four!"),
    ('<script>var t="</p><p>no</p>";</script><style>p{}</style><p>b<i>ol</i>d</p><!-- no -->', "bold"),
    (f'<div class="top-menu"><a>a</a></div><div class="no-sidebar"><h2>Title</h2><div><p>{LONG}<p>Brief.</div></div>'
     f'<div id="comments"><p>{LONG}</p></div>', f"Title {LONG} Brief."),
    (f"<div><ul><li><a>One</a><li><a>Two</a></ul></div><div><p>{LONG}</p></div>", LONG),
    ("<form><main><p>kept</p><aside>no</aside><div class='cookie-notice'>no</div></main><label>no</label></form>", "kept"),
    ("<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>x</p><form>no</form></article>", "Title x"),
    ("<<<>><p", "<<<>><p"), ("", ""), ("<nav>only a menu</nav>", ""),
])
def test_main_text(html, text):
    assert main_text(html) == text


def test_pages_with_odd_rows(spark):
    many = "<article>" + "<p>word</p>" * 50_000
    rows = [(1, "u", many, 7), (1, "u", "<p>é</p>", 7), (1, "u", "<p>é</p>", 7), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text long")
    found = sorted(extract_text(pages).collect(), key=lambda r: r.n_chars)
    assert [(r.page_id, r.text, r.n_chars) for r in found[:3]] == [(None, "", 0), (1, "é", 1), (1, "é", 1)]
    assert found[3].text == " ".join(["word"] * 50_000)
    assert extract_text(pages.limit(0)).count() == 0


def word_runs(text):
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def test_runs_over_piece_borders(monkeypatch):
    monkeypatch.setattr(importance_draw, "PIECE", 7)
    for text in ("", "one", "Aé-b c,d  e1", "w " * 30 + "long" * 9 + " end", " a", "a b"):
        pieces = list(run_buckets(text.encode()))
        words, runs = word_runs(text)
        assert sum(n for n, _ in pieces) == words
        assert Counter(b for _, found in pieces for b in found.tolist()) == Counter(runs)


def test_draw_against_brute_force(spark):
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(60)] + ["É", "x_y", "Ab"]
    texts = [None, "", "few words", *(" ".join(rng.choice(words, rng.integers(15, 60))) for _ in range(120))]
    texts += ["again and " * 12] * 9
    target = [None, " ".join(words[:20]), "w1 w2 w3"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, score long").repartition(5)
    rows = draw_like(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()

    runs = [word_runs(t) for t in texts]
    corpus, wanted = (Counter(b for _, found in r for b in found) for r in (runs, [word_runs(t) for t in target]))
    sizes = corpus.total() + 10_000, wanted.total() + 10_000
    expected = {}
    for i, (_, found) in enumerate(runs):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * sizes[0] / ((corpus[b] + 1) * sizes[1]))) for b in found)
        noise = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(noise))), None]
    able = sorted((i for i, (n, _) in enumerate(runs) if n >= 20), key=lambda i: (-expected[i][2], i))
    for place, i in enumerate(able[:20 * len(able) // 100], 1):
        expected[i][3] = place
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in rows} == expected


def test_draw_from_nothing_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20), (1, "a b " * 20)], "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    assert draw_like(docs.limit(0), none).count() == 0
    assert sorted(r["rank"] for r in draw_like(docs, none, percent=100).collect()) == [1, 2, 3]


def plain_clusters(vectors, clusters, rounds):
    """The clustering with every distance computed, on (id, integers) pairs."""
    start = sorted(vectors, key=lambda v: (hashlib.sha256(f"3:{v[0]}".encode()).hexdigest()))[:clusters]
    centroids = [list(v) for _, v in start]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for _, v in vectors]

    for _ in range(rounds):
        near = assign()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, m) in zip(vectors, near, strict=True) if m == n]
            if mine:
                centroids[n] = [sum(c) // len(mine) for c in zip(*mine, strict=True)]
    return [(i, n, d, hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
            for (i, _), (d, n) in zip(vectors, assign(), strict=True)]


def test_clusters_against_all_distances(spark):
    rng = np.random.default_rng(8)
    middles = rng.normal(0, 3, (4, 6))
    rows = [(i, (middles[i % 4] + rng.normal(0, 0.4, 6)).tolist(), 0) for i in range(150)]
    rows += [(200 + i, [1.5] * 6, 0) for i in range(30)]  # copies, which tie
    odd = [(300, None, 0), (301, [1.0] * 5, 0), (302, [None] + [1.0] * 5, 0), (303, [float("nan")] * 6, 0),
           (304, [float("inf")] * 6, 0), (305, [1e9] * 6, 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int").repartition(4)
    found = cluster_vectors(frame, clusters=5, rounds=4, width=6).collect()
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows]
    expected = plain_clusters(whole, 5, 4)
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in found) == sorted(expected)
    assert {r.inertia for r in found} == {sum(e[2] for e in expected)}
    assert all(r.cluster_inertia == sum(e[2] for e in expected if e[1] == r.cluster) for r in found)


def test_few_or_no_vectors_to_cluster(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [0.0, 0.0])], "vec_id long, embedding array<float>")
    found = sorted((r.vec_id, r.distance) for r in cluster_vectors(frame, width=2).collect())
    assert found == [(1, 0), (1, 0), (2, 0)]
    assert cluster_vectors(frame, width=3).collect() == []


def test_simplex_bounds_exclude_far_centroids():
    rng = np.random.default_rng(2)
    middles = rng.integers(-9000, 9000, (8, 64))
    vectors = (middles[:, None] + rng.integers(-300, 300, (8, 50, 64))).reshape(-1, 64)
    simplex = Simplex.over(middles)
    moved = middles + rng.integers(-50, 50, middles.shape)
    cluster, squares, compared = nearest(vectors, simplex.points(vectors), moved, simplex.points(moved))
    every = ((vectors[:, None] - moved[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (squares == every.min(axis=1)).all()
    assert compared < 1.1 * len(vectors)
