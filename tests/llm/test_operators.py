"""The text, page and vector operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import gzip
import hashlib
import os

import numpy as np
import pytest

from dabba.llm import warc_members
from dabba.llm.benchmark_walk import ItemIndex, find_passages, passage_distance, plain
from dabba.llm.chunk_bpe import encode_documents, load_tokenizer
from dabba.llm.components import connected_components
from dabba.llm.grid_join import link_vectors, near_blocks
from dabba.llm.line_edit_join import drop_repeated_lines
from dabba.llm.pair_ranking import document_quality, fit_pairs
from dabba.llm.shingle_join import near_duplicate_groups
from dabba.llm.suffix_spans import drop_repeated_strings, suffix_array
from dabba.llm.url_trust import judge_urls
from dabba.llm.warc_members import archive_pages

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, words: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, words))


def documents(spark, texts):
    """Documents with an extra column whose name clashes with those used inside."""
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, size long")


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 20)] + [(1, i) for i in range(2, 9)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 10 for i in range(10, 21)} | {i: 1 for i in range(1, 9)}


def test_shingle_groups_agree_with_all_pairs(spark):
    base = prose(1, 200).split()
    texts = [None, "", "one two", "ONE  two", *(prose(s, 60) for s in range(5))]
    texts += [" ".join(base[:i * 9] + ["changed"] * (i % 3) + base[i * 9 + i % 3:]) for i in range(12)]
    texts += [" ".join(base)] * 5 + ["word " * 3000]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= 85 * len(one | two):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicate_groups(documents(spark, texts), length=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_lines_go_and_changed_lines_stay(spark):
    line = "the same long line of words in every document here"
    texts = [f"{line}\nshort", f"{line[:9]}X{line[9:-1]}\nshort", None, "", f"{line} but longer by far", line]
    rows = {r.doc_id: r for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert [rows[i].text for i in range(6)] == [texts[0], "", None, "", texts[4], ""]
    assert [rows[i].n_removed for i in range(6)] == [0, 2, 0, 0, 0, 1]


def test_short_lines_go_only_when_equal_and_blank_lines_stay(spark):
    texts = ["Home\n\nPage 1\n \nHome", "Page 2\n\nHome\n \nPage 1\nend"]
    rows = {r.doc_id: r for r in drop_repeated_lines(documents(spark, texts)).collect()}
    assert [(rows[i].text, rows[i].n_removed) for i in range(2)] == [("Home\n\nPage 1\n ", 1), ("Page 2\n\n \nend", 2)]


@pytest.mark.parametrize("dense", [0, 5_000])
def test_repeated_strings_agree_with_brute_force(spark, dense):
    shared = prose(7, 40)
    texts = [None, "", shared, prose(1, 30) + shared + prose(2, 30), shared[5:] + "é" * 90, "ab" * 150, prose(3, 80)]
    least = 60
    bodies = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for body in bodies:
        for i in range(len(body) - least + 1):
            seen[body[i:i + least]] = seen.get(body[i:i + least], 0) + 1
    rows = {r.doc_id: r for r in drop_repeated_strings(documents(spark, texts), least, gram=20, dense=dense).collect()}
    for number, body in enumerate(bodies):
        gone = np.zeros(len(body), bool)
        for i in range(len(body) - least + 1):
            if seen[body[i:i + least]] > 1:
                gone[i:i + least] = True
        assert bytes(rows[number].kept) == np.frombuffer(body, np.uint8)[~gone].tobytes()
        assert rows[number].n_removed == gone.sum()


def test_suffix_array_sorts_suffixes():
    for seed in range(20):
        text = np.append(np.random.default_rng(seed).integers(1, 4, 200), 0)
        assert suffix_array(text).tolist() == sorted(range(201), key=lambda i: text[i:].tolist())


def test_encoding_agrees_with_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \n\t ", "It's  <|endoftext|> É é x y", "x" * 3000, prose(5, 900) * 2, "日本語 🙂\r\n" * 400]
    tokenizer = load_tokenizer(path)
    for row in encode_documents(documents(spark, texts), path).collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_passages_survive_small_edits(spark):
    item = prose(11, 40)
    texts = [prose(1, 50) + " " + item.upper() + " " + prose(2, 9), prose(3, 300), None,
             prose(4, 20) + " " + item.replace("w1", "v1", 4) + " tail", ""]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    rows = find_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in rows} == {(0, 7, 0), (3, 7, min(4, item.count("w1")))}
    assert passage_distance(b"kitten", b"xx sitting yy") == 2


def test_passages_without_shared_words_and_short_items_are_found(spark):
    item = prose(12, 40)
    changed = " ".join(w[:-1] + "x" if i % 3 == 0 else w for i, w in enumerate(item.split()))
    texts = [f"{prose(1, 50)} {changed} {prose(2, 50)}", f"{prose(3, 50)} forty two {prose(4, 50)}", "前の文" + "東京は日本の首都" + "後の文"]
    items = [(1, item), (2, "forty two"), (3, "東京は日本の首都")]
    rows = find_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in rows} == {(0, 1, 14), (1, 2, 0), (2, 3, 0)}


def test_short_items_are_not_found_inside_words():
    index = ItemIndex([(1, "no"), (2, "42"), (3, "Paris")], 80)
    texts = [plain(t) for t in ("another knot of 1942 snow in comparison", "oh no", "42 is the answer", "in paris", "No")]
    assert index.passages(texts) == {(1, 0): 0, (2, 1): 0, (3, 2): 0, (4, 0): 0}


@pytest.mark.parametrize("share", [5, 10, 15, 20])
def test_every_passage_within_the_edits_is_found(share):
    """Copies with spread insertions, deletions and replacements, against exact distances of all pairs."""
    draw = np.random.default_rng(share)
    items = [prose(100 + i, words) for i, words in enumerate([1, 2, 3, 5, 8, 15, 25, 40, 59, 120] * 4)]
    texts = []
    for i, item in enumerate(items):
        copy = list(item)
        for place in sorted(draw.choice(len(copy), len(copy) * share // 100, replace=False), reverse=True):
            copy[place:place + 1] = [["x"], [], [copy[place], "x"]][draw.integers(3)]
        texts.append(plain(f"{prose(200 + i, i % 3 * 9)}{''.join(copy)}{prose(300 + i, i % 2 * 9)}"))
    # Items too short for two edits must stand as words of their own.
    bound = lambda item, text: (b" " + item + b" ", b" " + text + b" ") if len(item) < 10 else (item, text)
    exact = {(t, i): passage_distance(*bound(plain(item), text)) for t, text in enumerate(texts) for i, item in enumerate(items)}
    wanted = {pair: distance for pair, distance in exact.items() if 5 * distance <= len(items[pair[1]])}
    assert len(wanted) >= len(items)
    assert ItemIndex(list(enumerate(items)), 80).passages(texts) == wanted


def test_vectors_link_by_cosine(spark):
    draw = np.random.default_rng(0)
    base = draw.normal(size=(6, 8))
    rows = np.vstack([base + draw.normal(size=base.shape) * s for s in (0, .1, .2, .3)] + [base[:1]] * 4)
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8]
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(near, group, len(rows)).min(1))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist() + odd)], "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table).collect()}
    assert found == {i: (int(near[i].sum()), int(group[i])) for i in range(len(rows))} | {
        i: (0, i) for i in range(len(rows), len(rows) + len(odd))}


def test_vectors_link_within_their_length(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [0.0, 1.0, 0.0, 0.0]), (4, [0.1, 1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(table).collect()}
    assert found == {0: (0, 0), 1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3)}


def test_vectors_of_many_blocks_link(spark):
    rows = np.random.default_rng(1).normal(size=(9000, 12))
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert links.any()
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    assert [r.n_links for r in link_vectors(table).orderBy("vec_id").collect()] == links.tolist()


def test_blocks_are_paired_without_a_shuffle(spark, tmp_path, capsys):
    spans = [(0, 0.0, 0.2), (1, 0.3, 0.5), (2, 0.9, 1.0)]
    rows = [(block, low, high, b"i", b"c", b"u") for block, low, high in spans]
    spark.createDataFrame(rows, "block long, low double, high double, ids binary, copies binary, units binary").write.parquet(f"{tmp_path}/blocks")
    pairs = near_blocks(spark.read.parquet(f"{tmp_path}/blocks"), 0.15)
    assert sorted((r.one, r.two) for r in pairs.collect()) == [(0, 0), (0, 1), (1, 1), (2, 2)]
    pairs.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_archives_round_trip(spark):
    bodies = ["é" * 200, None, "é" * 200, "tiny", "tiny", "a\r\n\r\nWARC/1.1\r\n" * 50]
    pages = spark.createDataFrame([(i, "http://a/ b", h) for i, h in enumerate(bodies)], "page_id long, url string, html string")
    rows = {r.page_id: tuple(r)[1:] for r in archive_pages(pages).collect()}
    for i, body in enumerate(bodies):
        data = (body or "").encode()
        assert rows[i] == (len(data), hashlib.sha256(data).hexdigest(), *(("revisit", 0) if i == 2 else ("response", None)))


def test_rows_of_one_page_with_different_payloads_all_get_records(spark):
    rows = [(1, "u", "a" * 200), (2, "u", "a" * 200), (2, "u", "b" * 200)]
    found = archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    digest = lambda letter: hashlib.sha256(letter * 200).hexdigest()
    assert sorted((r.page_id, r.record_type, r.payload_digest) for r in found) == [
        (1, "response", digest(b"a")), (2, "response", digest(b"b")), (2, "revisit", digest(b"a"))]


def test_rules_and_trust_judge_urls(spark):
    link = '<a href="http://{}/">'
    pages = [(0, "HTTP://WWW.Example.com/en/x?q", None), (1, "http://b.example.com/en/", None), (2, None, None), (3, "nothing", ""),
             (4, "http://bad.net/es/1", ""), (5, "http://friend.org/a", link.format("bad.net")),
             (6, "http://calm.org/a#b", link.format("friend.org/x")), (7, "http://x.com", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(table).collect()}
    assert rows[0] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert rows[1] == ("b.example.com", "/en/", "example.com/en/", "block")
    assert rows[2] == rows[3] == ("", "", None, "allow")
    assert rows[4][2:] == ("net/es/", "block")
    assert rows[5][2:] == (None, "block")
    assert rows[7] == ("x.com", "", None, "allow")


def test_quality_holds_on_documents_not_learned_from(spark, data_dir):
    scores = document_quality(spark, f"{data_dir}/sf0.01").where("held_out").select("doc_id", "predicted")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    right = [r.predicted == r.quality for r in scores.join(labels, "doc_id").collect()]
    assert sum(right) >= 0.95 * len(right) > 50


def test_one_class_alone_gives_even_scores():
    model = fit_pairs(np.ones((3, 4)), np.ones(3, bool))
    assert model.score(np.zeros((2, 4))).tolist() == [0.5, 0.5]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(none).count() == drop_repeated_lines(none).count() == drop_repeated_strings(none).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_a_lost_task_leaves_no_index_behind(tmp_path, monkeypatch):
    source, target = tmp_path / "one.gz", tmp_path / "out" / "one.gz"
    target.parent.mkdir()
    record = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    source.write_bytes(gzip.compress(record))
    moves = []

    class Lost(Exception):
        pass

    def lose(self, *names):
        moves.append(names)
        raise Lost

    real = warc_members.locate
    with monkeypatch.context() as patch:
        patch.setattr(warc_members, "locate", lambda path: (type("Files", (), {
            "open_input_stream": real(path)[0].open_input_stream, "open_output_stream": real(path)[0].open_output_stream, "move": lose})(), real(path)[1]))
        with pytest.raises(Lost):
            warc_members.normalise_archive(str(source), str(target))
    assert moves and list(target.parent.iterdir()) and not list(target.parent.glob("*.idx"))
    assert warc_members.normalise_archive(str(source), str(target)) == 1
    assert len(list(target.parent.glob("*.idx"))) == 1
