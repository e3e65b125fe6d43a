"""Curation and history against a batch-by-batch model on small made-up feeds.

Each case draws raw text rows for a feed - several load batches, repeated
keys and repeated rows inside a batch, junk and NULL values, NULL keys,
values changed and changed back - types them with Spark, and checks the
set-based curated table and history against :mod:`model`, which applies the
batches one at a time.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import model
from dabba.operators import curate as curation
from dabba.operators import history as hist
from dabba.sources.feeds import FEEDS
from dabba.sources.raw import raw_schema

TEXT = ["a", "b", " a", None, "B"]
LONG = ["1", "2", " 2 ", "2.5", "x", None]
DEC = ["10", "10.00", "12.345", "Tk 5", None, "1,200"]
TS = ["2024-01-01 10:00:00", "2024-01-01T11:00:00.5", "2024-01-02 09:00:00", "junk", None]
DATE = ["2000-01-01", "2000-13-01", None, "x"]
BOOL = ["true", "FALSE", "yes", None, " true"]


def _pool(spec, field):
    col = next((c for c in spec.columns if c.raw == field), None)
    if col is None:
        return TEXT
    if col.name in spec.keys:
        return ["1", "2", "3", " 3", None] if not col.strict else ["1", "2", "3", None]
    if col.strict and col.kind == "long":
        return ["1", "2", None]
    if col.strict:
        return ["2024-01-01 10:00:00", None]
    return {"long": LONG, "timestamp": TS, "timestamp_ntz": TS, "date": DATE,
            "boolean": BOOL}.get(col.kind, DEC if col.kind.startswith("decimal") else TEXT)


def made_up_raw(spark, spec, seed, n=60):
    """Random raw rows for ``spec``: a few batches, files and repeats."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        batch = rnd.randrange(4)
        row = [rnd.choice(_pool(spec, f)) for f in spec.raw_fields]
        file = f"stage/{spec.name}/b{batch}_f{rnd.randrange(2)}.csv"
        rows.append((*row, file, dt.datetime(2024, 1, 1 + batch, 1), f"md5-{batch}",
                     dt.datetime(2024, 1, 1 + batch, 2)))
        if rnd.random() < 0.2:
            rows.append(rows[-1])
    return spark.createDataFrame(rows, raw_schema(spec))


def _typed(spark, raw, spec):
    return [r.asDict() for r in curation.typed_rows(raw, spec).collect()]


FEED_NAMES = ["location", "restaurant", "customer", "customer_address", "menu", "delivery_agent",
              "orders", "order_item", "delivery"]


@pytest.mark.parametrize("name", FEED_NAMES)
@pytest.mark.parametrize("seed", [1, 2])
def test_curate_matches_batch_by_batch(spark, name, seed):
    spec = FEEDS[name]
    raw = made_up_raw(spark, spec, seed)
    expected, _ = model.apply_in_order(_typed(spark, raw, spec), spec)
    got = curation.curate(raw, spec).collect()
    assert len({r["_sk"] for r in got}) == len(got)
    got_rows = {tuple(r[k] for k in spec.keys): {c: r[c] for c in r.asDict() if c != "_sk"}
                for r in got}
    assert got_rows == expected


@pytest.mark.parametrize("name", ["location", "restaurant", "customer", "customer_address", "menu",
                                  "delivery_agent"])
@pytest.mark.parametrize("seed", [3, 4])
def test_history_matches_batch_by_batch(spark, name, seed):
    spec = FEEDS[name]
    raw = made_up_raw(spark, spec, seed)
    _, states = model.apply_in_order(_typed(spark, raw, spec), spec)
    expected = model.history_in_order(states, spec)
    got = hist.history(raw, spec).collect()
    assert len({r[spec.history_key] for r in got}) == len(got)
    by_key = {}
    for r in sorted(got, key=lambda r: r["eff_start_date"]):
        by_key.setdefault(tuple(r[k] for k in spec.keys), []).append(r)
    assert set(by_key) == set(expected)
    for key, versions in by_key.items():
        want = expected[key]
        assert len(versions) == len(want)
        assert sum(v["is_current"] for v in versions) == 1
        for v, w in zip(versions, want):
            assert {c: v[c] for c in spec.tracked} == {c: w[c] for c in spec.tracked}
            assert v["eff_start_date"] == w["eff_start_date"]
            assert v["eff_end_date"] == w["eff_end_date"]
            assert v["is_current"] == (w["eff_end_date"] is None)


@pytest.mark.parametrize("name", ["menu", "customer_address", "location"])
def test_incremental_history_equals_full(spark, name):
    spec = FEEDS[name]
    raw = made_up_raw(spark, spec, 7)
    cut = dt.datetime(2024, 1, 3, 2)
    first = hist.history(raw.filter(F.col("_copy_data_ts") < cut), spec).select(*spec.history_columns)
    later = curation.latest_per_batch(curation.typed_rows(raw.filter(F.col("_copy_data_ts") >= cut), spec), spec)
    states = later.select(*spec.keys, *spec.tracked, "_copy_data_ts")
    stepped = hist.apply_history(first, states, spec)
    full = hist.history(raw, spec).select(*spec.history_columns)
    assert sorted(map(tuple, stepped.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    replayed = hist.apply_history(stepped, states, spec)
    assert sorted(map(tuple, replayed.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)


@pytest.mark.parametrize("name", ["orders", "location", "menu"])
def test_upsert_into_existing_table_equals_one_pass(spark, name):
    spec = FEEDS[name]
    raw = made_up_raw(spark, spec, 11)
    cut = dt.datetime(2024, 1, 3, 2)
    prior = curation.curate(raw.filter(F.col("_copy_data_ts") < cut), spec)
    stepped = curation.curate(raw.filter(F.col("_copy_data_ts") >= cut), spec, prior)
    full = curation.curate(raw, spec)
    cols = [c for c in full.columns if c != "_sk"]
    assert sorted(map(tuple, stepped.select(cols).collect()), key=str) == \
        sorted(map(tuple, full.select(cols).collect()), key=str)
    assert stepped.select("_sk").distinct().count() == stepped.count()
    replay = curation.curate(raw.filter(F.col("_copy_data_ts") >= cut), spec, stepped)
    assert sorted(map(tuple, replay.collect()), key=str) == sorted(map(tuple, stepped.collect()), key=str)


@pytest.mark.parametrize("name", ["location", "orders", "delivery"])
def test_one_pass_curation_shuffles_once(spark, name, capsys):
    spec = FEEDS[name]
    curation.curate(made_up_raw(spark, spec, 6), spec).explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_rejects_list_every_row_with_an_unparsable_key(spark):
    spec = FEEDS["order_item"]
    raw = made_up_raw(spark, spec, 5)
    typed = _typed(spark, raw, spec)
    bad = sum(1 for r in typed if any(r[k] is None for k in spec.keys))
    assert curation.rejects(raw, spec).count() == bad
    assert curation.initial_load(raw, FEEDS["order_item"]).count() == raw.count()


def test_raw_rows_travel_as_text_alone(spark):
    spec = FEEDS["order_item"]
    plan = curation.curate(made_up_raw(spark, spec, 1), spec)._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() != "RepartitionByExpression":
        plan = plan.children().apply(0)
    columns = [plan.output().apply(i).name() for i in range(plan.output().size())]
    assert sorted(columns) == sorted(["_id_bucket", *spec.raw_fields, "_stg_file_name", "_stg_file_load_ts", "_copy_data_ts"])
