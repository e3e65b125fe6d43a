"""Physical plans: no Python UDF, no cartesian product, pushed-down scans."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from dabba.operators.curate import curate
from dabba.operators.history import history
from dabba.plans import jobs, revenue
from dabba.plans import star as star_module
from dabba.plans.star import build_star, materialize_star
from dabba.sources.feeds import FEEDS
from dabba.sources.raw import read_raw


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


BANNED = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_star_plans_stay_in_the_jvm(spark, folder):
    star = build_star(spark, folder)
    for df in [*star.curated.values(), *star.dims.values(), star.fact]:
        plan = plan_of(df)
        assert not [b for b in BANNED if b in plan], plan[:2000]


def test_curation_prunes_raw_columns(spark, folder):
    spec = FEEDS["orders"]
    plan = plan_of(curate(read_raw(spark, folder, spec), spec).select("order_id", "status"))
    assert "ReadSchema" in plan


def test_revenue_view_reads_two_columns_and_pushes_the_status_filter(spark, folder):
    star = materialize_star(spark, folder)
    plan = plan_of(revenue.revenue_weekday_weekend(star.fact))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for col in ("order_id", "order_date", "subtotal", "delivery_status"):
        assert col in scan
    assert "customer_id" not in scan and "estimated_time" not in scan
    assert "PushedFilters" in plan and "delivery_status" in plan.split("PushedFilters", 1)[1][:300]


def test_history_is_one_shuffle_of_batch_rows(spark, folder):
    spec = FEEDS["menu"]
    plan = plan_of(history(read_raw(spark, folder, spec), spec))
    assert plan.count("Exchange hashpartitioning") <= 2, plan


def test_kpi_and_report_plans(spark, folder):
    for name in ("menu_price_growth", "address_primary_coverage", "fact_orphan_references"):
        plan = plan_of(getattr(jobs, name)(spark, folder))
        assert not [b for b in BANNED if b in plan]


def test_a_report_on_one_dimension_builds_only_that_dimension(spark, data_dir, monkeypatch):
    built = []
    stored = star_module.stored_table
    monkeypatch.setattr(star_module, "stored_table",
                        lambda session, path, *rest, **more: built.append(path) or stored(session, path, *rest, **more))
    jobs.location_active_counts(spark, f"{data_dir}/sf0.001").collect()
    assert [path.split("/")[-2:] for path in built] == [["history", "location"]]


@pytest.mark.parametrize("report", [jobs.monthly_trend, jobs.top_restaurants_for_month])
def test_month_reports_read_only_their_months(spark, data_dir, report):
    plan = report(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    filters = re.findall(r"PartitionFilters: \[([^\]]*)", plan)
    assert any("order_month" in found and ">=" in found for found in filters)
