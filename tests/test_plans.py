"""Tests each plan against its SQL definition on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from stocklens.plans import PLANS, sql
from tests.support import PlanRecorder, assert_matches_sql, get_sample_dir

FORBIDDEN_PLAN_OPERATORS = (
    "Python",
    "InPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


@pytest.fixture(scope="module")
def checks(request, spark, huge, awkward_dir, empty_dir):
    """Run the selected checks concurrently, since a single check leaves most cores idle."""
    inputs = {
        "sample": (spark, get_sample_dir("sf0.001")),
        "awkward": (huge, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def check_plan(name: str, tables: str) -> None:
        session, data_dir = inputs[tables]
        result_df, plan = recorder.run(PLANS[name], session, data_dir)
        assert not [node for node in FORBIDDEN_PLAN_OPERATORS if node in plan]
        if name in sql.names():
            assert_matches_sql(result_df, sql.build_plan_sql(name), data_dir)
        else:
            assert bool(result_df.collect()) == (tables != "empty")

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with PlanRecorder() as recorder, ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (p["name"], p["tables"]): pool.submit(check_plan, **p)
            for p in selected_params
        }


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_plan_matches_sql_definition(checks, name, tables):
    checks[name, tables].result()


def test_every_sql_definition_has_a_plan():
    assert set(sql.names()) <= set(PLANS)
