"""Each single report step returns the same rows as its SQL statement in DuckDB, on the test tables and odd rows."""

from __future__ import annotations

import pytest

from dabba.operators.sql_definitions import STEPS
from dabba.plans import jobs, steps

from .conftest import duck_for, rows_equal


@pytest.mark.parametrize("name", sorted(STEPS))
def test_step_matches_sql(spark, sf001, name):
    df = getattr(steps, name)(spark, sf001)
    rel = duck_for(sf001).sql(STEPS[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    rows_equal([tuple(r) for r in df.collect()], rel.fetchall())


@pytest.mark.parametrize("job, column", [(jobs.monthly_buyers, "order_time"), (steps.filter_compare, "order_time"),
                                         (steps.filter_in_list, "utm_source")])
def test_filters_reach_the_scan(spark, sf001, capsys, job, column):
    job(spark, sf001).explain("formatted")
    assert any("PushedFilters" in line and f"({column}," in line for line in capsys.readouterr().out.splitlines())


@pytest.mark.parametrize("name", ["filter_null", "join_preaggregated", "join_existence_flag", "join_left_on_filter",
                                  "join_inequality_residual", "scalar_subquery_filter"])
def test_step_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(steps, name)(spark, odd)
    rows_equal([tuple(r) for r in df.collect()], duck_for(odd).sql(STEPS[name]).fetchall())


@pytest.mark.parametrize("job", [jobs.new_vs_repeat_buyers, jobs.user_cohort_retention, jobs.first_order_channel,
                                 jobs.repeat_order_gaps, jobs.gold_fee_audit, jobs.approx_monthly_buyers])
def test_sessions_meet_their_orders_before_the_users(spark, sf001, capsys, job):
    job(spark, sf001).explain("extended")
    assert "Join LeftSemi" not in capsys.readouterr().out.split("Optimized Logical Plan")[1]


def test_session_summary_does_not_sort_pageviews(spark, sf001, capsys):
    jobs.session_summary(spark, sf001).explain()
    assert "SortAggregate" not in capsys.readouterr().out
