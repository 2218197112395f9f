"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from tallyfold.plans.classifiers.ensembles import pac_bayes_ensemble_train
from tallyfold.plans.epidemic.reports import (
    case_fatality_daily,
    global_totals_reconcile,
    negative_corrections,
)
from tallyfold.plans.epidemic.vaccination import vaccination_rate_view
from tallyfold.plans.housing.cleaning import housing_clean
from tallyfold.plans.housing.inspection import parcel_lookup
from tallyfold.plans.prices.dips import dip_sliding_windows
from tallyfold.plans.prices.polls import (
    validate_responses,
    filter_valid_responses,
    price_request_windows,
    extract_ticks,
)
from tallyfold.plans.solvers.traces import run_time_summary
from tallyfold.plans.staff.salaries import top_earners_ranked
from tallyfold.sources.inputs import read_input
from tallyfold.workspace import session_setting


def get_formatted_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize(
    ("job", "settings", "pushed"),
    [
        (parcel_lookup, {"parcel_id": "P1"}, "EqualTo(parcel_id,P1)"),
        (case_fatality_daily, {"location": "Alda"}, "EqualTo(location,Alda)"),
        (vaccination_rate_view, {"location": "Alda"}, "EqualTo(location,Alda)"),
        (negative_corrections, {}, "LessThan(new_cases,0.0)"),
    ],
)
def test_filters_are_pushed_down_to_every_scan(spark, small_dir, job, settings, pushed):
    filters = re.findall(
        r"PushedFilters: (.*)", get_formatted_plan(job(spark, small_dir, **settings))
    )
    assert filters and all(pushed in line for line in filters)


@pytest.mark.parametrize(
    ("job", "unread"),
    [
        (price_request_windows, "body"),
        (run_time_summary, "x"),
        (dip_sliding_windows, "received_at"),
    ],
)
def test_plan_prunes_unused_columns_and_has_no_python_udfs(
    spark, small_dir, job, unread
):
    plan = get_formatted_plan(job(spark, small_dir))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert f"{unread}:" not in read_schema and not re.search("Python|Arrow", plan)


def test_global_totals_share_one_scan(spark, small_dir):
    assert (
        get_formatted_plan(global_totals_reconcile(spark, small_dir)).count(
            "ReadSchema"
        )
        == 1
    )


def test_response_body_is_parsed_once(spark, small_dir):
    ticks_df = extract_ticks(
        filter_valid_responses(
            validate_responses(read_input(spark, small_dir, "price_polls"))
        )
    )
    assert get_formatted_plan(ticks_df).count("from_json") == 1


def test_group_maxima_use_broadcast_join_without_window_or_input_shuffle(
    spark, small_dir
):
    plan = get_formatted_plan(top_earners_ranked(spark, small_dir))
    assert (
        "Window" not in plan
        and "BroadcastHashJoin" in plan
        and plan.count("hashpartitioning") == 1
    )


@pytest.mark.usefixtures("large_table_plans")
def test_aggregate_above_broadcast_threshold_uses_salted_join(spark, small_dir):
    plan = get_formatted_plan(top_earners_ranked(spark, small_dir))
    assert "SortMergeJoin LeftSemi" in plan and "_salt" in plan


@pytest.mark.parametrize(
    ("job", "table", "most"),
    [(housing_clean, "housing", 3), (pac_bayes_ensemble_train, "radar_returns", 2)],
)
def test_input_scan_count_is_bounded(spark, small_dir, job, table, most):
    store = spark._jsparkSession.sharedState().statusStore()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    prior_executions = store.executionsList()
    last_execution_id = (
        prior_executions.last().executionId() if prior_executions.nonEmpty() else -1
    )
    # Disable AQE: it reports both the initial and final plans, which would double-count scans.
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        job(spark, small_dir).count()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = map(
        store.execution,
        range(last_execution_id + 1, store.executionsList().last().executionId() + 1),
    )
    plans = [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.nonEmpty()
    ]
    assert (
        0
        < sum(
            len(re.findall(rf"Location: .*/{table}\.parquet", plan)) for plan in plans
        )
        <= most
    )
