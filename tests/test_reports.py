"""Tests for the outputs and idempotency of the reporting and cleaning jobs."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyfold.plans.epidemic.panels import epidemic_panel_load, panel_detail_export
from tallyfold.plans.epidemic.reports import (
    case_fatality_daily,
    epidemic_dashboard_export,
    epidemic_exploration_report,
    population_infected_daily,
)
from tallyfold.plans.epidemic.vaccination import (
    vaccination_rate_table,
    vaccination_rate_view,
)
from tallyfold.plans.housing.cleaning import (
    address_fill_merge,
    housing_clean,
    merge_filled_addresses,
)
from tallyfold.plans.housing.inspection import frequent_owner_addresses_approx
from tallyfold.plans.prices.polls import price_alert_flow, price_payload_parse
from tallyfold.plans.staff.salaries import salary_share_report
from tallyfold.sources.tables import Output
from tests.awkward_rows import awkward_tables, day
from tests.support import (
    assert_same_rows,
    records,
    run_sql,
    read_output_rows,
    to_sorted_tuples,
    write_input,
)


def read_column_in_file_order(table_dir: Path, column: str) -> list:
    return [
        value
        for file in sorted(table_dir.glob("*/*.parquet"))
        for value in pq.read_table(file)[column].to_pylist()
    ]


@pytest.mark.parametrize(
    "job",
    [
        epidemic_panel_load,
        epidemic_exploration_report,
        epidemic_dashboard_export,
        vaccination_rate_table,
        housing_clean,
        address_fill_merge,
        salary_share_report,
    ],
)
def test_rerun_overwrites_previous_output(spark, small_dir, awkward_dir, tmp_path, job):
    job(spark, small_dir, tmp_path)
    assert_same_rows(
        job(spark, awkward_dir, tmp_path).toArrow(), job(spark, awkward_dir)
    )


def test_unparseable_counts_preserve_raw_text(spark, awkward_dir, tmp_path):
    epidemic_panel_load(spark, awkward_dir, tmp_path)
    invalid_rows = read_output_rows(spark, tmp_path, "vaccinations_unreadable")
    raw_values = [
        (row["new_vaccinations"], row["total_vaccinations"]) for row in invalid_rows
    ]
    assert sorted(raw_values) == [
        (" 4 ", "n/a"),
        (" 4 ", "n/a"),
        ("-2500", ""),
        ("1234567890123", None),
    ]
    assert "1,250" in {
        row["new_deaths"]
        for row in read_output_rows(spark, tmp_path, "deaths_unreadable")
    }


def test_rankings_and_extracts_are_stored_in_descending_order(
    spark, small_dir, tmp_path
):
    epidemic_exploration_report(spark, small_dir, tmp_path)
    epidemic_dashboard_export(spark, small_dir, tmp_path)
    sort_columns = {
        "infection_ranking": "highest_infected_pct",
        "detail_death_ranking": "detail_deaths",
        "rollup_death_ranking": "rollup_deaths",
        "rollup": "deaths",
        "location": "pct",
        "daily": "pct",
    }
    for table, column in sort_columns.items():
        values = read_column_in_file_order(tmp_path / table, column)
        assert values and values == sorted(
            values, key=lambda value: (value is not None, value), reverse=True
        )


def test_exported_files_preserve_sort_order(spark, medium_dir, tmp_path):
    ranked_rows = sorted(
        records(panel_detail_export(spark, medium_dir, tmp_path)),
        key=lambda row: row["sort_rank"],
    )
    for column in ("location", "date"):
        assert read_column_in_file_order(tmp_path / "detail_rows", column) == [
            row[column] for row in ranked_rows
        ]


def test_same_day_rows_share_running_total(spark, tmp_path):
    write_input(
        tmp_path,
        "covid_deaths",
        [("C", "A", day(i), 10_000, 1, 1, "", "") for i in range(1, 5)],
    )
    doses = [(1, None), (2, "1222"), (3, "5"), (3, "7"), (4, None)]
    data_dir = write_input(
        tmp_path,
        "covid_vaccinations",
        [("C", "A", day(i), raw_count, None) for i, raw_count in doses],
    )
    view_rows = to_sorted_tuples(
        vaccination_rate_view(spark, data_dir, view="totals_view")
    )
    assert [row[-2:] for row in view_rows] == [(None, None), (1222, 12.22)] + [
        (1234, 12.34)
    ] * 3
    assert all(
        str(tmp_path) in file for file in spark.table("totals_view").inputFiles()
    )
    assert [
        row[-1] for row in to_sorted_tuples(vaccination_rate_table(spark, data_dir))
    ] == [None, 12, 12, 12, 12]


@pytest.mark.parametrize(
    "job",
    [
        case_fatality_daily,
        population_infected_daily,
        vaccination_rate_view,
        vaccination_rate_table,
    ],
)
def test_filters_by_location(spark, awkward_dir, job):
    expected = job(spark, awkward_dir).filter("location = 'Alda'").toArrow()
    assert_same_rows(job(spark, awkward_dir, location="Alda"), expected)


def test_deduplication_accounts_for_all_input_sales(spark, awkward_dir, tmp_path):
    retained_ids = {
        row["unique_id"] for row in records(housing_clean(spark, awkward_dir, tmp_path))
    }
    duplicates = {
        row["unique_id"]: row["first_id"]
        for row in read_output_rows(spark, tmp_path, "sales_duplicates")
    }
    assert duplicates == {3: 1, 70_000: -5, 2**62: -5, 9: 8, 12: 10}
    assert sorted([*retained_ids, *duplicates]) == sorted(
        row[0] for row in awkward_tables()["housing"]
    )


def test_address_merge_is_idempotent(spark, awkward_dir, tmp_path):
    address_fill_merge(spark, awkward_dir, tmp_path)
    sales_table = Output(spark, tmp_path).table("working_copy", keys=["unique_id"])
    assert (
        len(read_output_rows(spark, tmp_path, "working_copy"))
        == sales_table.read().count()
    )
    before_df = sales_table.read()
    merge_filled_addresses(sales_table)
    assert len(before_df.columns) == 9
    assert_same_rows(sales_table.read(), before_df)


def test_approx_owner_address_counts_are_within_tolerance(spark, medium_dir, empty_dir):
    count_sql = "SELECT owner_address, count(*) FROM housing WHERE owner_address IS NOT NULL GROUP BY ALL"
    exact_counts = dict(to_sorted_tuples(run_sql(count_sql, medium_dir)))
    approx_counts = dict(
        to_sorted_tuples(frequent_owner_addresses_approx(spark, medium_dir))
    )
    tolerance = 0.0025 * sum(exact_counts.values())
    assert {
        address for address, count in exact_counts.items() if count >= 2 * tolerance
    } <= approx_counts.keys()
    assert all(
        exact_counts[address] >= tolerance >= abs(exact_counts[address] - count)
        for address, count in approx_counts.items()
    )
    assert frequent_owner_addresses_approx(spark, empty_dir).count() == 0


def test_reruns_do_not_duplicate_alerts(spark, awkward_dir, tmp_path):
    price_alert_flow(spark, awkward_dir, tmp_path, coins=["a%s"])
    assert [row["message"] for row in read_output_rows(spark, tmp_path, "alerts")] == [
        "There has been a dip in a%s price"
    ]
    for _ in range(2):
        outcomes = [
            row["outcome"]
            for row in records(price_alert_flow(spark, awkward_dir, tmp_path))
        ]
    assert len(read_output_rows(spark, tmp_path, "alerts")) == outcomes.count("dip") > 1
    assert (
        len(read_output_rows(spark, tmp_path, "failed_polls"))
        == outcomes.count("failed")
        > 0
    )


def test_quarantined_responses_include_body_and_error_reason(
    spark, awkward_dir, tmp_path
):
    price_payload_parse(spark, awkward_dir, tmp_path)
    errors = {
        row["body"]: row["fault"]
        for row in read_output_rows(spark, tmp_path, "quarantine")
    }
    assert (errors["<html>"], errors['{"data":null}'], errors[""]) == (
        "malformed_body",
        "no_entries",
        "empty_body",
    )
