"""Tests that streaming results match batch SQL over the full input, regardless of arrival order or restarts."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyfold.sources.tables import Output, Table
from tallyfold.streaming import runner
from tallyfold.streaming import sql as expected
from tallyfold.streaming.agents import episode_returns_stream, replay_memory_stream
from tallyfold.streaming.epidemic import (
    epidemic_totals_stream,
    vaccination_total_stream,
)
from tallyfold.streaming.housing import housing_dedup_stream
from tallyfold.streaming.prices import (
    dip_alert_stream,
    dip_closed_windows_stream,
    price_dip_monitor,
    price_history_upsert,
)
from tests.awkward_rows import awkward_tables, day
from tests.support import (
    assert_matches_sql,
    read_output_rows,
    to_sorted_tuples,
    write_input,
)

STREAM_CASES = [
    (epidemic_totals_stream, "covid_deaths", expected.EPIDEMIC_TOTALS),
    (vaccination_total_stream, "covid_vaccinations", expected.VACCINATION_DAY_TOTALS),
    (housing_dedup_stream, "housing", expected.DISTINCT_SALES),
    (price_dip_monitor, "price_polls", expected.MONITOR_DIP_CHECKS),
    (price_history_upsert, "price_polls", expected.PRICE_HISTORY),
    (dip_alert_stream, "price_ticks", expected.DIP_ALERTS),
    (episode_returns_stream, "grid_steps", expected.COMPLETE_EPISODE_RETURNS),
    (replay_memory_stream, "pole_transitions", expected.REPLAY_MEMORY),
]
parametrize_streams = pytest.mark.parametrize(
    ("job", "table", "sql"),
    STREAM_CASES,
    ids=[job.__name__ for job, *_ in STREAM_CASES],
)


def shuffle_and_split(data_dir: str, table: str, num_splits: int) -> list:
    rows = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return [
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(1).permutation(len(rows)), num_splits
        )
    ]


def write_static_deaths_input(
    source_dir: str, target_dir: Path, streamed_table: str
) -> None:
    if streamed_table != "covid_deaths":
        write_input(
            target_dir,
            "covid_deaths",
            *shuffle_and_split(source_dir, "covid_deaths", 1),
        )


@parametrize_streams
def test_out_of_order_input_matches_sql_across_runs(
    spark, small_dir, tmp_path, job, table, sql
):
    write_static_deaths_input(small_dir, tmp_path, table)
    first_batch, *remaining_batches = shuffle_and_split(small_dir, table, 3)
    job(spark, write_input(tmp_path, table, first_batch), tmp_path / "out")
    for batch in remaining_batches:
        write_input(tmp_path, table, batch)
    assert_matches_sql(
        job(spark, str(tmp_path), tmp_path / "out", files_per_batch=1), sql, tmp_path
    )
    assert_matches_sql(job(spark, str(tmp_path), tmp_path / "out"), sql, tmp_path)
    assert (
        sum(
            len(read_output_rows(spark, tmp_path / "out", table_dir.name))
            for table_dir in (tmp_path / "out").glob("[a-z]*")
        )
        > 0
    )


@parametrize_streams
@pytest.mark.usefixtures("large_table_plans", "daylight_saving_zone")
def test_recovers_from_failure_after_each_write(
    spark, awkward_dir, tmp_path, monkeypatch, job, table, sql
):
    write_static_deaths_input(awkward_dir, tmp_path, table)
    for batch in shuffle_and_split(awkward_dir, table, 2):
        write_input(tmp_path, table, batch)
    original_write = Table._write_version

    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Table, "_write_version", write_then_fail)
    failure_count = 0
    while True:
        try:
            result_df = job(spark, str(tmp_path), tmp_path / "out", files_per_batch=1)
            break
        except StreamingQueryException as error:
            failure_count += 1
            assert "stopped by the test" in str(error) and failure_count <= 4
    assert failure_count >= 2
    assert_matches_sql(result_df, sql, tmp_path)


@parametrize_streams
def test_empty_input_matches_sql(spark, empty_dir, job, table, sql):
    assert_matches_sql(job(spark, empty_dir), sql, empty_dir)


@pytest.mark.usefixtures("daylight_saving_zone")
def test_closed_windows_are_emitted_once_for_in_order_ticks(spark, small_dir, tmp_path):
    ticks = pq.read_table(Path(small_dir, "price_ticks.parquet")).sort_by("received_at")
    for batch in (ticks[:700], ticks[700:]):
        closed_windows_df = dip_closed_windows_stream(
            spark, write_input(tmp_path, "price_ticks", batch), tmp_path / "out"
        )
        assert_matches_sql(closed_windows_df, expected.CLOSED_DIP_WINDOWS, tmp_path)


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_backlog_split_by_coin_drops_no_ticks(
    spark, small_dir, tmp_path, files_per_batch
):
    ticks = pq.read_table(Path(small_dir, "price_ticks.parquet")).sort_by("coin")
    for indices in np.array_split(np.arange(len(ticks)), 4):
        write_input(tmp_path, "price_ticks", ticks.take(indices))
    closed_windows_df = dip_closed_windows_stream(
        spark, str(tmp_path), tmp_path / "out", files_per_batch=files_per_batch
    )
    assert_matches_sql(closed_windows_df, expected.CLOSED_DIP_WINDOWS, tmp_path)
    assert not read_output_rows(spark, tmp_path / "out", "refused_ticks")


def test_running_stream_records_late_tick_for_closed_window(
    spark, tmp_path, monkeypatch
):
    def make_tick(minute: int, price: float) -> tuple:
        return (
            "A",
            day(0) + timedelta(minutes=minute),
            price,
            day(0) + timedelta(minutes=minute),
        )

    pending_batches = [[make_tick(1, 1.0), make_tick(60, 5.0)]]
    sleep_durations = []

    def write_next_batch_or_raise(seconds: float) -> None:
        sleep_durations.append(seconds)
        write_input(tmp_path, "price_ticks", pending_batches.pop())

    monkeypatch.setattr(
        runner, "time", SimpleNamespace(sleep=write_next_batch_or_raise)
    )
    data_dir = write_input(
        tmp_path, "price_ticks", [make_tick(0, 5.0), make_tick(16, 5.0)]
    )
    with pytest.raises(IndexError):
        dip_closed_windows_stream(spark, data_dir, tmp_path / "out", every="5 minutes")
    min_prices = {
        row["window_start"] - day(0): row["bottom"]
        for row in read_output_rows(spark, tmp_path / "out", "closed_windows")
    }
    assert [min_prices[timedelta(minutes=start)] for start in (-10, -5, 0, 5)] == [
        5,
        1,
        1,
        5,
    ] and sleep_durations == [300, 300]
    assert [
        row["price"]
        for row in read_output_rows(spark, tmp_path / "out", "refused_ticks")
    ] == [1]


def test_stream_normalises_padded_column_names(spark, small_dir, tmp_path):
    (sales,) = shuffle_and_split(small_dir, "housing", 1)
    data_dir = write_input(
        tmp_path, "housing", sales.rename_columns({"unique_id": "Unique_ID "})
    )
    assert_matches_sql(
        housing_dedup_stream(spark, data_dir), expected.DISTINCT_SALES, small_dir
    )


def test_late_report_upserts_only_totals_on_or_after_its_date(spark, tmp_path):
    write_input(
        tmp_path,
        "covid_deaths",
        [
            ("C", location, day(i), 1, 1, 1, "", "")
            for location in "AB"
            for i in range(4)
        ],
    )
    on_time_reports = [
        ("C", location, day(i), "10", None) for location in "AB" for i in (0, 1, 3)
    ]
    for reports in (on_time_reports, [("C", "A", day(2), "5", None)]):
        totals_df = vaccination_total_stream(
            spark,
            write_input(tmp_path, "covid_vaccinations", reports),
            tmp_path / "out",
        )
    assert [row[3] for row in to_sorted_tuples(totals_df)] == [
        10,
        20,
        25,
        35,
        10,
        20,
        30,
    ]
    (upsert_dir,) = (tmp_path / "out" / "totals").glob("*-upsert-*")
    assert sorted(pq.read_table(upsert_dir)["date"].to_pylist()) == [day(2), day(3)]


def test_completed_episode_is_emitted_once_and_evicted_from_state(spark, tmp_path):
    steps = [
        (1, 0, step_no, False, 0, 0, -1.0, step_no == 20_000)
        for step_no in range(1, 20_003)
    ]
    expected_per_batch = [
        ([], 20_001),
        ([(1, 0, 20_000, -20_000.0)], 0),
        ([(1, 0, 20_000, -20_000.0)], 0),
    ]
    for batch, (expected_returns, expected_open_count) in zip(
        (steps[1:], steps[:1], steps), expected_per_batch
    ):
        result_df = episode_returns_stream(
            spark, write_input(tmp_path, "grid_steps", batch), tmp_path / "out"
        )
        open_steps = Output(spark, tmp_path / "out").table("open_steps")
        assert (to_sorted_tuples(result_df), open_steps.read().count()) == (
            expected_returns,
            expected_open_count,
        )


def test_full_replay_buffer_evicts_oldest_rows(spark, awkward_dir, tmp_path):
    for batch in shuffle_and_split(awkward_dir, "pole_transitions", 3):
        write_input(tmp_path, "pole_transitions", batch)
    buffer_df = replay_memory_stream(
        spark, str(tmp_path), capacity=50, warmup=6, files_per_batch=1
    )
    assert_matches_sql(
        buffer_df,
        expected.REPLAY_MEMORY.replace("<= 20000", "<= 50").replace("> 200", "> 6"),
        tmp_path,
    )


def test_invalid_responses_are_quarantined_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        data_dir = write_input(
            tmp_path, "price_polls", *shuffle_and_split(awkward_dir, "price_polls", 1)
        )
        dip_checks_df = price_dip_monitor(spark, data_dir, tmp_path / "out")
    quarantined = read_output_rows(spark, tmp_path / "out", "quarantine")
    assert dip_checks_df.count() + len(quarantined) == len(
        set(awkward_tables()["price_polls"])
    )
    expected_errors = {
        "timeout",
        "http_error",
        "empty_body",
        "malformed_body",
        "no_entries",
        "null_entry",
    }
    assert {row["fault"] for row in quarantined} == expected_errors
