"""Tests that verify quadratic training traces by replaying each gradient step."""

import numpy as np
import pytest
from tallyfold.learning.quadratic import solve_problems
from tallyfold.plans.solvers.quadratic import (
    quadratic_debiased_train,
    quadratic_method_comparison,
    quadratic_repeated_runs,
    quadratic_sgd_train,
    quadratic_visit_trace,
)
from tallyfold.results import create_df_from_rows
from tallyfold.sources.schemas import INPUT_SCHEMAS
from tallyfold.sources.tables import Output
from tests.awkward_rows import quadratic_terms
from tests.brute_force import read_rows
from tests.support import (
    assert_same_rows,
    group_rows,
    records,
    read_output_rows,
    to_sorted_tuples,
    write_input,
)


def read_problems(data_dir: str) -> dict[int, dict[int, tuple[np.ndarray, np.ndarray]]]:
    problems = group_rows(read_rows(data_dir, "quadratic_terms"), "problem_id")
    return {
        problem: {
            term["term_id"]: (np.reshape(term["a"], (20, 20)), np.array(term["q"]))
            for term in terms
        }
        for problem, terms in problems.items()
    }


def group_by_run(trace_df, *keys: str) -> dict:
    return group_rows(sorted(records(trace_df), key=lambda row: row["epoch"]), *keys)


def replay(
    run: list[dict], terms: dict, step_sizes: list[float], skipped: float = 0.5
) -> np.ndarray:
    """Check every iterate and return the debiased estimate, excluding the first `skipped` fraction of epochs."""
    x, start_iterates = np.zeros(20), []
    for row, step_size in zip(run, step_sizes, strict=True):
        start_iterates.append(x)
        hessian, drift = 0, 0
        for a, q in (terms[term_id] for term_id in row["visit_order"]):
            gradient = 2 * a @ x + q
            x = x - step_size * gradient
            hessian = hessian + 2 * a
            drift = drift + a @ gradient
        assert np.abs(row["iterate"] - x).max() < 1e-13
    burn_in = int(len(run) * skipped)
    return np.mean(start_iterates[burn_in:], axis=0) + np.mean(
        step_sizes[burn_in:]
    ) * np.linalg.solve(hessian, drift)


def check_visit_orders(method: str, run: list[dict], terms: dict) -> None:
    orders = [row["visit_order"] for row in run]
    assert all(len(order) == len(terms) for order in orders)
    assert all(set(order) == terms.keys() for order in orders) == (
        method != "sg" or len(terms) == 1
    )
    if method == "flipflop":
        assert orders[1::2] == [order[::-1] for order in orders[::2]]
    if len(terms) >= 10:
        assert len(set(map(tuple, orders))) > len(orders) / 2


def test_solves_problem_with_two_scalar_terms(spark):
    terms_df = create_df_from_rows(
        spark,
        [(1, 1, [1.0], [-2.0], 0.0), (2, 1, [1.0], [-6.0], 1.0)],
        INPUT_SCHEMAS["quadratic_terms"],
    )
    assert to_sorted_tuples(solve_problems(terms_df).select("x_opt", "minimum")) == [
        ([2.0], -7.0)
    ]


def test_constant_step_traces_match_replay(spark, awkward_dir):
    problems = read_problems(awkward_dir)
    runs = group_by_run(quadratic_sgd_train(spark, awkward_dir), "problem_id", "scheme")
    assert len(runs) == 3 * len(problems)
    for (problem, scheme), run in runs.items():
        check_visit_orders(scheme, run, problems[problem])
        replay(run, problems[problem], [0.0001] * 200)
        assert run[-1]["average"] == pytest.approx(
            np.mean([row["iterate"] for row in run], axis=0), abs=1e-13
        )


def test_debiased_traces_match_replay(spark, awkward_dir):
    problems = read_problems(awkward_dir)
    runs = group_by_run(quadratic_debiased_train(spark, awkward_dir), "problem_id")
    assert runs.keys() == problems.keys()
    for problem, run in runs.items():
        check_visit_orders("debiased", run, problems[problem])
        estimate = replay(
            run,
            problems[problem],
            [0.001 / (3 * epoch**0.75) for epoch in range(1, 101)],
        )
        assert [row["estimate"] for row in run] == [None] * 99 + [
            pytest.approx(estimate, abs=1e-13)
        ]


def with_visit_orders(runs: dict, visits_df) -> dict:
    """Add each epoch's ordered term IDs as `visit_order` to the rows from `group_by_run`, in place."""
    visits_by_epoch = group_rows(
        sorted(records(visits_df), key=lambda row: row["position"]),
        "problem_id",
        "method",
        "epoch",
    )
    for run_key, rows in runs.items():
        for row in rows:
            epoch_visits = visits_by_epoch[*run_key, row["epoch"]]
            assert [visit["position"] for visit in epoch_visits] == list(
                range(1, len(epoch_visits) + 1)
            )
            row["visit_order"] = [visit["term_id"] for visit in epoch_visits]
    return runs


def test_visit_trace_matches_replay(spark, awkward_dir):
    problems = read_problems(awkward_dir)
    trace_df = quadratic_visit_trace(spark, awkward_dir, epochs=30)
    runs = with_visit_orders(
        group_by_run(trace_df.filter("iterate IS NOT NULL"), "problem_id", "method"),
        trace_df,
    )
    step_sizes = [0.001 / (3 * epoch**0.75) for epoch in range(1, 31)]
    assert len(runs) == 4 * len(problems)
    for (problem, method), run in runs.items():
        check_visit_orders(method, run, problems[problem])
        debiased = replay(run, problems[problem], step_sizes, skipped=0)
        expected = (
            debiased
            if method == "debiased"
            else np.mean([row["iterate"] for row in run], axis=0)
        )
        assert run[-1]["estimate"] == pytest.approx(expected, abs=1e-13)
        assert {row["position"] for row in run} == {len(problems[problem])}
        assert [row["step_size"] for row in run] == pytest.approx(step_sizes)


@pytest.mark.parametrize(
    "job", [quadratic_visit_trace, quadratic_sgd_train, quadratic_debiased_train]
)
def test_small_problem_plans_do_not_shuffle_by_epoch(
    spark, awkward_dir, monkeypatch, capsys, job
):
    original_replace = Output.replace

    def explain_and_replace(output, name, df):
        if name == "trace":
            df.explain()
        return original_replace(output, name, df)

    monkeypatch.setattr(Output, "replace", explain_and_replace)
    assert job(spark, awkward_dir, epochs=2).count() > 0
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert shuffles and not any("epoch" in line for line in shuffles)


def test_all_methods_converge_to_minimiser(spark, medium_dir):
    problems = read_problems(medium_dir)
    runs = group_by_run(
        quadratic_method_comparison(spark, medium_dir), "problem_id", "method"
    )
    assert len(runs) == 4 * len(problems)
    for (problem, _), run in runs.items():
        a, q = (sum(coefficients) for coefficients in zip(*problems[problem].values()))
        x_opt = np.linalg.solve(2 * a, -q)
        for row in (run[0], run[57], run[199]):
            x = np.array(row["estimate"])
            gap = x @ a @ x + q @ x - (x_opt @ a @ x_opt + q @ x_opt)
            expected_db = 20 * np.log10(np.linalg.norm(x - x_opt)), 10 * np.log10(gap)
            assert (row["distance_db"], row["gap_db"]) == pytest.approx(
                expected_db, abs=1e-6
            )
        assert (
            len(problems[problem]) < 10
            or run[199]["distance_db"] < run[1]["distance_db"] - 10
        )


def test_repeated_runs_match_sequential_reference(spark, awkward_dir, tmp_path):
    histograms_df = quadratic_repeated_runs(spark, awkward_dir, tmp_path, step=1e-4)
    bins = group_rows(records(histograms_df), "problem_id", "metric", "method")
    assert len(bins) == 16 and all(
        sum(row["n_runs"] for row in rows) == 8 for rows in bins.values()
    )

    terms = list(read_problems(awkward_dir)[2].values())
    rng = np.random.default_rng(0)
    iterates = [np.zeros(20)]
    for _ in range(200):
        x = iterates[-1]
        for a, q in (terms[index] for index in rng.permutation(len(terms))):
            x = x - 1e-4 * (2 * a @ x + q)
        iterates.append(x)
    a, q = (sum(coefficients) for coefficients in zip(*terms))
    error = np.mean(iterates[1:], axis=0) - np.linalg.solve(2 * a, -q)
    assert bins[2, "sq_distance", "rr"][0]["group_mean"] == pytest.approx(
        error @ error, rel=0.3
    )

    final_rows = group_rows(
        read_output_rows(spark, tmp_path, "runs"), "problem_id", "method", "epoch"
    )[2, "rr", 200]
    (mean_row,) = group_rows(
        read_output_rows(spark, tmp_path, "mean_curves"),
        "problem_id",
        "method",
        "epoch",
    )[2, "rr", 200]
    assert len({row["sq_distance"] for row in final_rows}) == 8
    assert mean_row["mean_distance_db"] == pytest.approx(
        np.mean([10 * np.log10(row["sq_distance"]) for row in final_rows])
    )


def test_result_is_independent_of_row_order(spark, awkward_dir, tmp_path):
    rows = [
        tuple(row.values())
        for row in reversed(read_rows(awkward_dir, "quadratic_terms"))
    ]
    data_dirs = awkward_dir, write_input(tmp_path, "quadratic_terms", rows)
    assert_same_rows(
        *(
            quadratic_method_comparison(spark, data_dir, epochs=5)
            for data_dir in data_dirs
        )
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert quadratic_method_comparison(spark, empty_dir).count() == 0
