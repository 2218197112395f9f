"""Tests for train/test splits and single SVMs: optimality, agreement between the two solvers, and test accuracy."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyfold.learning import kernel_svm
from tallyfold.learning.examples import read_examples
from tallyfold.learning.kernel_svm import KernelSvmTrainer, ModelConfig
from tallyfold.learning.lbfgs import minimise_batch
from tallyfold.learning.rbf import (
    Points,
    RbfClassifier,
    pack_classifiers,
    unpack_classifiers,
)
from tallyfold.learning.small_svm import fit_small_svms
from tallyfold.plans.classifiers.preparation import (
    ingest_csv_examples,
    load_csv_examples,
    train_test_split,
)
from tallyfold.plans.classifiers.selection import rbf_svm_fit, svm_model_selection
from tallyfold.workspace import session_setting
from tests.brute_force import read_rows, svm_scores, read_valid_examples
from tests.support import (
    assert_proportion,
    group_rows,
    records,
    read_output_rows,
    to_sorted_tuples,
    write_examples,
    write_input,
)


def test_csv_examples_are_loaded_exactly(spark, tmp_path):
    features = (np.arange(34) / 7).tolist()
    (tmp_path / "csv").mkdir()
    lines = (
        ",".join(map(str, [record_id, *features, label]))
        for record_id, label in enumerate(["g", "g ", ""])
    )
    (tmp_path / "csv" / "a.csv").write_text("\n".join(lines))
    loaded_df = ingest_csv_examples(spark, str(tmp_path / "csv"), tmp_path)
    assert to_sorted_tuples(loaded_df) == [
        (0, True, features, 1),
        (1, True, features, -1),
        (2, False, None, None),
    ]
    assert [row["fault"] for row in read_output_rows(spark, tmp_path, "rejected")] == [
        "no_label"
    ]


def test_csv_without_ids_gets_sequential_ids_regardless_of_partitioning(
    spark, tmp_path
):
    # The last three records are synthetic and intentionally malformed.
    lines = [f"{value},0.5,yes" for value in (0, 0, *range(300))] + [
        '1,2,"no, never"',
        "1,yes",
        "x,2,yes",
        "1,2,",
    ]
    (tmp_path / "csv").mkdir()
    for name, file_lines in (("a", lines[:100]), ("b", lines[100:])):
        (tmp_path / "csv" / f"{name}.csv").write_text("\n\n".join(file_lines))
    expected = [(2, True, [float(value), 0.5], 1) for value in (0, 0, *range(300))]
    expected += [(2, True, [1.0, 2.0], -1), *[(2, False, None, None)] * 3]
    for max_partition_bytes in ("128m", "500"):
        with session_setting(
            spark, "spark.sql.files.maxPartitionBytes", max_partition_bytes
        ):
            loaded_df = load_csv_examples(spark, str(tmp_path / "csv"), tmp_path, "yes")
        assert to_sorted_tuples(loaded_df) == [
            (record_id, *record) for record_id, record in enumerate(expected)
        ]
    assert {row["raw"] for row in read_output_rows(spark, tmp_path, "rejected")} == set(
        lines[-3:]
    )


def test_split_is_exact_unbiased_and_independent_of_file_layout(
    spark, medium_dir, tmp_path
):
    split_rows = to_sorted_tuples(train_test_split(spark, medium_dir, tmp_path))
    is_train = [row[3] for row in split_rows]
    assert (
        sum(is_train)
        == split_rows[0][2]
        == round(len(split_rows) * 200 / 351)
        == len(read_output_rows(spark, tmp_path, "train"))
    )
    for quarter in np.array_split(is_train, 4):
        assert_proportion(quarter, 200 / 351)

    reversed_rows = [
        tuple(row.values()) for row in reversed(read_rows(medium_dir, "radar_returns"))
    ]
    for start in range(3):
        write_input(tmp_path, "radar_returns", reversed_rows[start::3])
    assert len(split_rows) == len(reversed_rows)
    assert to_sorted_tuples(train_test_split(spark, str(tmp_path))) == split_rows
    assert to_sorted_tuples(train_test_split(spark, medium_dir, seed=1)) != split_rows


@pytest.mark.parametrize("cost", [0.1, 1.0, 50.0])
def test_small_svms_satisfy_optimality_conditions(medium_dir, cost):
    _, features, y = read_valid_examples(medium_dir)
    features = features[:1400].reshape(40, 35, 34)
    y = y[:1400].reshape(40, 35)
    features[:, 1] = features[:, 0]
    gammas = np.resize(0.5 * 10.0 ** np.arange(-4, 5, 2), 40)
    for svm, rows, labels in zip(
        fit_small_svms(features, y, gammas, cost), features, y
    ):
        assert abs(svm.coefs.sum()) < 1e-9 and np.abs(svm.coefs).max() <= cost + 1e-9
        squared_norm = svm.coefs @ (svm_scores(svm._asdict(), svm.vectors) - svm.bias)
        primal = (
            squared_norm / 2
            + cost * (1 - labels * svm_scores(svm._asdict(), rows)).clip(min=0).sum()
        )
        assert primal == pytest.approx(
            np.abs(svm.coefs).sum() - squared_norm / 2, rel=1e-3
        )


def test_single_class_subsample_gives_constant_classifier():
    features = np.random.default_rng(0).normal(size=(3, 4, 34))
    fitted = fit_small_svms(
        features, np.array([[-1] * 4, [1, -1] * 2, [1] * 4]), np.ones(3), 1.0
    )
    for classifiers in (fitted, fitted[::2]):
        first, *_, last = unpack_classifiers(pack_classifiers(classifiers))
        assert [set(svm.predictions(Points(features[1]))) for svm in (first, last)] == [
            {-1},
            {1},
        ]


@pytest.mark.parametrize("gamma", [1e-4, 1e-2, 0.3, 100.0, 1e4, 1e9])
@pytest.mark.parametrize("bias", [0.0, -0.02, 0.9])
def test_bound_based_pruning_preserves_predictions(gamma, bias):
    rng = np.random.default_rng(3)
    features = rng.normal(0, 0.4, (5_000, 34))
    svm = RbfClassifier(gamma, bias, np.tile([1.0, -1.0], 10), features[:20])
    assert (
        svm.predictions(Points(features)) == np.sign(svm.scores(Points(features)))
    ).all()
    if gamma <= 100:
        assert svm.scores(Points(features)) == pytest.approx(
            svm_scores(svm._asdict(), features), abs=1e-10
        )


@pytest.mark.parametrize("gamma", [0.005, 100.0, 1e4])
@pytest.mark.parametrize("bias", [-0.4, 0.4])
def test_extreme_gammas_skip_kernel_evaluation_for_most_points(
    monkeypatch, gamma, bias
):
    features = np.random.default_rng(3).normal(0, 0.4, (5_000, 34))
    svm = RbfClassifier(gamma, bias, np.tile([1.0, -1.0], 10), features[:20])
    expected = np.sign(svm.scores(Points(features)))
    score_fn = RbfClassifier.scores
    scored_counts = []
    monkeypatch.setattr(
        Points, "bound_sums", lambda *_: pytest.fail("every kernel value was bounded")
    )
    monkeypatch.setattr(
        RbfClassifier,
        "scores",
        lambda self, points: scored_counts.append(len(points))
        or score_fn(self, points),
    )
    assert (svm.predictions(Points(features)) == expected).all() and sum(
        scored_counts
    ) < 250


@given(
    st.integers(0, 1000),
    st.floats(-5, 6),
    st.floats(-3, 2),
    st.floats(-4, 0),
    st.sampled_from([1, 3, 34]),
)
def test_predictions_match_score_signs(
    seed, log_gamma, log_offset, log_bias, n_features
):
    rng = np.random.default_rng(seed)
    points = Points(10**log_offset + rng.normal(0, 0.5, (300, n_features)))
    svm = RbfClassifier(
        10**log_gamma,
        rng.normal(0, 10**log_bias),
        np.tile([1.0, -1.0], 5),
        points.features[:10],
    )
    assert (svm.predictions(points) == np.sign(svm.scores(points))).all()


@given(st.integers(0, 1000), st.floats(-5, 5), st.floats(-3, 2), st.floats(-4, 0))
def test_kernel_sums_lie_within_their_bounds(seed, log_gamma, log_offset, log_std):
    rng = np.random.default_rng(seed)
    points = Points(10**log_offset + rng.normal(0, 10**log_std, (200, 34)))
    svm = RbfClassifier(10**log_gamma, 0.0, rng.uniform(size=30), points.features[:30])
    lower, upper = points.bound_sums(
        svm, svm.coefs[None], svm.gamma * (2 * points.radius) ** 2
    )
    exact = svm_scores(svm._asdict(), points.features)
    assert (lower <= exact).all() and (exact <= upper).all()


def test_minimise_batch_converges_with_mixed_condition_numbers():
    rng = np.random.default_rng(0)
    curvatures = 10 ** (rng.uniform(-1, 1, (3, 8)) * [[0], [1], [2]])
    minimisers = rng.normal(size=(3, 8))

    def objective(active, points):
        offsets = points - minimisers[active]
        return (
            1 + (curvatures[active] * offsets**2).sum(axis=1) / 2,
            curvatures[active] * offsets,
        )

    assert not minimise_batch(
        objective, np.zeros((3, 8)), np.ones((3, 8)), tolerance=1e-14, max_passes=3
    )[1].any()
    solutions, converged = minimise_batch(
        objective, np.zeros((3, 8)), np.ones((3, 8)), tolerance=1e-14, max_passes=200
    )
    assert solutions == pytest.approx(minimisers, abs=1e-4) and converged.all()


def test_distributed_fit_matches_exact_solver(spark, medium_dir, tmp_path):
    _, features, y = read_valid_examples(medium_dir)
    (exact_svm,) = fit_small_svms(
        features[None, :600], y[None, :600], np.array([0.2]), 1.0
    )
    train = read_examples(spark, write_examples(tmp_path, features[:600], y[:600]))
    config = ModelConfig(0.2, 1.0)
    with KernelSvmTrainer(train, 600, [0.2], seed=1) as trainer:
        approx_svm = trainer.classifier(config, trainer.fit([config]).weights[0])
    test_points = Points(features[600:])
    assert (
        np.mean(
            approx_svm.predictions(test_points) == exact_svm.predictions(test_points)
        )
        > 0.97
    )


def test_kernel_values_are_skipped_for_rows_far_from_all_landmarks():
    features = np.random.default_rng(0).normal(size=(500, 34))
    points = Points(features)
    labels_and_folds = np.column_stack([np.arange(500), -np.arange(500)])
    ((kernel, y, fold),) = kernel_svm._iter_kernel_tiles(
        points, labels_and_folds, 100.0, features[40:50], -60
    )
    assert kernel == pytest.approx(np.eye(10)) and y[:10].tolist() == list(
        range(40, 50)
    )
    assert sorted(y) == list(range(500)) and (fold == -y).all()


def test_dropping_negligible_kernel_values_does_not_change_fit(
    spark, tmp_path, monkeypatch
):
    features = np.random.default_rng(0).normal(size=(400, 3))
    scores = []
    train = read_examples(
        spark, write_examples(tmp_path, features, features[:, 0] + 0.3), n_features=3
    )
    for exponent in (kernel_svm._VANISHING_EXPONENT, -np.inf):
        monkeypatch.setattr(kernel_svm, "_VANISHING_EXPONENT", exponent)
        with KernelSvmTrainer(train, 400, [100.0], seed=1, landmarks=30) as trainer:
            config = ModelConfig(100.0, 1.0)
            scores.append(
                trainer.classifier(config, trainer.fit([config]).weights[0]).scores(
                    Points(features)
                )
            )
    assert scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_rbf_svm_fit_generalises_without_test_set_leakage(spark, medium_dir, tmp_path):
    _, features, y = read_valid_examples(medium_dir)
    scored_rows = to_sorted_tuples(
        rbf_svm_fit(spark, write_examples(tmp_path / "a", features, y), tmp_path / "a")
    )
    _, _, is_train, scores, predictions = map(np.array, zip(*scored_rows))
    (model,) = read_output_rows(spark, tmp_path / "a", "model")
    assert model["converged"] and scores == pytest.approx(
        svm_scores(model["svm"], features), abs=1e-9
    )
    assert (
        len(set(zip(map(tuple, features), scores)))
        == len(set(map(tuple, features)))
        < len(y)
    )
    assert np.mean((predictions != y)[~is_train]) < np.mean(y < 0) / 3

    features[~is_train], y[~is_train] = 0, 1
    rbf_svm_fit(spark, write_examples(tmp_path / "b", features, y), tmp_path / "b")
    assert read_output_rows(spark, tmp_path / "b", "model") == [model]


def test_grid_search_selects_lowest_cv_error(spark, medium_dir, tmp_path):
    _, _, y = read_valid_examples(medium_dir)
    grid = records(svm_model_selection(spark, medium_dir, tmp_path))
    (chosen,) = group_rows(grid, "chosen")[True]
    assert len(group_rows(grid, "cost", "gamma")) == 35
    assert chosen["cv_error"] == min(candidate["cv_error"] for candidate in grid)
    assert [candidate for candidate in grid if candidate["test_loss"] is not None] == [
        chosen
    ]
    assert chosen["test_loss"] < np.mean(y < 0) / 3 and chosen["n_train"] + chosen[
        "n_test"
    ] == len(y)
    assert (
        read_output_rows(spark, tmp_path, "model")[0]["svm"]["gamma"] == chosen["gamma"]
    )
    assert read_output_rows(spark, tmp_path, "timing")[0]["seconds"] > 0


def test_fit_reports_non_convergence_at_max_passes(spark, small_dir, tmp_path):
    svm_model_selection(
        spark,
        small_dir,
        tmp_path,
        cost_exponents=[1],
        gamma_exponents=[0],
        max_passes=3,
    )
    fits = read_output_rows(spark, tmp_path, "model") + read_output_rows(
        spark, tmp_path, "fold_fits"
    )
    assert [fit["converged"] for fit in fits] == [False] * 6


def test_cross_validation_has_no_leakage_and_is_reproducible(spark, tmp_path):
    rng = np.random.default_rng(0)
    noise_dir = write_examples(
        tmp_path, rng.uniform(-1, 1, (300, 34)), rng.choice([-1, 1], 300)
    )
    first, second = (
        records(
            svm_model_selection(
                spark, noise_dir, cost_exponents=[1], gamma_exponents=[1]
            )
        )
        for _ in "12"
    )
    assert first == second and first[0]["cv_error"] > 0.35


def test_handles_single_class_and_empty_input(spark, empty_dir, tmp_path):
    single_class_dir = write_examples(tmp_path, np.eye(3, 34), [-1] * 3)
    assert [
        row["prediction"] for row in records(rbf_svm_fit(spark, single_class_dir))
    ] == [-1] * 3
    assert svm_model_selection(spark, single_class_dir).count() == 0
    assert (
        svm_model_selection(spark, empty_dir).count()
        == rbf_svm_fit(spark, empty_dir).count()
        == 0
    )
