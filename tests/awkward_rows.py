"""Small input tables that cover edge cases. All names, addresses and malformed strings are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache
from itertools import pairwise

import numpy as np

NAN, INFINITY = float("nan"), float("inf")
# Daylight saving time skips this hour in some time zones.
DST_TRANSITION = datetime(2024, 3, 10, 2, 0)


def day(offset: int) -> datetime:
    return datetime(2021, 1, 1) + timedelta(days=offset)


def timestamp_at_minute(offset: float) -> datetime:
    return DST_TRANSITION + timedelta(minutes=offset)


def _make_death_rows() -> list[tuple]:
    raw_counts = [
        "12.0",
        " 12 ",
        "12*",
        "1,250",
        "n/a",
        "",
        "-3",
        "1234567890",
        "+4",
        "7\n",
        "\t7",
        "١٢",
        "007",
        "1.00",
    ]
    return [
        *(
            ("North", "Alda", day(i), 10_000.0, 100.5 + i, 1.0, text, text)
            for i, text in enumerate(raw_counts)
        ),
        ("North", "Alda", day(2), 10_000.5, 100.5, -4.0, "9", "1"),
        ("North", "Alda", day(400), 9_000.0, 110.0, -2.0, "100", None),
        ("North", "Alda ", day(1), 0.0, 0.0, None, "100", "0"),
        ("", "ALDA", None, None, None, None, None, None),
        ("", "ALDA", None, None, None, None, None, None),
        ("South", None, day(1), 1e-9, 1e12, -1.0, "999999999", "999999999"),
        ("South", None, day(2), -50.0, 7.0, 2.0, "999999999", "999999999"),
        ("South", "World", day(1), 5.0, 1.0, 1.0, "1", "999999999"),
        (None, "World", day(1), 8e9, 5e6, 40.0, "90000", "12"),
        (None, "World", day(2), 7e9, 5e6, 0.0, "100000", "n/a"),
        (None, "European Union", day(1), 4e8, None, None, None, "3"),
        (None, "North", day(1), 0.0, 3.0, 3.0, "2", "2"),
        (None, None, day(1), 10.0, 3.0, 3.0, "2", "2"),
    ]


def _make_vaccination_rows() -> list[tuple]:
    return [
        ("North", "Alda", day(0), None, None),
        ("North", "Alda", day(1), "1234", "1234.0"),
        ("North", "Alda", day(2), " 4 ", "n/a"),
        ("North", "Alda", day(2), " 4 ", "n/a"),
        (None, "Alda", day(3), "-2500", ""),
        ("North", "Alda", day(4), "1234567890123", None),
        ("North", "Alda", day(50), "77", None),
        ("North", "Alda", day(400), "999999999999", "1"),
        ("", "Alda ", day(1), "5", "5"),
        ("", "ALDA", None, "5", "5"),
        ("South", None, day(1), "5", "5"),
        (None, "World", day(2), "5000000000", "5000000000"),
    ]


def _make_housing_rows() -> list[tuple]:
    addresses = [
        "1 ST. ANN RD, OAK, QV",
        "OAK, QV",
        "a,b,c,d,e",
        "a,,c",
        ",,,",
        "",
        None,
        "Zoë Lane,ÉLAN,QV",
        "QV.",
    ]
    return [
        *(
            (100 + i, f"P{i}", address, day(i), 1.0, "D", "y", address)
            for i, address in enumerate(addresses)
        ),
        (
            3,
            "A",
            "2 ELM ST, OAK, QV",
            timestamp_at_minute(30),
            5.0,
            "D1",
            "Y",
            "9 ELM ST, OAK, QV",
        ),
        (1, "A", None, timestamp_at_minute(30), 5.0, "D1", "N", "9 ELM ST, OAK, QV"),
        (
            4,
            "A",
            "2 Elm St",
            timestamp_at_minute(30),
            5.0,
            "D1",
            "N ",
            "8 ELM ST, OAK, QV",
        ),
        (-5, "B", None, None, None, None, None, None),
        (2**62, "B", None, None, None, None, "Yes", None),
        (70_000, "B", None, None, None, None, "", None),
        (8, "C", "", day(1), 0.0, "D2", "No", ""),
        (9, "C", None, day(1), -0.0, "D2", "No", ""),
        (10, None, None, day(1), 7.0, "D3", "No", None),
        (11, None, "5 BAY RD,", day(1), 7.0, "D3", "No", None),
        (12, None, None, day(1), 7.0, "D3", "No", None),
        (13, "00000 00 0 000.00", "x" * 3000 + ",y", day(1), 7.0, "D4", "No", None),
    ]


def _make_employee_rows() -> list[tuple]:
    salaries_by_department = {
        "A1": [1000, 1500, None],
        "B2": [1800, 1800],
        "b2": [None, None],
        "B2 ": [0, 0],
        "C3": [10**18 - 1, 10**18 - 1, -5],
        None: [5, 7, 7],
    }
    return [
        ("Kim", None, department, None if salary is None else Decimal(salary))
        for department, salaries in salaries_by_department.items()
        for salary in salaries
    ]


def _make_poll_rows() -> list[tuple]:
    valid_entries = [
        "[[1,100],[2,90]]",
        "[[1,89],[2,100]]",
        "[]",
        "[[],[3],[4,null],[null,5],[5,6,7],[6.9,1],[6,2]]",
    ]
    valid_entries += [
        "[[-0.5,1],[253402300800000,2],[253402300799999,3],[1e30,4]]",
        "[[1,0],[2,0]]",
        " [ [ 7 ,\n 1e2 ] ] ",
    ]
    invalid_entries = [
        '[[1,"2"]]',
        "[[1,2],null]",
        "[[1,2],3]",
        "[[1,true]]",
        "{}",
        "null",
        "[[1,[2]]]",
    ]
    bodies = [
        f'{{"result":"ok","data":{{"symbol":"X","entries":{entries}}}}}'
        for entries in valid_entries + invalid_entries
    ]
    valid_body = bodies[1]
    bodies += [
        None,
        "",
        "null",
        "<html>",
        valid_body[:-1],
        f"{valid_body} x",
        f"{valid_body},{valid_body}",
        f"[{valid_body}]",
        f"{valid_body}]}}",
    ]
    bodies += [valid_body.replace('"', "'"), '{"data":null}']
    return [
        *(
            ("A B", timestamp_at_minute(5 * i + 0.25), 1, 200, body)
            for i, body in enumerate(bodies)
        ),
        ("a%s", timestamp_at_minute(1), 1, None, None),
        ("a%s", timestamp_at_minute(1), 2, 503, valid_body),
        ("a%s", timestamp_at_minute(1), 3, 200, valid_body),
        ("a%s", timestamp_at_minute(1), 3, 200, valid_body),
        ("a%s", timestamp_at_minute(1), 4, 200, bodies[0]),
        ("Z", timestamp_at_minute(1), 1, 200, bodies[2]),
        ("Z", timestamp_at_minute(1), 2, 200, valid_body),
    ]


def _make_tick_rows() -> list[tuple]:
    ticks = [
        (0, 100, 0),
        (5, 90, 5),
        (14.99, 95, 15),
        (15, 80, 25),
        (20, 70, 30.01),
        (21, NAN, 21),
        (22, INFINITY, 22),
    ]
    ticks += [
        (23, None, 23),
        (60, 0, 60),
        (61, 0, 59),
        (90, -1, 90),
        (91, 2, 91),
        (200, 1, 200),
    ]
    return [
        *(
            (
                "A",
                timestamp_at_minute(event_minute),
                price,
                timestamp_at_minute(received_minute),
            )
            for event_minute, price, received_minute in ticks + ticks[:3]
        ),
        ("a", None, 1.0, timestamp_at_minute(0)),
        (
            "a",
            datetime(1969, 12, 31, 23, 58, 0, 500),
            1.0,
            datetime(1969, 12, 31, 23, 59),
        ),
        ("a", datetime(1970, 1, 1), 2.0, datetime(1970, 1, 1)),
    ]


def _make_radar_rows(rng: np.random.Generator) -> list[tuple]:
    vectors = (rng.uniform(-1, 1, (90, 34)) * np.tile([[0.3], [1.0]], (45, 1))).tolist()
    rows = [(vector, "gb"[i % 2]) for i, vector in enumerate(vectors)]
    rows += [
        (vectors[0], label) for label in ("g", "b", "G", "g ", "?", "", None, 'a,"b"')
    ]
    invalid_vectors = [None, [], vectors[1][:33], [*vectors[1], 0.0]]
    invalid_vectors += [
        [*vectors[1][:33], value] for value in (None, NAN, INFINITY, -INFINITY)
    ]
    rows += [(vector, "g") for vector in invalid_vectors]
    return [((i - 20) * 2**40, *row) for i, row in enumerate(rows)]


def quadratic_terms(
    rng: np.random.Generator, term_counts: dict[int, int]
) -> list[tuple]:
    """Generate `term_counts[problem]` random positive definite terms per problem, plus a duplicate of the last term."""
    terms = []
    for problem, count in term_counts.items():
        for _ in range(count):
            factor = rng.uniform(-40, 40, (20, 20))
            matrix = factor @ factor.T / 20 + 5 * np.eye(20)
            terms.append(
                (
                    problem,
                    matrix.ravel().tolist(),
                    rng.uniform(-40, 40, 20).tolist(),
                    rng.random(),
                )
            )
    return [(7 * i - 9, *term) for i, term in enumerate([*terms, terms[-1]])]


def _make_trace_rows(rng: np.random.Generator) -> list[tuple]:
    runs = [
        (1, 2, "rr", "constant", 0.001, [1, 2, 4, 5, 4095, 4096, 9000]),
        (2, 2, "rr", "constant", 0.002, [1, 2, 3]),
        (3, 2, "rr", "constant", 0.002, [2, 3]),
        (4, -1, "sg", "decay", 0.003, [1]),
        (5, 404, "sg", "decay", 0.003, [1, 2]),
    ]
    rows = [
        (
            run,
            epoch,
            problem,
            method,
            schedule,
            step_size,
            rng.normal(0, 0.1, 20).tolist(),
            epoch % 2 or None,
        )
        for run, problem, method, schedule, step_size, epochs in runs
        for epoch in epochs
    ]
    return [
        *rows,
        *rows[:4],
        (2, 9, 2, "rr", "constant", 0.002, None, 0.5),
        (6, 1, 2, "sg", "decay", 1.0, None, None),
    ]


def _make_grid_step_rows(rng: np.random.Generator) -> list[tuple]:
    episodes = [
        (1, 0, False, range(1, 60), {59}),
        (1, 1, True, range(1, 5), {4}),
        (1, 2, False, [1, 2, 4, 5], {5}),
        (1, 5000, False, range(1, 9), {3, 8}),
        (1, 5001, True, range(1, 4), set()),
        (1, 5002, False, range(16_380, 16_390), set()),
        (-2, 0, True, range(1, 3), {2}),
        (3, 7, False, [1], set()),
        (4, 0, False, [1], {1}),
        (4, 1, False, range(1, 40), {39}),
    ]
    rewards = [-1.0, -1.0, -100.0, 2.5, None]
    rows = [
        (
            agent,
            episode,
            step,
            is_test,
            *rng.integers(4, size=2).tolist(),
            rewards[rng.integers(5)],
            step in terminal_steps,
        )
        for agent, episode, is_test, steps, terminal_steps in episodes
        for step in steps
    ]
    return [*rows, *rows[::5]]


def _make_pole_transition_rows(rng: np.random.Generator) -> list[tuple]:
    def sample_observation() -> list[float] | None:
        return rng.normal(0, 0.3, 4).tolist() if rng.random() > 0.05 else None

    episodes = [
        (1, 0, False, 150),
        (1, 1, True, 4),
        (1, 9000, False, 160),
        (-2, 0, False, 6),
        (3, 0, True, 3),
    ]
    rows = [
        (
            agent,
            episode,
            step,
            is_test,
            sample_observation(),
            int(rng.integers(2)),
            1.0,
            sample_observation(),
            step == length,
        )
        for agent, episode, is_test, length in episodes
        for step in range(1, length + 1)
        if step % 37
    ]
    return [*rows, *rows[::9]]


def _make_saved_model_rows(rng: np.random.Generator) -> list[tuple]:
    def make_classifier(gamma: float, bias: float, scale: float = 1) -> dict:
        vectors = rng.uniform(-0.3, 0.3, (3, 34)).tolist()
        return {
            "gamma": gamma,
            "bias": bias,
            "coefs": [2.0 * scale, scale, -0.5 * scale],
            "vectors": vectors,
        }

    def make_network() -> list[dict]:
        return [
            {
                "weights": rng.normal(0, 0.1, (units, inputs)).tolist(),
                "bias": rng.normal(0, 0.1, units).tolist(),
            }
            for inputs, units in pairwise((4, 128, 128, 2))
        ]

    shared_svm = make_classifier(0.2, -0.6)
    classifiers = {
        "b": shared_svm,
        "Z": shared_svm,
        "é": make_classifier(0.1, -1.0),
        "narrow": make_classifier(30, 0.2),
    }
    classifiers["undecided"] = make_classifier(1, 0.0, scale=0.0)
    return [
        *((name, svm, None, None) for name, svm in classifiers.items()),
        *(
            (name, None, {"online": make_network(), "target": make_network()}, None)
            for name in ("net 1", "net 2")
        ),
        *(
            (name, None, None, rng.integers(-2, 1, (48, 4)).astype(float).tolist())
            for name in ("t1", "t2")
        ),
        ("nothing", None, None, None),
    ]


def _make_embedding_rows() -> list[tuple]:
    vectors = [
        [0.1, -2.0],
        [0.1, -2.0],
        [0.3, 1e-30],
        [0.5],
        [],
        None,
        [None, 1.0],
        [float("inf"), 1.0],
    ]
    rows = [(vector, label) for vector in vectors for label in (0, 10, None)]
    return [(vec_id, *row) for vec_id, row in enumerate(rows)]


@cache
def awkward_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows for every input table, keyed by table name."""
    rng = np.random.default_rng(5)
    return {
        "covid_deaths": _make_death_rows(),
        "covid_vaccinations": _make_vaccination_rows(),
        "housing": _make_housing_rows(),
        "employee": _make_employee_rows(),
        "price_polls": _make_poll_rows(),
        "price_ticks": _make_tick_rows(),
        "radar_returns": _make_radar_rows(rng),
        "quadratic_terms": quadratic_terms(rng, {-1: 1, 2: 11}),
        "solver_traces": _make_trace_rows(rng),
        "grid_steps": _make_grid_step_rows(rng),
        "pole_transitions": _make_pole_transition_rows(rng),
        "saved_models": _make_saved_model_rows(rng),
        "embeddings": _make_embedding_rows(),
    }
