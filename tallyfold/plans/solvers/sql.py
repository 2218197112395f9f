"""DuckDB reference queries that compute the expected output of the deterministic solver jobs."""

from tallyfold.plans.classifiers.sql import USABLE_EXAMPLES

_TRACES = "(SELECT DISTINCT * FROM solver_traces WHERE x IS NOT NULL)"

_COORDINATES = f"""(
    SELECT * EXCLUDE (x), CAST(generate_subscripts(x, 1) AS INTEGER) AS pos, unnest(x) AS x FROM {_TRACES})"""

_TERM_SUMS = """(
    SELECT problem_id, count(*) AS n_terms, sum(r) AS r,
           list_reduce(list(a), lambda s, t: [s[k] + t[k] FOR k IN range(1, 401)]) AS a,
           list_reduce(list(q), lambda s, t: [s[k] + t[k] FOR k IN range(1, 21)]) AS q
    FROM quadratic_terms GROUP BY problem_id)"""

# Gauss-Jordan elimination of the system [2A | -q]; positive definite matrices need no pivoting.
_PROBLEMS = f"""(
    WITH RECURSIVE sums AS MATERIALIZED {_TERM_SUMS},
    reduced(problem_id, k, m) AS (
        SELECT problem_id, 1, [[2 * v FOR v IN a[20 * i - 19:20 * i]] || [-q[i]] FOR i IN range(1, 21)] FROM sums
        UNION ALL
        SELECT problem_id, k + 1,
               [[if(i = k, m[k][j] / m[k][k], m[i][j] - m[i][k] * m[k][j] / m[k][k]) FOR j IN range(1, 22)]
                FOR i IN range(1, 21)]
        FROM reduced WHERE k <= 20)
    SELECT sums.*, [line[21] FOR line IN m] AS x_opt FROM sums JOIN reduced USING (problem_id) WHERE k = 21)"""


def _quadratic_form_sql(vector: str) -> str:
    return f"list_sum([{vector}[i] * list_dot_product(a[20 * i - 19:20 * i], {vector}) FOR i IN range(1, 21)])"


_RUNNING_AVERAGES = f"""(
    SELECT *, count(*) OVER so_far AS n_epochs, avg(x) OVER so_far AS mean_x,
           avg(step_size) OVER so_far AS mean_step
    FROM {_COORDINATES} WINDOW so_far AS (PARTITION BY run_id, pos ORDER BY epoch))"""

_DEVIATIONS = f"""(
    SELECT run_id, epoch, problem_id, method, schedule, step_size,
           list_dot_product(d, d) AS sq_distance, {_quadratic_form_sql("d")} AS gap
    FROM (SELECT *, [average[i] - x_opt[i] FOR i IN range(1, 21)] AS d
          FROM (SELECT run_id, epoch, problem_id, method, schedule, step_size,
                       list(mean_x ORDER BY pos) AS average
                FROM {_RUNNING_AVERAGES} GROUP BY ALL)
          JOIN {_PROBLEMS} USING (problem_id)))"""

LOGISTIC_OBJECTIVE = f"""
SELECT beta_value, count(margin) AS n_examples,
       avg(greatest(-margin, 0) + ln(1 + exp(-abs(margin)))) + 0.1 * 34 * beta_value ** 2 AS objective
FROM (SELECT beta_value, y * beta_value * list_sum(features) AS margin
      FROM (SELECT CAST(unnest([0, 0.1, -1, 100]) AS DOUBLE) AS beta_value) LEFT JOIN {USABLE_EXAMPLES} ON true)
GROUP BY beta_value"""

LOGISTIC_GRADIENT = f"""
SELECT CAST(pos AS INTEGER) AS pos,
       avg(-y * features[pos] / (1 + exp(y * 0.1 * list_sum(features)))) + 0.2 * 0.1 AS gradient
FROM {USABLE_EXAMPLES}, range(1, 35) positions(pos) GROUP BY pos"""

LOGISTIC_HESSIAN = f"""
WITH cells AS (
    SELECT example_id, 1 / (1 + exp(-0.1 * list_sum(features))) AS p,
           CAST(generate_subscripts(features, 1) AS INTEGER) AS pos, unnest(features) AS feature
    FROM {USABLE_EXAMPLES})
SELECT a.pos AS i, b.pos AS j, avg(a.p * (1 - a.p) * a.feature * b.feature) + if(i = j, 0.2, 0) AS hessian
FROM cells a JOIN cells b USING (example_id) GROUP BY i, j"""

QUADRATIC_DERIVATIVES = """
SELECT term_id, CAST(pos AS INTEGER) AS pos, 2 * 0.01 * list_sum(a[20 * pos - 19:20 * pos]) + q[pos] AS gradient,
       [2 * v FOR v IN a[20 * pos - 19:20 * pos]] AS hessian_row
FROM quadratic_terms, range(1, 21) positions(pos)"""

QUADRATIC_MINIMIZER = f"""
SELECT problem_id, CAST(generate_subscripts(x_opt, 1) AS INTEGER) AS pos, unnest(x_opt) AS x,
       {_quadratic_form_sql("x_opt")} + list_dot_product(q, x_opt) + r AS minimum, n_terms
FROM {_PROBLEMS}"""

QUADRATIC_OBJECTIVE = f"""
SELECT run_id, epoch, problem_id, n_terms, {_quadratic_form_sql("x")} + list_dot_product(q, x) + r AS objective
FROM {_TRACES} JOIN {_TERM_SUMS} USING (problem_id)"""

ITERATE_RUNNING_AVERAGE = (
    f"SELECT run_id, epoch, pos, n_epochs, mean_x, mean_step FROM {_RUNNING_AVERAGES}"
)

ITERATE_SUFFIX_AVERAGE = f"""
SELECT run_id, pos, count(*) AS n_epochs, avg(x) AS mean_x, avg(step_size) AS mean_step
FROM (SELECT * FROM {_COORDINATES} QUALIFY epoch > floor(max(epoch) OVER (PARTITION BY run_id) / 2))
GROUP BY run_id, pos"""

CONVERGENCE_METRICS = f"""
SELECT run_id, epoch, sq_distance, gap * gap AS sq_gap,
       10 * log10(nullif(sq_distance, 0)) AS distance_db, 10 * log10(nullif(gap, 0)) AS gap_db
FROM {_DEVIATIONS}"""

MEAN_CONVERGENCE_CURVE = f"""
SELECT problem_id, method, schedule, step_size, epoch, count(*) AS n_runs,
       avg(10 * log10(nullif(sq_distance, 0))) AS mean_distance_db,
       avg(10 * log10(nullif(gap, 0))) AS mean_gap_db
FROM {_DEVIATIONS} GROUP BY ALL"""

FINAL_DEVIATION_HISTOGRAM = f"""
WITH finals AS (
    SELECT problem_id, method, schedule,
           unnest(['sq_distance', 'sq_gap']) AS metric, unnest([sq_distance, gap * gap]) AS v
    FROM (SELECT * FROM {_DEVIATIONS} QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))),
ranged AS (
    SELECT *, min(v) OVER alike AS low, (max(v) OVER alike - min(v) OVER alike) / 10 AS width
    FROM finals WINDOW alike AS (PARTITION BY problem_id, method, schedule, metric))
SELECT problem_id, method, schedule, metric, CAST(bin AS INTEGER) AS bin, min(low + width * bin) AS upper_edge,
       count(*) FILTER (bin = if(width = 0, 1, least(greatest(ceil((v - low) / width), 1), 10))) AS n_runs,
       avg(v) AS group_mean
FROM ranged, range(1, 11) bins(bin) GROUP BY problem_id, method, schedule, metric, bin"""

STEP_SIZE_SLOPE = f"""
SELECT problem_id, method, count(*) AS n_steps, sum(step_size * z) / sum(step_size * step_size) AS slope
FROM (SELECT problem_id, method, step_size, 10 ** avg(log10(sq_distance)) AS z
      FROM {_DEVIATIONS} WHERE schedule = 'constant' AND sq_distance > 0 GROUP BY ALL)
GROUP BY problem_id, method"""

RUN_TIME_SUMMARY = """
SELECT problem_id, method, count(*) AS n_runs, avg(seconds) AS mean_s, stddev_samp(seconds) AS sd_s,
       mean_s + sd_s AS upper_s
FROM (SELECT problem_id, method, run_id, sum(elapsed_s) AS seconds
      FROM (SELECT DISTINCT * FROM solver_traces WHERE elapsed_s IS NOT NULL) GROUP BY ALL)
GROUP BY problem_id, method"""
