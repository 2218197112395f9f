"""DuckDB reference queries for the exact classifier jobs, using brute-force pairwise comparison."""

COMPLETE_VECTORS = """(
    SELECT example_id, features, label, CASE WHEN label = 'g' THEN 1 ELSE -1 END AS y
    FROM radar_returns WHERE len(features) = 34 AND len([v FOR v IN features IF isfinite(v)]) = 34)"""

USABLE_EXAMPLES = (
    f"(SELECT example_id, features, y FROM {COMPLETE_VECTORS} WHERE label IS NOT NULL)"
)

NEAREST_OPPOSITE_CLASS = f"""
WITH examples AS MATERIALIZED {USABLE_EXAMPLES}
SELECT e.example_id, e.y, min(list_distance(e.features, other.features)) AS distance
FROM examples e LEFT JOIN examples other ON other.y = -e.y GROUP BY e.example_id, e.y"""

KERNEL_WIDTH_MEDIAN = f"""
SELECT count(*) AS n_examples, median(distance) AS sigma, 1 / nullif(2 * sigma * sigma, 0) AS gamma
FROM ({NEAREST_OPPOSITE_CLASS})"""

RBF_SVM_SCORE = f"""
WITH examples AS MATERIALIZED {COMPLETE_VECTORS},
support AS (
    SELECT model_name, svm.gamma AS gamma, svm.bias AS bias, unnest(svm.coefs) AS coef, unnest(svm.vectors) AS v
    FROM saved_models WHERE svm IS NOT NULL)
SELECT model_name, example_id, bias + sum(coef * exp(-gamma * list_distance(features, v) ** 2)) AS score,
       CAST(sign(score) AS INTEGER) AS prediction
FROM examples, support GROUP BY model_name, example_id, bias"""

SVM_ZERO_ONE_LOSS = f"""
SELECT model_name, count(*) AS n_examples, count(*) FILTER (prediction <> y) AS n_errors,
       n_errors / n_examples AS loss
FROM ({RBF_SVM_SCORE}) JOIN {USABLE_EXAMPLES} USING (example_id) GROUP BY model_name"""
