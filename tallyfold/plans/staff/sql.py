"""DuckDB reference queries that compute the expected output of the salary jobs."""

TOP_EARNERS_RANKED = """
SELECT * FROM employee QUALIFY rank() OVER (PARTITION BY department ORDER BY salary DESC NULLS LAST) = 1"""

TOP_EARNERS_KNOWN_SALARY = f"SELECT *, salary AS max_salary FROM ({TOP_EARNERS_RANKED}) WHERE salary IS NOT NULL"

TOP_EARNERS_KNOWN_DEPARTMENT = f"""
SELECT * FROM ({TOP_EARNERS_RANKED}) WHERE department IS NOT NULL AND salary IS NOT NULL"""

SALARY_SHARE_REPORT = """
WITH budgets AS (
    SELECT department, CAST(sum(salary) AS DECIMAL(28, 0)) AS department_budget FROM employee GROUP BY ALL)
SELECT e.*, department_budget,
       CAST(salary AS DOUBLE) / nullif(CAST(department_budget AS DOUBLE), 0) AS salary_share
FROM employee e JOIN budgets b ON e.department IS NOT DISTINCT FROM b.department"""
