"""DuckDB reference queries that compute the epidemic jobs' expected results from the input tables."""


def _parse_count_sql(column: str, max_digits: int, sql_type: str) -> str:
    pattern = rf"^ *(-?[0-9]{{1,{max_digits}}})(\.0)? *$"
    return f"CAST(nullif(regexp_extract({column}, '{pattern}', 1), '') AS {sql_type})"


def _rounded_pct_sql(numerator: str, denominator: str, scale: int = 100) -> str:
    pct_expr = f"(CAST({numerator} AS DOUBLE) / nullif({denominator}, 0) * 100)"
    return f"sign({pct_expr}) * floor(abs({pct_expr}) * {scale} + 0.5) / {scale}"


def _unreadable(column: str, max_digits: int) -> str:
    return f"CAST({column} IS NOT NULL AND {_parse_count_sql(column, max_digits, 'BIGINT')} IS NULL AS INTEGER)"


TYPED_DEATHS = f"""(
    SELECT * REPLACE ({_parse_count_sql("total_deaths", 9, "INTEGER")} AS total_deaths,
                      {_parse_count_sql("new_deaths", 9, "INTEGER")} AS new_deaths),
           {_unreadable("total_deaths", 9)} + {_unreadable("new_deaths", 9)} AS bad_counts
    FROM covid_deaths)"""

_VACCINATIONS = f"""(
    SELECT * REPLACE ({_parse_count_sql("new_vaccinations", 12, "BIGINT")} AS new_vaccinations,
                      {_parse_count_sql("total_vaccinations", 12, "BIGINT")} AS total_vaccinations),
           {_unreadable("new_vaccinations", 12)} + {_unreadable("total_vaccinations", 12)} AS bad_counts
    FROM covid_vaccinations)"""

_INFECTED_PCT = _rounded_pct_sql("total_cases", "population")

RUNNING_TOTALS = f"""
    SELECT v.continent, location, date, d.population, v.new_vaccinations,
           CAST(sum(v.new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS BIGINT)
               AS cumulative_vaccinations
    FROM {_VACCINATIONS} v JOIN covid_deaths d USING (location, date)"""

EPIDEMIC_PANEL_LOAD = f"""
SELECT * EXCLUDE (bad_counts), bad_counts
FROM (SELECT 'deaths' AS panel, * FROM {TYPED_DEATHS}
      UNION ALL BY NAME
      SELECT 'vaccinations' AS panel, * FROM {_VACCINATIONS})"""

PANEL_DETAIL_EXPORT = """
SELECT location, date, population, total_cases, new_cases, total_deaths,
       rank() OVER (ORDER BY location NULLS FIRST, date NULLS FIRST) AS sort_rank
FROM covid_deaths WHERE continent IS NOT NULL"""

CASE_FATALITY_DAILY = f"""
SELECT location, date, total_deaths, total_cases, {_rounded_pct_sql("total_deaths", "total_cases")} AS death_pct
FROM {TYPED_DEATHS} WHERE continent IS NOT NULL"""

POPULATION_INFECTED_DAILY = f"""
SELECT location, date, {_INFECTED_PCT} AS infected_pct FROM covid_deaths WHERE continent IS NOT NULL"""

CONTINENT_SUMMARY = f"""
SELECT continent, sum(new_cases) AS cases, max(total_deaths) AS highest_deaths
FROM {TYPED_DEATHS} WHERE continent IS NOT NULL GROUP BY continent"""

GLOBAL_TOTALS_RECONCILE = f"""
SELECT 'detail_sum' AS basis, sum(new_cases) AS cases, CAST(sum(new_deaths) AS BIGINT) AS deaths
FROM {TYPED_DEATHS} WHERE continent IS NOT NULL
UNION ALL
SELECT 'world_sum', sum(new_cases), CAST(sum(new_deaths) AS BIGINT) FROM {TYPED_DEATHS} WHERE location = 'World'
UNION ALL
SELECT 'world_max', max(total_cases), max(total_deaths) FROM {TYPED_DEATHS} WHERE location = 'World'"""

NEGATIVE_CORRECTIONS = """
SELECT location, -sum(new_cases) AS corrected_cases
FROM covid_deaths WHERE continent IS NOT NULL AND new_cases < 0 GROUP BY location"""

PEAK_INFECTION_ROWS = f"""
SELECT *,
       rank() OVER (PARTITION BY location ORDER BY total_cases DESC NULLS LAST) = 1 AS top_count,
       rank() OVER (PARTITION BY location ORDER BY infected_pct DESC NULLS LAST) = 1 AS top_rate
FROM (SELECT location, date, total_cases, {_INFECTED_PCT} AS infected_pct FROM covid_deaths)
QUALIFY top_count OR top_rate"""

DEADLIEST_ROWS_PER_CONTINENT = f"""
SELECT continent, location, total_deaths AS death_count
FROM {TYPED_DEATHS} WHERE continent IS NOT NULL
QUALIFY rank() OVER (PARTITION BY continent ORDER BY total_deaths DESC NULLS LAST) = 1"""

ROLLUP_PEAKS = f"""
SELECT location, max(total_cases) AS highest_cases, max(total_deaths) AS highest_deaths
FROM {TYPED_DEATHS} WHERE continent IS NULL GROUP BY location"""

ROLLUP_POPULATIONS = """
SELECT DISTINCT location, population FROM covid_deaths WHERE continent IS NULL AND population IS NOT NULL"""

ROLLUP_DEATH_RATE = f"""
SELECT *, {_rounded_pct_sql("total_deaths", "total_population", 10000)} AS death_rate
FROM (SELECT location, max(total_deaths) AS total_deaths, max(population) AS total_population
      FROM {TYPED_DEATHS} WHERE continent IS NULL AND population IS NOT NULL GROUP BY location)"""

ROLLUP_LOWEST_POPULATION_ROWS = """
SELECT location, date, population FROM covid_deaths WHERE continent IS NULL AND population IS NOT NULL
QUALIFY rank() OVER (PARTITION BY location ORDER BY population) = 1"""

EPIDEMIC_EXPLORATION_REPORT = f"""
SELECT location, max(total_cases) AS highest_cases, max({_INFECTED_PCT}) AS highest_infected_pct,
       max(total_deaths) FILTER (continent IS NOT NULL) AS detail_deaths,
       max(total_deaths) FILTER (continent IS NULL) AS rollup_deaths
FROM {TYPED_DEATHS} GROUP BY location"""

EPIDEMIC_DASHBOARD_EXPORT = f"""
SELECT extract_name, location, population, date, cases, CAST(deaths AS BIGINT) AS deaths, pct FROM (
    SELECT 'global' AS extract_name, sum(new_cases) AS cases, sum(new_deaths) AS deaths,
           sum(new_deaths) / nullif(sum(new_cases), 0) * 100 AS pct
    FROM {TYPED_DEATHS} WHERE continent IS NOT NULL
    UNION ALL BY NAME
    SELECT 'rollup' AS extract_name, location, sum(new_deaths) AS deaths
    FROM {TYPED_DEATHS} WHERE continent IS NULL AND location NOT IN ('World', 'European Union', 'International')
    GROUP BY location
    UNION ALL BY NAME
    SELECT CASE grouping(date) WHEN 1 THEN 'location' ELSE 'daily' END AS extract_name,
           location, population, date,
           max(total_cases) AS cases, max(total_cases / nullif(population, 0)) * 100 AS pct
    FROM covid_deaths GROUP BY GROUPING SETS ((location, population), (location, population, date)))"""

VACCINATION_RATE_VIEW = f"""
SELECT *, {_rounded_pct_sql("cumulative_vaccinations", "population")} AS vaccinated_pct
FROM ({RUNNING_TOTALS} WHERE v.continent IS NOT NULL)"""

VACCINATION_RATE_TABLE = f"""
WITH stored AS (
    SELECT *, CAST(round(population) AS HUGEINT) AS people, CAST(cumulative_vaccinations AS HUGEINT) AS doses
    FROM ({RUNNING_TOTALS}))
SELECT continent, location, date, CAST(people AS DECIMAL(18, 0)) AS population,
       CAST(new_vaccinations AS DECIMAL(18, 0)) AS new_vaccinations,
       CAST(doses AS DECIMAL(18, 0)) AS cumulative_vaccinations,
       CAST(sign(doses) * sign(people) * ((abs(doses) * 1000 // nullif(abs(people), 0) + 5) // 10) AS BIGINT)
           AS vaccinated_pct
FROM stored"""
