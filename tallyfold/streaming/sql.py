"""DuckDB reference queries over the input tables, defining each streaming job's result once all rows have arrived."""

from tallyfold.plans.agents.sql import COMPLETE_TRANSITIONS, DISTINCT_GRID_STEPS
from tallyfold.plans.epidemic.sql import RUNNING_TOTALS, TYPED_DEATHS
from tallyfold.plans.housing.sql import DEDUP_ROW_NUMBER
from tallyfold.plans.prices.sql import (
    ALERT_TEXT,
    DIP_COLUMNS,
    PRICE_PAYLOAD_PARSE,
    RESPONSE_VERDICTS,
    WINDOWED_TICKS,
)

EPIDEMIC_TOTALS = f"""
SELECT location, sum(new_cases) AS cases, CAST(sum(new_deaths) AS BIGINT) AS deaths, max(date) AS last_date,
       sum(new_deaths) / nullif(sum(new_cases), 0) * 100 AS death_pct
FROM {TYPED_DEATHS} WHERE continent IS NOT NULL GROUP BY location"""

VACCINATION_DAY_TOTALS = f"""
SELECT location, date, CAST(sum(new_vaccinations) AS BIGINT) AS day_vaccinations,
       max(cumulative_vaccinations) AS cumulative_vaccinations
FROM ({RUNNING_TOTALS}) GROUP BY location, date"""

DISTINCT_SALES = f"SELECT * FROM housing QUALIFY {DEDUP_ROW_NUMBER} = 1"

MONITOR_DIP_CHECKS = RESPONSE_VERDICTS

PRICE_HISTORY = f"""
SELECT coin, ts, last(price ORDER BY polled_at, attempt, entry_no) AS price,
       min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at
FROM ({PRICE_PAYLOAD_PARSE}) GROUP BY coin, ts"""

DIP_ALERTS = f"""
SELECT * EXCLUDE (is_dip), {ALERT_TEXT} AS message
FROM (SELECT coin, window_start, {DIP_COLUMNS} FROM {WINDOWED_TICKS}
      WHERE received_at <= ts + INTERVAL 10 MINUTE GROUP BY coin, window_start)
WHERE is_dip"""

CLOSED_DIP_WINDOWS = f"""
WITH punctual AS (SELECT * FROM {WINDOWED_TICKS} WHERE received_at <= ts + INTERVAL 10 MINUTE)
SELECT coin, window_start, {DIP_COLUMNS} FROM punctual
WHERE window_start + INTERVAL 15 MINUTE <= (SELECT max(ts) FROM punctual) - INTERVAL 10 MINUTE
GROUP BY coin, window_start"""

COMPLETE_EPISODE_RETURNS = f"""
SELECT agent_id, episode, n_steps, coalesce(sum(reward), 0) AS total_reward
FROM (SELECT *, min(step_no) FILTER (done) OVER (PARTITION BY agent_id, episode) AS n_steps FROM {DISTINCT_GRID_STEPS})
WHERE step_no <= n_steps GROUP BY agent_id, episode, n_steps HAVING count(*) = n_steps"""

REPLAY_MEMORY = f"""
SELECT agent_id, episode, step_no,
       CAST(row_number() OVER (PARTITION BY agent_id ORDER BY episode, step_no) AS INTEGER) AS slot,
       obs, action, reward, next_obs, done, count(*) OVER (PARTITION BY agent_id) > 200 AS ready
FROM (SELECT * FROM {COMPLETE_TRANSITIONS}
      QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY episode DESC, step_no DESC) <= 20000)"""
