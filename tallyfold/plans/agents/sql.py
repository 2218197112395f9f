"""DuckDB reference queries over the input tables for the agent jobs that use no randomness or iterative updates."""

DISTINCT_GRID_STEPS = "(SELECT DISTINCT * FROM grid_steps)"
_POLE_STEPS = "(SELECT DISTINCT * FROM pole_transitions)"
COMPLETE_TRANSITIONS = f"(FROM {_POLE_STEPS} WHERE NOT is_test AND obs IS NOT NULL AND next_obs IS NOT NULL)"


def _build_forward_pass_sql(steps_sql: str, network: str, obs_column: str) -> str:
    """Build a query for the Q-value list `signal` per model and step, using one join and aggregation per layer."""
    activations_sql = f"""(
        SELECT model_name, agent_id, episode, step_no, CAST({obs_column} AS DOUBLE[]) AS signal
        FROM {steps_sql}, (SELECT model_name FROM saved_models WHERE dqn IS NOT NULL))"""
    for layer in (1, 2, 3):
        output = "list_dot_product(weights, signal) + bias"
        activations_sql = f"""(
            SELECT model_name, agent_id, episode, step_no,
                   list({output if layer == 3 else f"greatest({output}, 0)"} ORDER BY unit) AS signal
            FROM {activations_sql} JOIN (
                SELECT model_name, generate_subscripts(layer.bias, 1) AS unit,
                       unnest(layer.weights) AS weights, unnest(layer.bias) AS bias
                FROM (SELECT model_name, dqn.{network}[{layer}] AS layer FROM saved_models)
            ) USING (model_name)
            GROUP BY model_name, agent_id, episode, step_no)"""
    return activations_sql


TRANSITIONS_FROM_LOG = f"""
SELECT s.agent_id, s.episode, s.step_no, s.state, s.action, s.reward,
       n.state AS next_state, n.action AS next_action, s.done
FROM {DISTINCT_GRID_STEPS} s LEFT JOIN {DISTINCT_GRID_STEPS} n
    ON n.agent_id = s.agent_id AND n.episode = s.episode AND n.step_no = if(s.done, NULL, s.step_no + 1)"""

EPISODE_RETURNS = f"""
SELECT task, agent_id, episode, is_test, count(*) AS n_steps, coalesce(sum(reward), 0) AS total_reward,
       bool_or(done) AS finished
FROM (SELECT 'grid' AS task, agent_id, episode, is_test, reward, done FROM {DISTINCT_GRID_STEPS}
      UNION ALL
      SELECT 'pole', agent_id, episode, is_test, reward, done FROM {_POLE_STEPS})
GROUP BY ALL"""

EVALUATION_RETURNS = f"""
SELECT task, agent_id, trained AS "checkpoint", count(*) AS n_episodes, avg(total_reward) AS mean_return
FROM (SELECT *, count(*) FILTER (NOT is_test) OVER (PARTITION BY task, agent_id ORDER BY episode) AS trained
      FROM ({EPISODE_RETURNS}))
WHERE is_test GROUP BY ALL"""

GREEDY_AGREEMENT = f"""
SELECT model_name, agent_id, is_test, count(*) AS n_steps,
       count(*) FILTER (q_table[state + 1][action + 1] = list_max(q_table[state + 1])) AS n_greedy,
       n_greedy / n_steps AS greedy_share
FROM {DISTINCT_GRID_STEPS}, saved_models WHERE q_table IS NOT NULL GROUP BY model_name, agent_id, is_test"""

Q_NETWORK_SCORE = f"""
SELECT model_name, agent_id, episode, step_no, signal[1] AS q0, signal[2] AS q1,
       CAST(q1 > q0 AS INTEGER) AS best_action
FROM {_build_forward_pass_sql(f"(FROM {_POLE_STEPS} WHERE obs IS NOT NULL)", "online", "obs")}"""

DQN_TD_LOSS = f"""
SELECT model_name, agent_id, count(*) AS n_transitions,
       avg((here.signal[action + 1] - reward - if(done, 0, 0.99 * list_max(ahead.signal))) ** 2) AS loss
FROM {_build_forward_pass_sql(COMPLETE_TRANSITIONS, "online", "obs")} here
JOIN {_build_forward_pass_sql(COMPLETE_TRANSITIONS, "target", "next_obs")} ahead
    USING (model_name, agent_id, episode, step_no)
JOIN {COMPLETE_TRANSITIONS} USING (agent_id, episode, step_no)
GROUP BY model_name, agent_id"""
