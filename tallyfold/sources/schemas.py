"""Declared schemas of the input tables. Timestamps are timezone-naive and interpreted as UTC."""

RBF_CLASSIFIER_TYPE = "struct<gamma: double, bias: double, coefs: array<double>, vectors: array<array<double>>>"
NETWORK_TYPE = "array<struct<weights: array<array<double>>, bias: array<double>>>"
NETWORK_PAIR_TYPE = f"struct<online: {NETWORK_TYPE}, target: {NETWORK_TYPE}>"

INPUT_SCHEMAS = {
    "covid_deaths": """
        continent string, location string, date timestamp_ntz, population double,
        total_cases double, new_cases double, total_deaths string, new_deaths string""",
    "covid_vaccinations": """
        continent string, location string, date timestamp_ntz,
        new_vaccinations string, total_vaccinations string""",
    "housing": """
        unique_id bigint, parcel_id string, property_address string, sale_date timestamp_ntz,
        sale_price double, legal_reference string, sold_as_vacant string, owner_address string""",
    "employee": "first_name string, last_name string, department string, salary decimal(18,0)",
    "price_polls": "coin string, polled_at timestamp_ntz, attempt int, http_status int, body string",
    "price_ticks": "coin string, ts timestamp_ntz, price double, received_at timestamp_ntz",
    "radar_returns": "example_id bigint, features array<double>, label string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "quadratic_terms": "term_id bigint, problem_id bigint, a array<double>, q array<double>, r double",
    "solver_traces": """
        run_id bigint, epoch int, problem_id bigint, method string, schedule string,
        step_size double, x array<double>, elapsed_s double""",
    "grid_steps": """
        agent_id bigint, episode int, step_no int, is_test boolean,
        state int, action int, reward double, done boolean""",
    "pole_transitions": """
        agent_id bigint, episode int, step_no int, is_test boolean,
        obs array<float>, action int, reward float, next_obs array<float>, done boolean""",
    "saved_models": f"""
        model_name string, svm {RBF_CLASSIFIER_TYPE}, dqn {NETWORK_PAIR_TYPE}, q_table array<array<double>>""",
}
