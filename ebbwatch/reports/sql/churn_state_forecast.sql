-- Expected clients per state over eight steps of each code's Markov chain.
WITH RECURSIVE history AS (
    SELECT client_id, date, coalesce(quali_relation, -1) AS code,
        CASE WHEN NOT active THEN 'idle'
             WHEN lag(churn) OVER (PARTITION BY client_id ORDER BY date) = 1 THEN 'dropped'
             ELSE 'steady' END AS state
    FROM {{calendar_churn_labels}} JOIN {{client_profile}} USING (client_id)
), moves AS (
    SELECT *, lead(state) OVER (PARTITION BY client_id ORDER BY date) AS next_state FROM history
), grid AS (
    SELECT code, unnest(['steady', 'dropped', 'idle']) AS state FROM history GROUP BY code
), chances AS (
    SELECT origin.code, origin.state, goal.state AS goal,
        coalesce(avg((next_state = goal.state)::INT), (origin.state = goal.state)::INT) AS chance
    FROM grid AS origin JOIN grid AS goal ON origin.code = goal.code
    LEFT JOIN moves ON moves.code = origin.code AND moves.state = origin.state
    GROUP BY origin.code, origin.state, goal.state
), forecast AS (
    SELECT code, 0 AS step, state,
        (count(*) FILTER (date = (SELECT max(date) FROM history)))::DOUBLE AS expected_clients
    FROM grid LEFT JOIN history USING (code, state)
    GROUP BY code, state
    UNION ALL
    SELECT code, step + 1, goal, sum(expected_clients * chance)
    FROM forecast JOIN chances USING (code, state)
    WHERE step < 8
    GROUP BY code, step, goal
)
SELECT code AS quali_relation, step, state, expected_clients FROM forecast
