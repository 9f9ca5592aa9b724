-- Cost and success of decided actions, by kind and by the client's sales in its last quarter before.
WITH decided AS (
    SELECT DISTINCT * FROM retention_actions
    WHERE kind IS NOT NULL AND cost >= 0 AND outcome IN ('saved', 'lost')
), sized AS (
    SELECT kind, outcome, (100 * cost)::BIGINT AS cents, arg_max(sales_net, date) AS sales
    FROM decided JOIN {{period_features}} AS quarters USING (client_id)
    WHERE sales_net IS NOT NULL AND date <= action_date
    GROUP BY action_id, kind, outcome, cost
)
SELECT kind, CASE WHEN sales < 1000 THEN 0 WHEN sales < 10000 THEN 1 ELSE 2 END AS size_band,
    count(*) AS n_actions, count(*) FILTER (outcome = 'saved') AS n_saved,
    n_saved / n_actions AS save_rate,
    (((2 * sum(cents) + count(*)) // (2 * count(*)))::BIGINT * 0.01)::DECIMAL(12, 2) AS mean_cost
FROM sized
GROUP BY kind, size_band
