-- Churn rate by date and each client's commonest branch or channel.
WITH lines AS {{lines_in_periods}}, mains AS (
    SELECT client_id, date, 'branch' AS dimension, branch_id::VARCHAR AS member
    FROM lines
    WHERE branch_id IS NOT NULL
    GROUP BY client_id, date, branch_id
    QUALIFY row_number() OVER (PARTITION BY client_id, date ORDER BY count(*) DESC, branch_id) = 1
    UNION ALL
    SELECT client_id, date, 'channel', order_channel
    FROM lines
    WHERE order_channel IS NOT NULL
    GROUP BY client_id, date, order_channel
    QUALIFY row_number() OVER (
        PARTITION BY client_id, date ORDER BY count(*) DESC, order_channel) = 1
)
SELECT dimension, member, date, count(*) AS n_clients, sum(churn)::BIGINT AS n_churn,
    avg(churn) AS churn_rate
FROM mains JOIN {{churn_labels}} USING (client_id, date)
WHERE churn IS NOT NULL
GROUP BY dimension, member, date
