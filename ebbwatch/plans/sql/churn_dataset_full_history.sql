-- Training and live rows of all clients and quarters, with the date that decided each label.
WITH every_row AS (
    SELECT labelled.*, quali_relation, date - date_order_first AS client_age,
        if(date = max(date) OVER (), 'live', 'training') AS split,
        lead(date) OVER (PARTITION BY client_id ORDER BY date) AS label_date
    FROM {{churn_labels}} AS labelled JOIN {{client_profile}} USING (client_id)
)
SELECT * FROM every_row WHERE split = 'live' OR (churn IS NOT NULL AND quali_relation IS NOT NULL)
