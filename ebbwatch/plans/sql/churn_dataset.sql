-- Recent rows of the top clients, split into training and live.
WITH kept AS (
    SELECT top.* EXCLUDE (sales_rank), quali_relation, date - date_order_first AS client_age,
        if(date = max(date) OVER (), 'live', 'training') AS split
    FROM {{top_clients}} AS top JOIN {{client_profile}} USING (client_id)
    WHERE date_order_last - date < 90
)
SELECT * FROM kept WHERE split = 'live' OR (churn IS NOT NULL AND quali_relation IS NOT NULL)
