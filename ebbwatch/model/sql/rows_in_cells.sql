-- Dataset rows with the baseline's cell and their weight.
SELECT *, if(churn = 1, 5, 1) AS weight,
    concat_ws('/', coalesce(quali_relation, -1),
        sales_change > 0 AND NOT isnan(sales_change),
        payment_time_change > 0 AND NOT isnan(payment_time_change)) AS cell
FROM {{churn_dataset}}
