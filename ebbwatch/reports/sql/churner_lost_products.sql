-- What churners bought of each product before and in the quarter that made them churners.
WITH sums AS (
    SELECT client_id, date, product_id, coalesce(sum(sales_net), 0) AS sales
    FROM {{lines_in_periods}}
    WHERE product_id IS NOT NULL
    GROUP BY client_id, date, product_id
), cases AS (
    SELECT client_id, date, lead(date) OVER (PARTITION BY client_id ORDER BY date) AS next_date
    FROM {{churn_labels}}
    QUALIFY churn = 1
)
SELECT bought.product_id, count(*) AS n_cases, count(DISTINCT cases.client_id) AS n_clients,
    count(*) FILTER (coalesce(later.sales, 0) <= 0) AS n_dropped,
    sum(bought.sales)::DOUBLE AS sales_before, coalesce(sum(later.sales), 0)::DOUBLE AS sales_after
FROM cases
JOIN sums AS bought ON bought.client_id = cases.client_id AND bought.date = cases.date
LEFT JOIN sums AS later ON later.client_id = cases.client_id AND later.date = next_date
    AND later.product_id = bought.product_id
WHERE bought.sales > 0
GROUP BY bought.product_id
