-- Active clients and sales by first quarter and age in quarters.
WITH lines AS (
    SELECT *, min(date) OVER (PARTITION BY client_id) AS cohort,
        date_diff('quarter', cohort, date)::INT AS age
    FROM {{dated_sales}}
), grid AS (
    SELECT cohort, count(DISTINCT client_id) AS cohort_size,
        unnest(range(date_diff('quarter', cohort, (SELECT max(date) FROM lines)) + 1))::INT AS age
    FROM lines
    GROUP BY cohort
)
SELECT cohort, age, cohort_size, count(DISTINCT client_id) AS n_active,
    n_active / cohort_size AS retention, coalesce(sum(sales_net), 0)::DOUBLE AS sales_net
FROM grid LEFT JOIN lines USING (cohort, age)
GROUP BY cohort, age, cohort_size
