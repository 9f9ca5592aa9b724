-- Each date's churners by their best sales after the quarter of the fall.
WITH labelled AS (
    SELECT *, row_number() OVER history AS row_no,
        date_diff('quarter', lead(date) OVER history, max(date) OVER ()) AS observed
    FROM {{churn_labels}}
    WINDOW history AS (PARTITION BY client_id ORDER BY date)
), cases AS (
    SELECT churner.date, churner.sales_net, churner.observed, max(later.sales_net) AS best
    FROM labelled AS churner LEFT JOIN labelled AS later
        ON later.client_id = churner.client_id AND later.row_no > churner.row_no + 1
    WHERE churner.churn = 1 AND churner.sales_net > 0
    GROUP BY churner.client_id, churner.date, churner.sales_net, churner.observed
)
SELECT date,
    CASE WHEN observed = 0 THEN 'too_early' WHEN best IS NULL THEN 'no_orders'
         WHEN best >= sales_net THEN 'recovered' WHEN best >= sales_net / 2 THEN 'partly_recovered'
         ELSE 'still_down' END AS outcome,
    count(*) AS n_clients, sum(sales_net::DECIMAL(18, 2))::DOUBLE AS sales_before,
    avg(observed) AS later_quarters,
    nullif(count_if(observed > 0), 0) / sum(count_if(observed > 0)) OVER (PARTITION BY date) AS share
FROM cases
GROUP BY date, outcome
