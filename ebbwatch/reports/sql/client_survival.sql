-- Kaplan-Meier curves of tenure in 30-day spans, per relationship code.
WITH clients AS (
    SELECT quali_relation, ((date_order_last - date_order_first) // 30)::INT AS tenure,
        max(date_order_last) OVER () - date_order_last >= 90 AS lapsed
    FROM {{client_profile}}
    WHERE date_order_last IS NOT NULL
), steps AS (
    SELECT quali_relation, tenure,
        (sum(count(*)) OVER (PARTITION BY quali_relation ORDER BY tenure DESC))::BIGINT
            AS n_at_risk,
        count(*) FILTER (lapsed) AS n_lapsed, count(*) FILTER (NOT lapsed) AS n_censored
    FROM clients
    WHERE quali_relation IS NOT NULL
    GROUP BY quali_relation, tenure
)
SELECT *,
    product(1 - n_lapsed / n_at_risk) OVER (PARTITION BY quali_relation ORDER BY tenure) AS survival
FROM steps
