-- Rows, clients and sales at each stage of the feature job.
WITH staged AS (
    SELECT 1 AS stage_no, client_id, sales_net::DOUBLE AS sales_net FROM order_lines
    UNION ALL SELECT 2, client_id, sales_net FROM {{rated_lines}}
    UNION ALL SELECT 3, client_id, sales_net FROM {{order_gaps}}
    UNION ALL SELECT 4, client_id, sales_net FROM {{period_features}}
    UNION ALL SELECT 5, client_id, sales_net FROM {{change_features}}
    UNION ALL SELECT 6, client_id, sales_net FROM {{top_clients}}
    UNION ALL SELECT if(split = 'training', 7, 8), client_id, sales_net FROM {{churn_dataset}}
)
SELECT stages.stage_no, stage, count(staged.stage_no) AS n_rows,
    count(DISTINCT client_id) AS n_clients,
    coalesce(sum(sales_net::DECIMAL(18, 2)), 0)::DOUBLE AS sales_net
FROM (VALUES (1, 'order_lines'), (2, 'load_lines'), (3, 'order_gaps'), (4, 'period_features'),
    (5, 'change_features'), (6, 'top_clients'), (7, 'training'), (8, 'live')
) AS stages(stage_no, stage)
LEFT JOIN staged ON stages.stage_no = staged.stage_no
GROUP BY stages.stage_no, stage
