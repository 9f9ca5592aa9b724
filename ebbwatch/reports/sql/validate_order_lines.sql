-- Lines and sales that fail each of ten checks.
WITH checked AS (
    SELECT sales_net, [
        client_id IS NULL, date_order IS NULL, date_invoice IS NULL, sales_net IS NULL,
        client_id IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM client_relations AS rating WHERE rating.client_id = line.client_id),
        date_order IS NOT NULL AND order_day IS NULL,
        date_invoice IS NOT NULL AND invoice_day IS NULL,
        invoice_day < order_day, sales_net < 0, copy_no > 1] AS fails
    FROM {{parsed_lines raw_lines=numbered_copies}} AS line
)
SELECT rule, count(*) FILTER (fails[rule_no]) AS n_failed,
    n_failed / nullif(count(fails), 0) AS failed_share,
    coalesce(sum(sales_net) FILTER (fails[rule_no]), 0)::DOUBLE AS sales_net
FROM (VALUES (1, 'null_client'), (2, 'null_order_date'), (3, 'null_invoice_date'),
    (4, 'null_sales'), (5, 'unlisted_client'), (6, 'bad_order_date'), (7, 'bad_invoice_date'),
    (8, 'invoice_before_order'), (9, 'negative_sales'), (10, 'repeated_row')) AS r(rule_no, rule)
LEFT JOIN checked ON true
GROUP BY rule
