-- The distinct products per client and span that the sketches estimate.
WITH lines AS (SELECT * FROM {{dated_sales}} WHERE product_id IS NOT NULL)
SELECT client_id, span,
    CASE span WHEN 'quarter' THEN own_quarter WHEN 'all' THEN last_quarter
              ELSE make_date(year(date_order) + 1, 1, 1) END AS date,
    count(*) AS n_lines, count(DISTINCT product_id) AS n_products
FROM (SELECT * RENAME (date AS own_quarter), max(date) OVER (PARTITION BY client_id) AS last_quarter
      FROM lines),
    (VALUES ('quarter'), ('year'), ('all')) AS spans(span)
GROUP BY ALL
