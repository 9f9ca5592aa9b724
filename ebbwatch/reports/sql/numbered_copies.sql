-- Order lines, numbered within each set of exact copies.
SELECT *, row_number() OVER (PARTITION BY order_lines) AS copy_no FROM order_lines
