-- Raw lines with their dates as order_day and invoice_day, null unless a real yyyy-MM-dd day.
SELECT *,
    CASE WHEN regexp_full_match(date_order, '\d{4}-\d{2}-\d{2}') AND date_order >= '0001'
         THEN TRY_CAST(date_order AS DATE) END AS order_day,
    CASE WHEN regexp_full_match(date_invoice, '\d{4}-\d{2}-\d{2}') AND date_invoice >= '0001'
         THEN TRY_CAST(date_invoice AS DATE) END AS invoice_day
FROM {{raw_lines}}
