-- Lines with a gap, once for each of four period widths.
SELECT lines.*, period, (time_bucket(width, date_order, origin) + width)::DATE AS date
FROM {{order_gaps}} AS lines, (VALUES
    ('30d', INTERVAL 30 DAY, DATE '1970-01-01'),
    ('2w', INTERVAL 14 DAY, DATE '1970-01-05'),
    ('1mo', INTERVAL 1 MONTH, DATE '1970-01-01'),
    ('1y', INTERVAL 12 MONTH, DATE '1970-01-01')) AS widths(period, width, origin)
