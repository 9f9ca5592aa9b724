-- Lines with a gap, and the first day after their period.
SELECT lines.*, period_months || 'mo' AS period,
    (time_bucket(to_months(period_months), date_order, DATE '1970-01-01')
        + to_months(period_months))::DATE AS date
FROM {{order_gaps}} AS lines, {{settings}}
