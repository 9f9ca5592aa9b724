-- The seven measures per 30 days, fortnight, month and year.
SELECT * FROM {{period_measures lines_in_periods=lines_in_widths}}
