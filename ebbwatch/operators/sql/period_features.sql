-- The seven measures per client and period.
SELECT * EXCLUDE (period) FROM {{period_measures}}
