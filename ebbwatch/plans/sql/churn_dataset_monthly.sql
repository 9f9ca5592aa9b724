-- Training and live rows of the monthly early warning.
SELECT * FROM {{churn_dataset settings=key_account_settings}}
