-- One row per full-history row and feature.
SELECT * FROM {{feature_values churn_dataset=churn_dataset_full_history}}
