-- Training and live rows from the warehouse's tables.
SELECT * FROM {{churn_dataset typed_lines=warehouse_lines relations=warehouse_relations}}
