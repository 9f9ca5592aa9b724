-- Each dataset row with its features as one finite array.
SELECT client_id, date, split, churn,
    list(CASE WHEN value IS NULL THEN -1
              WHEN isnan(value) THEN 0
              ELSE greatest(-1e12, least(1e12, value)) END ORDER BY feature_no) AS features
FROM {{feature_values}}
GROUP BY client_id, date, split, churn
