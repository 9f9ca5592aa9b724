-- Labels that the feed adds, reveals or overturns.
SELECT later.client_id, later.date, earlier.churn AS churn_before, later.churn AS churn_after,
    CASE WHEN earlier.client_id IS NULL THEN 'added'
         WHEN earlier.churn IS NULL THEN 'revealed' ELSE 'flipped' END AS kind
FROM {{churn_labels raw_lines=lines_with_feed}} AS later
LEFT JOIN {{churn_labels}} AS earlier
    ON earlier.client_id = later.client_id AND earlier.date = later.date
WHERE later.churn IS NOT NULL AND later.churn IS DISTINCT FROM earlier.churn
