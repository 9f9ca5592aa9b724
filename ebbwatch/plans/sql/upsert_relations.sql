-- Each client's label before and after the exports.
WITH known AS (
    SELECT client_id, min(nullif(quali_relation, '')) AS label
    FROM client_relations
    WHERE client_id IS NOT NULL
    GROUP BY client_id
), newest AS (
    SELECT client_id, quali_relation AS label
    FROM {{read_relation_csv}}
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY line_no DESC) = 1
)
SELECT coalesce(known.client_id, newest.client_id) AS client_id,
    if(newest.client_id IS NULL, known.label, newest.label) AS quali_relation,
    known.label AS previous_relation,
    CASE WHEN known.client_id IS NULL THEN 'inserted'
         WHEN quali_relation IS DISTINCT FROM previous_relation THEN 'updated'
         ELSE 'unchanged' END AS action
FROM known FULL JOIN newest ON known.client_id = newest.client_id
