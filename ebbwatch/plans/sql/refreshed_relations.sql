-- The ratings after the exports, under the old codes and further ones for new labels.
WITH ratings AS {{upsert_relations}}, old_codes AS {{relation_codes}}, codes AS (
    SELECT label, code FROM old_codes
    UNION ALL
    SELECT quali_relation,
        ((SELECT count(*) FROM old_codes) + row_number() OVER (ORDER BY min(client_id)) - 1)::INT
    FROM ratings ANTI JOIN old_codes ON quali_relation = label
    WHERE quali_relation IS NOT NULL
    GROUP BY quali_relation
)
SELECT client_id, code AS quali_relation
FROM ratings LEFT JOIN codes ON ratings.quali_relation = label
