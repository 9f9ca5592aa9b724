-- Labels numbered by the smallest client id that carries each.
SELECT quali_relation AS label,
    (row_number() OVER (ORDER BY min(client_id) NULLS LAST, quali_relation) - 1)::INT AS code,
    min(client_id) AS first_client_id, count(*) AS n_rows, count(DISTINCT client_id) AS n_clients
FROM {{relations}}
WHERE quali_relation != ''
GROUP BY quali_relation
