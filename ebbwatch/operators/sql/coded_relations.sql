-- Every rating with its label as a code.
SELECT client_id, code AS quali_relation
FROM {{relations}} AS rating LEFT JOIN {{relation_codes}} ON rating.quali_relation = label
