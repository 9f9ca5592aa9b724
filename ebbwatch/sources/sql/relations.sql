-- The ratings as they are kept.
SELECT client_id, quali_relation FROM client_relations
