-- Each customer's market segment as its rating.
SELECT c_custkey AS client_id, c_mktsegment AS quali_relation FROM customer
