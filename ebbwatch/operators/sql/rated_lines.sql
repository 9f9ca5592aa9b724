-- Each order line paired with each rating of its client.
SELECT * FROM {{typed_lines}} JOIN {{coded_relations}} USING (client_id)
