-- The live rows with their cells.
SELECT * FROM {{rows_in_cells}} WHERE split = 'live'
