-- The folds of the windows from -2 to 6, or their rejection.
SELECT * REPLACE (coalesce(fold_no, 0) AS fold_no, coalesce(kind, 'rejected') AS kind)
FROM (SELECT unnest(range(-2, 7))::INT AS train_window)
LEFT JOIN {{window_folds}} USING (train_window)
