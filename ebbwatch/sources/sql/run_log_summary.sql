-- The models of the text log, over the lines that hold a model and three scores from 0 to 1.
WITH split AS (
    SELECT line_no,
        regexp_extract(regexp_replace(raw_line, '\r\z', ''),
            '\A(?:"((?:[^"]|"")*)"|([^,"]*))' || repeat(',(nan|[0-9]+(?:\.[0-9]+)?|)', 3) || '\z',
            ['quoted', 'bare', 'a', 'p', 'r']) AS part
    FROM run_log_lines
), runs AS (
    SELECT line_no, replace(concat(part.quoted, part.bare), '""', '"') AS model,
        TRY_CAST(nullif(part.a, 'nan') AS DOUBLE) AS a,
        TRY_CAST(nullif(part.p, 'nan') AS DOUBLE) AS p,
        TRY_CAST(nullif(part.r, 'nan') AS DOUBLE) AS r
    FROM split
)
SELECT model, count(*) AS n_runs, avg(a) AS mean_accuracy, avg(p) AS mean_precision,
    avg(r) AS mean_recall, max(r) AS best_recall, max(line_no) AS last_line_no
FROM runs
WHERE model != '' AND greatest(a, p, r, 0) <= 1
GROUP BY model
