-- The verdict on each line of the rating exports.
WITH lines AS (
    SELECT line_no, regexp_replace(raw_line, '\r\z', '') AS line FROM relation_csv_lines
), split AS (
    SELECT line_no,
        regexp_extract(line, '\A(?:"((?:[^"]|"")*)"|([^,"]*))(,)(?:"((?:[^"]|"")*)"|([^,"]*))\z',
            ['quoted_id', 'bare_id', 'comma', 'quoted_label', 'bare_label']) AS part
    FROM lines
    WHERE line NOT IN ('', 'client_id,quali_relation')
), judged AS (
    SELECT line_no, concat(part.quoted_id, part.bare_id) AS id,
        replace(concat(part.quoted_label, part.bare_label), '""', '"') AS label,
        CASE WHEN part.comma IS DISTINCT FROM ',' THEN 'bad_shape'
             WHEN regexp_full_match(id, '[0-9]{1,18}') THEN 'ok'
             ELSE 'bad_id' END AS status
    FROM split
)
SELECT line_no, status, if(status = 'ok', id, NULL)::BIGINT AS client_id,
    if(status = 'ok', nullif(label, ''), NULL) AS quali_relation
FROM judged
