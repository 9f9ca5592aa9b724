-- The words of each document that lie in 13 consecutive words of an item, or in a shorter item.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text, true AS is_document FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text, false FROM benchmark
), worded AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 13) AS n FROM worded WHERE NOT is_document AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, is_document, n, unnest(range(1, len(words) - n + 2)) AS start,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM worded JOIN lengths ON is_document OR n = least(len(words), 13)
), hit_words AS (
    SELECT doc.doc_id, item.item_id, unnest(range(doc.start, doc.start + doc.n)) AS word_no
    FROM windows AS doc JOIN windows AS item USING (phrase)
    WHERE doc.is_document AND NOT item.is_document
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS hit, count(DISTINCT item_id) AS items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE is_document
