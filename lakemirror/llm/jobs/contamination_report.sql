WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
split AS MATERIALIZED (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
widths AS (SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE kind = 'item' AND len(words) > 0),
runs AS MATERIALIZED (
    SELECT kind, id, width,
        unnest(generate_series(1, len(words) - width + 1)) AS first_word,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN generate_series(1, len(words) - width + 1)])
            AS run
    FROM split JOIN widths ON kind = 'document' OR width = least(len(words), 13)
),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.first_word, d.first_word + d.width)) AS word
    FROM runs d JOIN runs i USING (run)
    WHERE d.kind = 'document' AND i.kind = 'item'
)
SELECT
    id AS doc_id,
    n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE kind = 'document') LEFT JOIN hits USING (id)
GROUP BY id, n_words
