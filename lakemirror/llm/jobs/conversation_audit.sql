-- The columns that the conversations determine; `formatted_chars` also depends on the template.
WITH turns AS (
    SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role NULLS LAST, text NULLS LAST) AS place
    FROM conversations
),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY place) AS everything,
        coalesce(string_agg(said, '' ORDER BY place) FILTER (speaker = 'assistant'), '') AS trained
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(everything) AS turns_sha256,
    length(trained) AS loss_chars, sha256(trained) AS loss_sha256
FROM joined
