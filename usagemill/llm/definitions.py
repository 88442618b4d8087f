"""Reference DuckDB SQL for the corpus queries, written for readability rather than scale."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(CAST(item_id AS VARCHAR), ''), text FROM benchmark
), worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT item_id, least(len(words), 13) AS n, array_to_string(words[i : i + 12], ' ') AS phrase
    FROM worded, range(1, greatest(len(words) - 12, 1) + 1) AS starts(i)
    WHERE item_id IS NOT NULL AND len(words) > 0
), phrases AS (
    SELECT doc_id, n, unnest(range(1, len(words) - n + 2)) AS i,
        unnest([array_to_string(words[j : j + n - 1], ' ') FOR j IN range(1, len(words) - n + 2)])
            AS phrase
    FROM worded, (SELECT DISTINCT n FROM windows)
    WHERE item_id IS NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(i, i + n)) AS word
        FROM phrases JOIN windows USING (n, phrase)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
"""

REPETITION_COUNTS = r"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), triples AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS i,
        unnest([words[j : j + 2] FOR j IN range(1, len(words) - 1)]) AS triple
    FROM worded
), repeats AS (
    SELECT doc_id, count(DISTINCT i + step) AS n
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS s(step)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN repeats USING (doc_id)
"""
