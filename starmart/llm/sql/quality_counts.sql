-- The text statistics and the fixed limits; the outlier verdict has no SQL.
WITH texts AS (
    SELECT *, [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (${spaced_words})
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS first,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS trigram
    FROM texts
), repeats AS (
    SELECT doc_id, len(list_distinct(flatten(list([first, first + 1, first + 2])))) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, trigram) > 1)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
