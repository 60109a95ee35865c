WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM phrases QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps (step)
    GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed
        AND 5 * n_symbols <= n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 3 * n_dup_lines <= 2 * len(lines)
        AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
        AND 2 * len(regexp_extract_all(body, '[^\pL\pM\x20\x09-\x0D]')) <= word_chars AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
