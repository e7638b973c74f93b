-- Each document's measures, the boilerplate lines of its source that it holds, and whether it stays.
WITH RECURSIVE texts AS (
    SELECT doc_id, {'name': source} AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, unnest([{'place': i, 'three': words[i:i + 2]} FOR i IN range(1, len(words) - 1)], max_depth := 2)
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), lines AS (
    SELECT *, lower(regexp_replace(line, '\PL+', '', 'g')) AS letters
    FROM (SELECT doc_id, host, md5(body) AS content, unnest(string_split(body, chr(10))) AS line FROM texts)
    WHERE letters != ''
), sketches AS (
    SELECT host, md5(body) AS content,
        [md5(array_to_string(words[i:i + 2], ' ')) FOR i IN range(1, greatest(len(words) - 1, 2))] AS digests,
        list_sort(list_distinct([digest[:7] FOR digest IN list_sort(list_distinct(digests))[:64]])) AS sketch
    FROM texts
), holders AS MATERIALIZED (
    SELECT DISTINCT host, letters, sketch
    FROM (
        SELECT DISTINCT host, letters, content FROM lines
        QUALIFY count(DISTINCT content) OVER (PARTITION BY host, letters) > 4
    ) JOIN sketches USING (host, content)
), picks AS (
    -- Near copies count once: each step picks a further holder that is unlike all those picked before.
    SELECT host, letters, [min(sketch)] AS picked FROM holders GROUP BY host, letters
    UNION ALL
    SELECT host, letters, list_append(picked, min(sketch))
    FROM picks JOIN holders USING (host, letters)
    WHERE len(picked) <= 4 AND NOT list_bool_or(
        [100 * len(list_intersect(sketch, other)) >= 75 * greatest(len(sketch), len(other)) FOR other IN picked]
    )
    GROUP BY host, letters, picked
), losses AS (
    SELECT doc_id, count(*) AS lost_lines,
        sum(len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')))::BIGINT AS lost_words
    FROM lines SEMI JOIN (FROM picks WHERE len(picked) > 4) USING (host, letters)
    GROUP BY doc_id
), measured AS (
    SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS worded
    FROM texts LEFT JOIN repeats USING (doc_id) LEFT JOIN losses USING (doc_id)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(worded) - len(list_distinct(worded)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    coalesce(lost_lines, 0) AS n_removed_lines, coalesce(lost_words, 0) AS n_removed_words,
    NOT base_failed AND 2 * n_removed_words <= n_words AND n_words - n_removed_words >= 50 AS kept
FROM measured
