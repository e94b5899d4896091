"""DuckDB reference queries for the text jobs that can be expressed in SQL."""

DOCUMENT_QUALITY = r"""
WITH texts AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM words
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps (step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR n_symbols > 0.1::DOUBLE * n_words
               OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS rule_failed
    FROM texts LEFT JOIN covered USING (doc_id)
), hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count(*) FILTER (rule_failed)::DOUBLE AS failed
    FROM measured WHERE host IS NOT NULL GROUP BY host
), prior AS (
    SELECT sum(n) AS total, sum(failed) / total AS mean, mean * (1 - mean) AS variance,
           sum(failed * failed / n) - total * mean * mean - variance * (count(*) - 1) AS excess,
           variance * (total - sum(n * n) / total - (count(*) - 1)) AS most,
           greatest(2, least(total, if(least(excess, most) > 0, most / excess - 1, total)))
               AS strength
    FROM hosts
), rates AS (
    SELECT host, (failed + mean * strength) / (n + strength) AS rate FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND NOT coalesce(rate > 0.5, false) AS kept, rule_failed, host,
       rate AS host_failure_rate, coalesce(rate > 0.5, false) AS host_rejected
FROM measured LEFT JOIN rates USING (host)
"""
