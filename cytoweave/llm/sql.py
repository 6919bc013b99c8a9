"""Reference implementations of selected corpus jobs in DuckDB SQL, over views named after the input tables."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL SELECT true, item_id, text FROM benchmark
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM worded WHERE is_item AND len(words) > 0
), doc_words AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded WHERE NOT is_item
), ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM doc_words
), doc_windows AS (
    SELECT doc_id, place, width, array_to_string(words[:width], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM doc_windows JOIN item_windows USING (width, passage)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(place) > 0 AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item GROUP BY id
"""

COMMON_LINE_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, line_key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g') AS chars
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS passage
    FROM split
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word_place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS word_place FROM repeated) GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(chars) AS word_chars, len(lines) AS n_lines,
        length(regexp_replace(chars, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        length(regexp_replace(chars, '[^\p{L}\p{M}]+', '', 'g')) AS n_letters,
        length(regexp_replace(chars, '[^\p{Lu}]+', '', 'g')) AS n_capitals,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
        len([line FOR line IN lines IF regexp_matches(line, '[.!?"''”’»。！？][\x20\x09-\x0D]*$')]) AS n_closed_lines
    FROM split LEFT JOIN covered USING (doc_id)
), judged AS (
    SELECT *, (n_words < 10)::BIGINT
        + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 25 * n_words)::BIGINT
        + 8 * (100 * n_letters < 40 * word_chars)::BIGINT
        + 16 * (100 * n_capitals > 60 * n_letters)::BIGINT
        + 32 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
        + 64 * (100 * n_dup_lines > 30 * n_lines)::BIGINT
        + 128 * (100 * n_closed_lines < 12 * n_lines)::BIGINT
        + 256 * (n_words > 100000)::BIGINT AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, (failed_rules & 3) != 0 AS base_failed,
    (failed_rules & 63) = 0 AS kept, failed_rules, 'standard-1' AS policy_version
FROM judged
"""
