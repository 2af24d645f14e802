"""Straightforward DuckDB SQL reference implementations of the text jobs."""

_FOLD_CASE_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_NORMALIZED_WORDS = rf"regexp_extract_all({_FOLD_CASE_TEMPLATE.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_LINE_KEY = _FOLD_CASE_TEMPLATE.format(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

BOILERPLATE_LINES = f"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (SELECT *, {_LINE_KEY} AS key FROM lines),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
passages AS (
    SELECT *, count(*) OVER ahead AS width, md5(string_agg(word, ' ') OVER ahead) AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
starts AS (
    SELECT *, width = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM passages
),
judged AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM starts)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_NORMALIZED_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
ngrams AS (
    SELECT item_id, width,
        unnest([array_to_string(words[n : n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS ngram
    FROM items WHERE width > 0
),
split AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next
    FROM words
),
windows AS (
    SELECT doc_id, place, array_to_string(next[1 : width], ' ') AS ngram
    FROM ahead, (SELECT DISTINCT width FROM ngrams)
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM windows JOIN ngrams USING (ngram))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

PAGE_ARCHIVE = """
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload FROM pages),
judged AS (
    SELECT *, nullif(max(page_id) FILTER (strlen(payload) >= 1000) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, url
FROM judged
"""
