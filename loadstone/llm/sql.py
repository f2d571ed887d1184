"""DuckDB reference SQL for the corpus queries, limited to the results that SQL can express."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS_SQL} AS words,
           least(len(words), 13) AS width
    FROM benchmark WHERE len(words) > 0
), windows AS (
    SELECT item, unnest([array_to_string(words[i:i + width - 1], ' ')
                         FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items
), onward AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next_words
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
), passages AS (
    SELECT row_no, width, place, array_to_string(next_words[:width], ' ') AS passage
    FROM onward JOIN (SELECT DISTINCT width FROM items) ON width <= len(next_words)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS item_list
    FROM (SELECT row_no, item, unnest(range(place, place + width)) AS word_no
          FROM passages JOIN windows USING (passage))
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_list, '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (row_no)
"""

# The columns of the quality report that do not depend on the learned rules.
BASE_QUALITY = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), triples AS (
    SELECT row_no, place,
           word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS triple
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW onward AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM triples QUALIFY count(triple) OVER (PARTITION BY row_no, triple) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word_no) AS n_covered
    FROM (SELECT row_no, unnest(range(place, place + 3)) AS word_no FROM repeated)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row_no)
"""

# The columns of the URL filter results that do not depend on the model.
URL_RULE_MATCHES = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
       (SELECT arg_max(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
        WHERE (host = rule_host OR ends_with(host, '.' || rule_host))
          AND starts_with(path, rule_path)) AS rule
FROM parts
"""
