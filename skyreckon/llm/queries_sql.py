"""DuckDB reference SQL used by the tests to verify the corpus queries."""

URL_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

BENCHMARK_SEARCH_RESULTS = r"""
WITH texts AS (
    SELECT true AS asked, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT asked, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(tf) OVER (PARTITION BY id) AS n,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT asked GROUP BY id, term
), impacts AS (
    SELECT doc_id, term, 25 + 75 * n * documents // length AS norm,
           floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * norm)) AS impact
    FROM postings, (SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS length FROM postings)
)
SELECT id AS item_id,
       row_number() OVER (PARTITION BY id ORDER BY sum(impact) DESC, doc_id)::INT AS rank,
       doc_id, sum(impact)::BIGINT AS score
FROM terms JOIN impacts USING (term)
WHERE asked GROUP BY id, doc_id HAVING score > 0 QUALIFY rank <= 10
"""
