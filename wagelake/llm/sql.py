"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

SOURCE_DIVERGENCE = r"""
WITH docs AS (
    SELECT row_number() OVER () AS number, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), words AS MATERIALIZED (
    SELECT number, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term,
        1 + 1000000000 * (count(*)::HUGEINT + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM words GROUP BY lang, term HAVING count(DISTINCT number) >= 3
), sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*)::HUGEINT AS n FROM words GROUP BY ALL),
rated AS MATERIALIZED (
    SELECT lang, source, term, n, q,
        1 + 1000000000 * (coalesce(n, 0) + 1) // sum(coalesce(n, 0) + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
), sums AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM rated a JOIN rated b USING (lang, term) GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang))
    LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM rated WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""
