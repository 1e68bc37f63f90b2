-- Distances between the sources of each language, and each source's 50 most telling terms, term by term.
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), kept AS (
    SELECT lang, term, count(*) AS lang_uses FROM uses GROUP BY lang, term HAVING count(DISTINCT document) >= 30
), counts AS (
    SELECT lang, source, term, lang_uses, count(document) AS uses
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, uses,
           1 + 1000000000 * (uses + 5)::HUGEINT // sum(uses + 5) OVER of_source AS p,
           1 + 1000000000 * (lang_uses + 5)::HUGEINT // sum(lang_uses + 5) OVER of_source AS q
    FROM counts
    WINDOW of_source AS (PARTITION BY lang, source)
), distances AS (
    SELECT lang, own.source, other.source AS item, sum(abs(own.p - other.p)) AS value
    FROM shares AS own JOIN shares AS other USING (lang, term)
    GROUP BY ALL
), pairs AS (
    SELECT lang, own.source, other.source AS item
    FROM sources AS own JOIN sources AS other USING (lang)
    WHERE own.source <> other.source
), parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 50
