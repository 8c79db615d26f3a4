WITH
texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
windows AS (
    SELECT is_item, id, width, unnest(starts) AS start, unnest(list_transform(
        starts, lambda i: array_to_string(words[i:i + width - 1], ' '))) AS phrase
    FROM (
        SELECT *, generate_series(1, len(words) - width + 1) AS starts
        FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
    )
),
hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
        unnest(range(doc.start, doc.start + doc.width)) AS position
    FROM windows doc JOIN windows item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
),
postings AS (
    SELECT id AS doc, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts WHERE NOT is_item
),
slots AS (
    SELECT phrase, width, unnest(string_split(phrase, ' ')) AS word, unnest(range(width)) AS slot
    FROM (SELECT DISTINCT phrase, width FROM windows WHERE is_item)
),
rarest AS (
    SELECT phrase, word, slot
    FROM slots JOIN (SELECT word, count(*) AS uses FROM postings GROUP BY word) USING (word)
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY uses, slot) = 1
),
expected AS MATERIALIZED (
    SELECT doc, phrase, width, anchor, word, anchor + slot AS place
    FROM (SELECT doc, phrase, place - slot AS anchor FROM rarest JOIN postings USING (word))
    JOIN slots USING (phrase)
),
-- Every word stands within two positions of where the rarest word would have it.
nearby AS (
    SELECT doc, phrase
    FROM expected SEMI JOIN (
        SELECT doc, word, unnest(range(place - 2, place + 3)) AS place FROM postings
    ) USING (doc, word, place)
    GROUP BY doc, phrase, width, anchor HAVING count(*) = width
),
matched AS (
    SELECT doc, count(DISTINCT id) AS n_matched
    FROM nearby JOIN windows USING (phrase) WHERE is_item GROUP BY doc
)
SELECT id AS doc_id, n_words,
    count(DISTINCT position) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(position) > 0 AS contaminated,
    coalesce(max(n_matched), 0) - count(DISTINCT item_id) AS n_near_items
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
LEFT JOIN matched ON doc = id
GROUP BY id, n_words
