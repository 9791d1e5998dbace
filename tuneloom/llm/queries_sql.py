"""DuckDB SQL for the corpus queries expressible in SQL. They use all-pairs comparisons, so they suit small tables."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS n FROM benchmark),
windows AS (
    SELECT DISTINCT item, n, unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS stretch
    FROM items WHERE n > 0
),
stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS place,
        unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS stretch
    FROM docs, (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(place, place + n)) AS word FROM stretches JOIN windows USING (stretch))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

FREQUENT_LINES = rf"""
WITH docs AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
keyed AS (
    SELECT *, regexp_replace({_LOWERED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (SELECT doc_id, unnest(lines) AS text, generate_subscripts(lines, 1) AS place FROM docs)
),
frequent AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT *, coalesce(doc_id = keeper, true) AS stays FROM keyed LEFT JOIN frequent USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM docs
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM docs
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id, count(*) AS component_size
FROM sets JOIN reached USING (doc_id) GROUP BY doc_id, len(shingles)
"""

RANKED_DOCUMENTS = f"""
WITH uses AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM documents)
    GROUP BY doc_id, term
),
lengths AS (SELECT doc_id, sum(tf) AS n FROM uses GROUP BY doc_id),
corpus AS (SELECT count(*) AS n_docs, sum(n) AS n_terms FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM uses, corpus GROUP BY term, n_docs
),
asked AS (
    SELECT query, item_id, unnest({_ALPHANUMERIC_WORDS}) AS term
    FROM (SELECT *, row_number() OVER () AS query FROM benchmark)
),
scores AS (
    SELECT query, item_id, doc_id,
        sum(weight * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n * n_docs // n_terms))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN uses USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY query, item_id, doc_id HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY query ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 10
"""

INFILLED_DOCUMENTS = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
        [('0x' || sha256('42:' || doc_id)[i : i + 7])::BIGINT FOR i IN [1, 9, 17, 25]] AS draws
    FROM documents
),
pieces AS (
    SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
            WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form,
        coalesce(array_to_string(units[1 : cuts[1]], ''), '') AS prefix,
        coalesce(array_to_string(units[cuts[1] + 1 : cuts[2]], ''), '') AS middle,
        coalesce(array_to_string(units[cuts[2] + 1 : n], ''), '') AS suffix
    FROM docs
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle) ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM pieces
"""
