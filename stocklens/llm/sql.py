"""Brute-force DuckDB reference queries for the corpus jobs that have an exact result."""

from string import ascii_lowercase, ascii_uppercase

_LOWER_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item,
           regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT DISTINCT item, width, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' ')
    )) AS phrase
    FROM items WHERE width > 0
), phrases AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start, unnest(list_transform(
        range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' ')
    )) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS found
    FROM (
        SELECT doc_id, item, unnest(range(start, start + width)) AS word
        FROM phrases JOIN windows USING (width, phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       found IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i : i + 2], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sized AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n
    HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS reaches FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON reaches = one
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reaches) AS component_id,
       doc_id = min(reaches) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, n FROM sized) USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_page
    FROM pages
), judged AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < last_page AS revisits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN last_page END AS refers_to
FROM judged
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(embedding) = len(list_filter(embedding, lambda x: isfinite(x)))
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array({_LOWER_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), counts AS MATERIALIZED (
    SELECT lang, size, phrase, count(*) AS f
    FROM (
        SELECT lang, size, unnest(list_transform(
            range(1, len(words) - size + 2), lambda i: array_to_string(words[i : i + size - 1], ' ')
        )) AS phrase
        FROM pieces, range(1, 5) sizes(size)
    )
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30
), covers AS (
    SELECT lang, array_to_string(words[i : j], ' ') AS phrase, max(f) AS longer
    FROM candidates, range(1, 5) firsts(i), range(1, 5) lasts(j)
    WHERE i < j AND j <= size AND j - i + 1 < size
    GROUP BY ALL
), scored AS (
    SELECT c.lang, c.phrase, c.f AS a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * c.f // (head.f + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[: k], ' ')
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = array_to_string(words[k + 1 :], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored LEFT JOIN covers USING (lang, phrase)
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000
"""

_TERMS_SQL = rf"regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"

BENCHMARK_SEARCH_SQL = f"""
WITH uses AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents)
    GROUP BY ALL
), norms AS (
    SELECT doc_id, count(*) OVER () AS n_docs, 25 + 75 * n * n_docs // sum(n) OVER () AS m
    FROM (SELECT doc_id, sum(tf) AS n FROM uses GROUP BY doc_id)
), gains AS (
    SELECT doc_id, term,
           floor(1000 * ln((2 * n_docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 8 * m)) AS gain
    FROM uses JOIN norms USING (doc_id)
), scores AS (
    SELECT item_id, doc_id, sum(gain)::BIGINT AS score
    FROM (SELECT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark) JOIN gains USING (term)
    GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
