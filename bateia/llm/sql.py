"""DuckDB reference queries for validating the results that can be expressed in SQL."""

EXACT_DUPLICATES = """
WITH digests AS (
    SELECT doc_id,
           sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
               AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(coalesce(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])), 0) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), places AS (
    SELECT lang, words, unnest(range(1, len(words) + 1)) AS place FROM pieces
), grams AS (
    SELECT lang, words[place : place + size - 1] AS gram, count(*) AS f
    FROM places, range(1, 4) sizes(size) WHERE place + size - 1 <= len(words) GROUP BY ALL
), totals AS (
    SELECT lang, CAST(sum(f) AS BIGINT) AS n FROM grams WHERE len(gram) = 1 GROUP BY lang
), candidates AS (
    SELECT * FROM grams WHERE len(gram) > 1 AND f >= 10
), nested AS (
    SELECT lang, unnest([gram[1:2], gram[2:3]]) AS gram, f FROM candidates WHERE len(gram) = 3
), cuts AS (
    SELECT lang, gram, f AS a, unnest(range(1, len(gram))) AS k FROM candidates c
    WHERE NOT EXISTS (FROM nested WHERE nested.lang = c.lang AND nested.gram = c.gram AND 100 * nested.f >= 50 * c.f)
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.gram, ' ') AS phrase, a, head.f AS l, rest.f AS r,
           CAST(1000000 * CAST(a AS HUGEINT) * a // (CAST(head.f AS HUGEINT) * rest.f) AS BIGINT) AS score
    FROM cuts
    JOIN grams head ON head.lang = cuts.lang AND head.gram = cuts.gram[:k]
    JOIN grams rest ON rest.lang = cuts.lang AND rest.gram = cuts.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.gram ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang) QUALIFY rank <= 2000
"""
