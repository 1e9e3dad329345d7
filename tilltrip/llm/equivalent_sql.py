"""Brute-force DuckDB reference queries for the results the jobs must return or include."""

TOP_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER best::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 5
"""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
    ]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = one
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, gram, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + k - 1] FOR i IN range(1, len(words) - k + 2)]) AS gram
        FROM pieces, range(1, 5) AS lengths(k)
    )
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, gram, f AS a, array_to_string(gram, ' ') AS phrase
    FROM counts
    WHERE len(gram) > 1 AND f >= 30
), inside AS (
    SELECT lang, a, unnest([gram[1:2], gram[2:3], gram[3:4], gram[1:-2], gram[2:]]) AS gram
    FROM candidates
    WHERE len(candidates.gram) > 2
), weakest AS (
    SELECT c.lang, c.gram, phrase, a, x.f AS l, y.f AS r, 2000000 * a::HUGEINT // (l + r) AS score
    FROM (SELECT *, unnest(range(1, len(gram))) AS k FROM candidates) c
    JOIN counts x ON x.lang = c.lang AND x.gram = c.gram[1:k]
    JOIN counts y ON y.lang = c.lang AND y.gram = c.gram[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER best AS rank, phrase, a, l, r, n, score::BIGINT AS score
FROM weakest w
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE NOT EXISTS (FROM inside i WHERE (i.lang, i.gram) = (w.lang, w.gram) AND 100 * i.a >= 80 * w.a)
WINDOW best AS (PARTITION BY lang ORDER BY score DESC, a DESC, phrase)
QUALIFY rank <= 2000
"""

# Covers only the license scan columns that are derived from fixed phrase matches.
LICENSE_PHRASES = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), labelled AS (
    SELECT doc_id, [
        CASE
            WHEN words[i:i + 1] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[i:i + 2] = ['general', 'public', 'license'] THEN 'gpl'
            WHEN words[i:i + 2] = ['all', 'rights', 'reserved'] THEN 'reserved'
        END
        FOR i IN range(1, len(words) + 1)
    ] AS found
    FROM worded
)
SELECT
    doc_id,
    len(found) AS n_words,
    len(starts) AS n_base,
    list_min(starts) AS first_word,
    list_max(starts) AS last_word,
    coalesce(array_to_string(list_sort(list_distinct(found)), ','), '') AS base_labels
FROM (
    SELECT *, [i FOR i IN range(len(found)) IF found[i + 1] IS NOT NULL] AS starts FROM labelled
)
"""

# Pairs of normalized lines with edit similarity >= 0.85, limited to those that share half their
# words and a word trigram. Non-ASCII letters are mapped to ASCII because DuckDB counts byte edits.
SIMILAR_LINES = r"""
WITH lines AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY length(line), line) AS id, line, split(line, ' ') AS words
    FROM (
        SELECT DISTINCT trim(regexp_replace(
            lower(unnest(split(text, chr(10)))), '[^\p{L}\p{M}\p{N}]+', ' ', 'g'
        )) AS line
        FROM documents
    )
), runs AS MATERIALIZED (
    SELECT DISTINCT id, hash(run) AS run
    FROM (SELECT id, unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS run FROM lines)
    WHERE length(array_to_string(run, '')) > 12
), candidates AS MATERIALIZED (
    SELECT a.line AS longer, b.line AS shorter
    FROM (SELECT DISTINCT x.id AS one, y.id AS other FROM runs x JOIN runs y USING (run))
    JOIN lines a ON a.id = one
    JOIN lines b ON b.id = other
    WHERE one > other AND 100 * length(b.line) >= 85 * length(a.line)
        AND 2 * len(list_intersect(a.words, b.words)) >= list_unique(a.words)
), alphabet AS (
    SELECT string_agg(DISTINCT letter, '') AS wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM (SELECT unnest(regexp_extract_all(longer || shorter, '[^ -~]')) AS letter FROM candidates)
)
SELECT longer, shorter
FROM candidates, alphabet
WHERE 100 * levenshtein(translate(longer, wide, narrow), translate(shorter, wide, narrow))
    <= 15 * length(longer)
"""
