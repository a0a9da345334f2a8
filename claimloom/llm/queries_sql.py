"""The corpus queries that plain SQL (DuckDB dialect) can state, without regard to speed. The tests compare the two."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::TEXT AS item_id, {_WORDS} AS words, least(len(words), 13) AS size FROM benchmark),
windows AS (
    SELECT item_id, size, unnest([words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM items WHERE size > 0
),
phrases AS (
    SELECT row_no, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)
),
hits AS (SELECT row_no, item_id, unnest(range(start, start + size)) AS word FROM phrases JOIN windows USING (phrase))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words"""

JACCARD_GROUPS = rf"""
WITH RECURSIVE docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM (SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(size - 3, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
),
reached AS (
    SELECT doc_id, doc_id AS one FROM docs UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""

COLLOCATIONS = rf"""
WITH pieces AS MATERIALIZED (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
),
counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f FROM (
        SELECT lang, unnest(flatten([
            [words[n : n + size - 1] FOR n IN range(1, len(words) - size + 2)] FOR size IN [1, 2, 3]
        ])) AS phrase FROM pieces
    ) GROUP BY ALL
),
candidates AS (SELECT lang, phrase, f AS a FROM counts WHERE len(phrase) > 1 AND f >= 10),
scored AS (
    SELECT c.lang, c.phrase AS words, a, head.f AS l, tail.f AS r,
        (1000000 * a::HUGEINT * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(phrase))) AS cut FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = c.phrase[:cut]
    JOIN counts tail ON tail.lang = c.lang AND tail.phrase = c.phrase[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, cut) = 1
),
covers AS (SELECT lang, unnest([phrase[:2], phrase[2:]]) AS words, a AS longer FROM candidates WHERE len(phrase) = 3)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(words, ' ')) AS rank,
    array_to_string(words, ' ') AS phrase, a, l, r, n, score
FROM scored s JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
WHERE NOT EXISTS (SELECT 1 FROM covers c WHERE c.lang = s.lang AND c.words = s.words AND 100 * longer >= 50 * a)
QUALIFY rank <= 2000"""
