"""Reference SQL (DuckDB dialect) for the reports, used to validate the operators on small data.

All queries compare the actual words by brute force and assume that no id has two different texts.
"""

_DOCUMENT_WORDS_SQL = r"""
    SELECT DISTINCT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words
    FROM documents
"""

REPEATED_WORDS_SQL = f"""
WITH texts AS ({_DOCUMENT_WORDS_SQL}),
words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
        unnest(words) AS word
    FROM texts
),
passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER alike > 1 AS starts_repeat
    FROM passages
    WINDOW alike AS (PARTITION BY passage ORDER BY doc_id NULLS LAST, place)
),
judged AS (
    SELECT doc_id, place, word, bool_or(starts_repeat) OVER behind AS removed
    FROM repeats
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
),
cut AS (
    SELECT doc_id, count(*) AS n_words, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM judged
    GROUP BY doc_id
)
SELECT documents.doc_id, coalesce(cut.n_words, 0) AS n_words,
    coalesce(cut.n_removed, 0) AS n_removed, sha256(coalesce(cut.kept, '')) AS kept_sha256
FROM documents LEFT JOIN cut ON documents.doc_id IS NOT DISTINCT FROM cut.doc_id
"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS ({_DOCUMENT_WORDS_SQL} WHERE doc_id IS NOT NULL),
sets AS (
    SELECT doc_id, list_distinct([
        coalesce(array_to_string(words[place : place + 4], ' '), '')
        FOR place IN generate_series(1, greatest(len(words) - 4, 1))
    ]) AS shingles
    FROM texts
),
shingles AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id,
        count(*) / (one.size + other.size - count(*)) AS similarity
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING similarity >= 0.8
),
reached AS (
    SELECT doc_id, other_id FROM links
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
),
classes AS (SELECT doc_id, min(other_id) AS class_id FROM reached GROUP BY doc_id)
SELECT doc_id, class_id, count(*) - 1 AS n_links, count(*) FILTER (similarity = 1) - 1 AS n_copies
FROM links JOIN classes USING (doc_id)
GROUP BY doc_id, class_id
"""

_TERMS_SQL = r"""unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    ))"""

BEST_MATCHES_SQL = f"""
WITH terms AS (SELECT doc_id, {_TERMS_SQL} AS term FROM documents),
asked AS (SELECT item_id, {_TERMS_SQL} AS term FROM benchmark),
postings AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n,
        count(*) OVER (PARTITION BY term) AS df, count(DISTINCT doc_id) OVER () AS all_documents,
        sum(count(*)) OVER () AS all_terms
    FROM terms
    GROUP BY doc_id, term
),
impacts AS (
    SELECT doc_id, term, floor(1000 * ln((2 * all_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * all_documents // all_terms)))
        AS impact
    FROM postings
),
scores AS (
    SELECT item_id, doc_id, sum(impact)::BIGINT AS score
    FROM asked JOIN impacts USING (term)
    GROUP BY item_id, doc_id
    HAVING score > 0
)
SELECT item_id, row_number() OVER best_first::INTEGER AS rank, doc_id, score
FROM scores
WINDOW best_first AS (PARTITION BY item_id ORDER BY score DESC, doc_id)
QUALIFY rank <= 20
"""
