"""Brute-force DuckDB reference queries that define the expected output of the exact corpus jobs."""


def _shingle_sets_sql(table: str, key: str) -> str:
    """Build SQL for one row per `key` and distinct 5-word shingle; shorter text is one shingle."""
    return rf"""
    SELECT DISTINCT {key}, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM (
        SELECT {key}, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM {table})
    WHERE len(words) > 0"""


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS ({_shingle_sets_sql("documents", "doc_id")}),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other
    FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL"""

BENCHMARK_CONTAMINATION = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS n
    FROM ({_shingle_sets_sql("benchmark", "item_id")})),
matches AS (
    SELECT doc_id, item_id, count(*) / n AS share
    FROM ({_shingle_sets_sql("documents", "doc_id")}) JOIN items USING (shingle)
    GROUP BY doc_id, item_id, n HAVING 100 * count(*) >= 80 * n)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
       coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10"""

REPEATED_WINDOW_REMOVAL = r"""
WITH words AS (
    SELECT doc_id, unnest(ws) AS word, generate_subscripts(ws, 1) AS place,
           unnest(list_transform(
               range(1, len(ws) - 33), lambda i: array_to_string(ws[i:i + 34], ' '))) AS passage
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS ws FROM documents)),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM words),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
           max(page_id) OVER (PARTITION BY payload) AS response_id
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(hex, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) & 31)]), '')
           AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type,
       nullif(response_id, page_id) AS refers_to
FROM payloads"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
sizes AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
occurrences AS (
    SELECT lang, unnest(list_transform(
        range(1, len(words) - k + 2), lambda i: array_to_string(words[i:i + k - 1], ' '))) AS phrase
    FROM pieces, range(1, 6) lengths(k)),
counts AS (SELECT lang, phrase, count(*) AS f FROM occurrences GROUP BY ALL HAVING f >= 100),
cuts AS (
    SELECT lang, phrase, f AS a, words, unnest(range(1, len(words))) AS k
    FROM (SELECT *, string_split(phrase, ' ') AS words FROM counts) c
    WHERE NOT EXISTS (
        SELECT 1 FROM counts longer
        WHERE longer.lang = c.lang AND longer.phrase <> c.phrase AND longer.f >= c.f
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))),
scores AS (
    SELECT c.lang, c.phrase, a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * a * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM cuts c JOIN sizes USING (lang)
    JOIN counts head ON head.lang = c.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts rest ON rest.lang = c.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scores QUALIFY rank <= 2000"""
