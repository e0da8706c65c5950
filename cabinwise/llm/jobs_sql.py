"""Brute-force DuckDB SQL reference queries for some of the `jobs`."""

ARCHIVED_PAGES_SQL = """
    SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
           if(is_revisit, 'revisit', 'response') AS record_type,
           if(is_revisit, largest, NULL) AS refers_to
    FROM (SELECT *, strlen(payload) AS payload_bytes,
                 max(page_id) OVER (PARTITION BY payload) AS largest,
                 payload_bytes >= 1000 AND page_id < largest AS is_revisit
          FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

TRIMMED_DOCUMENTS_SQL = r"""
    WITH texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    words AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, if(count(*) OVER fifty = 50, string_agg(word, ' ') OVER fifty, NULL) AS content
        FROM words
        WINDOW fifty AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
    judged AS (
        SELECT *, content IS NOT NULL AND min(doc_id) OVER (PARTITION BY content) < doc_id AS seen
        FROM windows),
    marked AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
        FROM judged)
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), ''))
               AS kept_sha256
    FROM texts LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

EMBEDDING_GROUPS_SQL = """
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
    links AS MATERIALIZED (
        SELECT one.vec_id, other.vec_id AS other_id
        FROM usable one JOIN usable other ON one.vec_id <> other.vec_id
        WHERE list_cosine_similarity(one.vector, other.vector) >= 0.9),
    reached AS (
        SELECT vec_id, vec_id AS from_id FROM embeddings
        UNION SELECT other_id, from_id FROM reached JOIN links USING (vec_id))
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
           min(from_id) AS component_id, vec_id = component_id AS kept
    FROM reached GROUP BY vec_id"""

EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
           doc_id = keep_id AS kept, sha256(content) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
          FROM documents)
    WINDOW equal AS (PARTITION BY content)"""
