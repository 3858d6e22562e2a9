"""Reference DuckDB SQL for validating selected query results on a small corpus."""

REPEATED_BYTES_SQL = """
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(coalesce(text, '')) AS n_bytes FROM documents
), bytes AS (
    SELECT doc_id, unnest(range(n_bytes)) AS place,
           unnest([digits[2 * i + 1 : 2 * i + 100] FOR i IN range(n_bytes)]) AS onward
    FROM texts
), starts AS (
    SELECT doc_id, place, onward[:2] AS byte,
           length(onward) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY onward) AS is_repeat
    FROM bytes
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (in_text ROWS 49 PRECEDING) AS is_removed,
           bool_or(is_repeat) OVER (in_text ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM starts WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, n_bytes,
       count(*) FILTER (is_removed) AS n_removed,
       count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, n_bytes
"""

REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest([words[i + 1 : i + 13] FOR i IN range(len(words))]) AS onward
    FROM texts
), starts AS (
    SELECT doc_id, place, onward[1] AS word,
           len(onward) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY onward) AS is_repeat
    FROM words
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS is_removed FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

_TERMS = r"""regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
)"""

BENCHMARK_MATCHES_SQL = f"""
WITH uses AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest({_TERMS}) AS term FROM documents) GROUP BY ALL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df, sum(tf) OVER (PARTITION BY doc_id) AS n,
           (SELECT count(DISTINCT doc_id) FROM uses) AS docs, (SELECT sum(tf) FROM uses) AS total
    FROM uses
), gains AS (
    SELECT doc_id, term, floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
           * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * n * docs) // total))) AS gain
    FROM counted
), scores AS (
    SELECT item_id, doc_id, sum(gain)::BIGINT AS score
    FROM (SELECT item_id, unnest(list_distinct({_TERMS})) AS term FROM benchmark) JOIN gains USING (term)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
