"""DuckDB equivalents of the queries in `queries` that can be expressed in plain SQL."""

# Text is hex-encoded, so each byte takes two characters.
REPEATED_TEXT = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
windows AS (
    SELECT doc_id, unnest(range(strlen(digits) // 2)) AS place,
        unnest([decode(raw[2 * i + 1 : 2 * i + 100]) FOR i IN range(strlen(digits) // 2)]) AS bytes
    FROM (SELECT *, encode(digits) AS raw FROM texts)),
judged AS (
    SELECT doc_id, place, left(bytes, 2) AS byte,
        strlen(bytes) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY bytes) AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM judged),
edges AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
    count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
        AS kept_sha256
FROM documents LEFT JOIN edges USING (doc_id) GROUP BY doc_id"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i : i + 4])::INT + 1]
            FOR i IN range(1, 160, 5)], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads"""
