"""Brute-force DuckDB reference queries for the corpus jobs, covering the outputs that do not depend on a model."""

_TEXTS = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"
_WORDS = r"regexp_extract_all(lower(text), '[\pL\pM\pN]+')"
_ASCII_CASE_MAP = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_NON_WORD_CHAR = r"[^\pL\pM\pN]"
_SENTENCE_BREAK = r'[\n.?!:;"“”。？！：；]'

VERBATIM_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, text, ' ' || array_to_string({_WORDS}, ' ') || ' ' AS words FROM {_TEXTS}),
items AS (SELECT ' ' || array_to_string({_WORDS}, ' ') || ' ' AS item FROM benchmark WHERE len({_WORDS}) >= 5),
sentences AS (
    SELECT '(^|{_SENTENCE_BREAK}){_NON_WORD_CHAR}*' || array_to_string({_WORDS}, '{_NON_WORD_CHAR}+')
        || '{_NON_WORD_CHAR}*($|{_SENTENCE_BREAK})' AS sentence
    FROM benchmark WHERE len({_WORDS}) BETWEEN 1 AND 4)
SELECT doc_id, EXISTS (FROM items WHERE contains(words, item))
    OR EXISTS (FROM sentences WHERE regexp_matches(lower(text), sentence)) AS contaminated
FROM texts"""

URL_RULE_MATCHES = f"""
WITH rules(rule_host, rule_path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')),
urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1), {_ASCII_CASE_MAP}) AS host,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL"""

# A lazy prefix on each pattern splits the text into segments ending in a match; cumulative lengths give the offsets.
SECRET_PATTERN_MATCHES = f"""
WITH patterns(place, kind, pattern, min_length) AS (VALUES
    (1, 'assign', '(?:[pP][aA][sS][sS][wW](?:[oO][rR])?[dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]'
        || '|[aA][pP][iI]_?[kK][eE][yY])["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 8),
    (2, 'access', '(AKIA[A-Z0-9]+)', 16),
    (3, 'hex', '([0-9a-f]+)', 32)),
stretches AS (
    SELECT doc_id, place, kind, min_length, regexp_extract_all(text, '(?s).*?' || pattern) AS parts,
        regexp_extract_all(text, '(?s).*?' || pattern, 1) AS secrets
    FROM {_TEXTS}, patterns),
matches AS (
    SELECT *, sum(length(part)) OVER (PARTITION BY doc_id, place ORDER BY number) AS finish
    FROM (
        SELECT doc_id, place, kind, min_length, unnest(parts) AS part, length(unnest(secrets)) AS size,
            generate_subscripts(parts, 1) AS number
        FROM stretches)
    QUALIFY size >= min_length)
SELECT doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(kind || ':' || finish - size || ':' || finish, ',' ORDER BY finish - size, place), ''))
        AS base_sha256
FROM documents LEFT JOIN matches USING (doc_id) GROUP BY doc_id"""

REPEATED_SPAN_COUNTS = f"""
WITH starts AS (SELECT doc_id, encode(text) AS data FROM {_TEXTS}),
strings AS (
    SELECT doc_id, unnest(range(1, octet_length(data) - 48)) AS start,
        unnest([data[i : i + 49] FOR i IN range(1, octet_length(data) - 48)]) AS string
    FROM starts),
copies AS (SELECT doc_id, start FROM strings QUALIFY doc_id > min(doc_id) OVER (PARTITION BY string)),
steps AS (SELECT doc_id, start - lag(start, 1, -99) OVER (PARTITION BY doc_id ORDER BY start) AS step FROM copies),
counts AS (SELECT doc_id, sum(least(step, 50)) AS n_removed, count_if(step > 50) AS n_spans FROM steps GROUP BY doc_id)
SELECT doc_id, strlen(text) AS n_bytes, coalesce(n_removed, 0)::BIGINT AS n_removed,
    coalesce(n_spans, 0)::BIGINT AS n_spans
FROM {_TEXTS} LEFT JOIN counts USING (doc_id)"""

REPEATED_LINE_REPORT = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM {_TEXTS})),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), {_ASCII_CASE_MAP}) AS key FROM lines),
owners AS (
    SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (owner != doc_id) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(owner = doc_id, true)), ''))
        AS kept_sha256
FROM keyed LEFT JOIN owners USING (key) GROUP BY doc_id"""

DECODED_DIGESTS = f"SELECT doc_id, sha256(text) AS decoded_sha256 FROM {_TEXTS}"

NEAR_DUPLICATE_PAIRS = f"""
WITH shingles AS (
    SELECT doc_id, unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(2, len(words) - 3))])
        AS shingle
    FROM (SELECT doc_id, {_WORDS} AS words FROM {_TEXTS}) WHERE len(words) > 0),
bags AS (
    SELECT doc_id, shingle, count(*) AS weight, sum(count(*)) OVER (PARTITION BY doc_id) AS size
    FROM shingles GROUP BY doc_id, shingle)
SELECT x.doc_id AS a, y.doc_id AS b
FROM bags x JOIN bags y ON x.shingle = y.shingle AND x.doc_id < y.doc_id
GROUP BY x.doc_id, y.doc_id, x.size, y.size
HAVING 9 * sum(least(x.weight, y.weight)) >= 4 * (x.size + y.size)"""
