"""DuckDB SQL equivalents of the jobs in :mod:`.ingest`."""

from __future__ import annotations

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_TYPE_PATTERNS = {
    "INT": "-?[0-9]+",
    "DOUBLE": r"-?[0-9]+(\.[0-9]+)?",
    "DATE": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
_TYPED_REVIEW_COLUMNS = {
    "stars": "INT",
    "date": "DATE",
    "useful": "INT",
    "funny": "INT",
    "cool": "INT",
}
_REVIEW_COLUMNS = (
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "date",
    "text",
    "useful",
    "funny",
    "cool",
)


def _split_fields(record: str) -> str:
    unquoted = """nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')"""
    return f"""if(regexp_full_match({record}, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*'),
        [{unquoted} FOR f IN regexp_extract_all({record} || ',', '{_FIELD_PATTERN},', 1)], NULL)"""


def _try_cast(expr: str, data_type: str | None) -> str:
    if data_type is None:
        return expr
    return f"if(regexp_full_match({expr}, '{_TYPE_PATTERNS[data_type]}'), TRY_CAST({expr} AS {data_type}), NULL)"


def _is_invalid(expr: str, data_type: str) -> str:
    return f"({expr} IS NOT NULL AND {_try_cast(expr, data_type)} IS NULL)"


def _json_id(document: str, key: str) -> str:
    return f"if(json_type({document}, '$.{key}') IN ('VARCHAR', 'BIGINT', 'UBIGINT'), {document} ->> '$.{key}', NULL)"


BUSINESS_CSV_INGEST = f"""
    SELECT line_id, status, v[1] AS business_id, v[2] AS name, v[3] AS neighborhood,
        v[4]::DOUBLE AS latitude, v[5]::DOUBLE AS longitude, v[6] AS categories
    FROM (
        SELECT line_id, CASE
            WHEN line = 'business_id,name,neighborhood,latitude,longitude,categories' THEN 'header'
            WHEN len(fields) IS DISTINCT FROM 6 THEN 'malformed'
            WHEN fields[1] IS NULL THEN 'missing_id'
            WHEN {_is_invalid("fields[4]", "DOUBLE")} OR {_is_invalid("fields[5]", "DOUBLE")} THEN 'bad_number'
            ELSE 'ok' END AS status,
            if(status = 'ok', fields, NULL) AS v
        FROM (SELECT *, {_split_fields("line")} AS fields FROM business_lines))"""

_RECORDS = f"""(
    WITH lines AS (
        SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no, len(parts) AS n_lines
        FROM (SELECT file_id, string_split(content, chr(10)) AS parts FROM review_files)),
    marked AS (
        SELECT *, (sum(n_quotes) OVER (PARTITION BY file_id ORDER BY line_no) - n_quotes) % 2 = 0 AS opens
        FROM (SELECT *, len(line) - len(replace(line, '"', '')) AS n_quotes FROM lines)),
    joined AS (
        SELECT file_id, place, string_agg(line, chr(10) ORDER BY line_no) AS raw, bool_and(line_no < n_lines) AS ended
        FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY file_id ORDER BY line_no) AS place FROM marked)
        GROUP BY ALL),
    split AS (
        SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place)::INT - 1 AS record_no,
            {_split_fields("record")} AS fields
        FROM (SELECT *, if(ended AND raw[-1] = chr(13), raw[:-2], raw) AS record FROM joined) WHERE record != '')
    SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY record_no) AS names FROM split)"""

REVIEW_CSV_INGEST = f"""
    SELECT file_id, record_no, CASE
        WHEN NOT coalesce(len(fields) = len(names), false) THEN 'malformed'
        WHEN raw_review_id IS NULL THEN 'missing_id'
        WHEN {" OR ".join(_is_invalid(f"raw_{name}", data_type) for name, data_type in _TYPED_REVIEW_COLUMNS.items())}
            THEN 'bad_value'
        ELSE 'ok' END AS status,
        {", ".join(
            f"if(status = 'ok', {_try_cast(f'raw_{name}', _TYPED_REVIEW_COLUMNS.get(name))}, NULL) AS {name}"
            for name in _REVIEW_COLUMNS
        )}
    FROM (
        SELECT *, {", ".join(f"fields[list_position(names, '{name}')] AS raw_{name}" for name in _REVIEW_COLUMNS)}
        FROM {_RECORDS} WHERE record_no > 0)"""

CSV_TYPE_INFERENCE = f"""
    SELECT file_id, column_no::INT AS column_no, coalesce(name, '') AS column_name, CASE
        WHEN count(cell) = 0 THEN 'string'
        WHEN count({_try_cast("cell", "INT")}) = count(cell) THEN 'int'
        WHEN count({_try_cast("cell", "DOUBLE")}) = count(cell) THEN 'double'
        WHEN count({_try_cast("cell", "DATE")}) = count(cell) THEN 'date'
        ELSE 'string' END AS inferred_type,
        count(cell) AS n_values
    FROM (
        SELECT file_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS name,
            unnest(if(record_no > 0, fields, [])) AS cell
        FROM {_RECORDS} WHERE len(fields) = len(names))
    GROUP BY file_id, column_no, name"""

VALID_SUBMISSIONS = f"""(
    SELECT submission_id, sent_at, {_json_id("document", "user_id")} AS user_id,
        json_extract(document, '$.reviews[*]') AS entries
    FROM (SELECT DISTINCT submission_id, sent_at, if(json_valid(payload), payload, NULL) AS document FROM submissions)
    WHERE user_id IS NOT NULL AND json_type(document, '$.reviews') = 'ARRAY')"""

SUBMITTED_ENTRIES = f"""(
    SELECT submission_id, sent_at, entry_no::INT AS entry_no, user_id,
        {_json_id("entry", "business_id")} AS business_id,
        TRY_CAST(trunc(CASE
            WHEN json_type(entry, '$.stars') = 'VARCHAR' THEN {_try_cast("(entry ->> '$.stars')", "DOUBLE")}
            ELSE TRY_CAST(entry ->> '$.stars' AS DOUBLE) END) AS INT) AS stars
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
        FROM {VALID_SUBMISSIONS}))"""

SUBMITTED_RATINGS = f"(SELECT * FROM {SUBMITTED_ENTRIES} WHERE business_id IS NOT NULL AND stars IS NOT NULL)"

JSON_RATINGS_INGEST = f"SELECT * EXCLUDE (sent_at) FROM {SUBMITTED_ENTRIES}"

SUBMITTED_STAR_COUNTS = (
    f"SELECT stars, count(*) AS n_entries FROM {SUBMITTED_ENTRIES} GROUP BY stars"
)

QUOTED_LINE_FIELDS = """
    SELECT line_id, (len(cuts) - 1)::INT AS n_fields,
        line[cuts[2] + 1:cuts[3] - 1] || ', ' || line[cuts[3] + 1:cuts[4] - 1] AS joined
    FROM (
        SELECT *, [0] || [i FOR i IN range(1, len(line) + 1)
            IF line[i] = ',' AND len(string_split(line[i:], '"')) % 2 = 1] || [len(line) + 1] AS cuts
        FROM business_lines)"""

REVIEWS_CSV_EXPORT = """
    SELECT * REPLACE (
        nullif(review_id, '') AS review_id, nullif(user_id, '') AS user_id, nullif(business_id, '') AS business_id,
        nullif(text, '') AS text)
    FROM reviews"""

LISTING_CSV_EXPORT = """
    SELECT * REPLACE (
        nullif(name, '') AS name, nullif(neighborhood, '') AS neighborhood, nullif(categories, '') AS categories)
    FROM businesses"""
