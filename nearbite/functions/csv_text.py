"""Strict CSV parsing for string columns.

Spark's CSV reader silently repairs malformed quoting. Ingestion has to account for every record, so these expressions
distinguish valid records from malformed ones. A double-quoted field may contain commas, line breaks and escaped
(doubled) quotes; any other quote is malformed. Backslash is not an escape character, whitespace is not trimmed, and
empty fields are null.

All patterns use possessive quantifiers, so matching takes linear time and cannot overflow the stack on long input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECORD = r'(?:[^"\r\n]++|"[^"]*+(?:"|\z)|\r(?!\n))++'
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_WELL_FORMED_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
_VERBATIM_FIELD = r'((?:[^",]++|"[^"]*+")*+),'

# Accepted text format for each data type.
_TYPE_PATTERNS = {
    "int": r"\A-?[0-9]++\z",
    "double": r"\A(-?[0-9]++)(?:\.[0-9]++)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def split_records(content: Column) -> Column:
    """Split file content into records on unquoted LF or CRLF, skipping empty lines."""
    return F.regexp_extract_all(content, F.lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields to decode with :func:`field_text`. Return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_CONTENT), 1
    )
    return F.when(record.rlike(_WELL_FORMED_RECORD), fields)


def field_text(field: Column) -> Column:
    """Unescape the quotes in a field from :func:`split_fields`. Return null if the field is empty."""
    return F.nullif(F.replace(field, F.lit('""'), F.lit('"')), F.lit(""))


def parse_as(text: Column, data_type: str) -> Column:
    """Cast ``text`` to ``string``, ``int``, ``double`` or ``date``. Return null unless the format matches exactly."""
    if data_type == "string":
        return text
    return F.when(text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def truncate_to_int(text: Column) -> Column:
    """Truncate a decimal string such as ``4.5`` toward zero. Return null on invalid input or 32-bit overflow."""
    return F.regexp_extract(text, _TYPE_PATTERNS["double"], 1).try_cast("int")


def split_verbatim(line: Column) -> Column:
    """Split a line on each comma followed by an even number of quotes, preserving the quotes in the fields."""
    # Prepend a quote when the count is odd, so the regex can count the quotes before each comma instead of after it.
    pad_length = F.regexp_count(line, F.lit('"')) % 2
    balanced = F.concat(F.repeat(F.lit('"'), pad_length), line, F.lit(","))
    fields = F.regexp_extract_all(balanced, F.lit(_VERBATIM_FIELD), 1)
    return F.transform(
        fields,
        lambda field, i: F.when(i == 0, F.substr(field, pad_length + 1)).otherwise(
            field
        ),
    )
