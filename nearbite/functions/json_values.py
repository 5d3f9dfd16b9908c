"""Parse loosely typed JSON with Spark's variant type, which distinguishes strings from other value types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nearbite.functions.csv_text import truncate_to_int

# Spark rounds numbers with more than 38 digits, so long numbers under keys ending in "_id" are parsed as strings.
_LONG_ID = r'(_id"\s*:\s*)(-?[1-9][0-9]{18,}+)(?:\.0+)?(?=\s*[,}])'
# A double with more significant digits than this may have lost precision.
_EXACT_DIGITS = 15


def parse_document(text: Column) -> Column:
    """Parse ``text`` as a variant. Return null unless the entire input is a single valid JSON value."""
    text = F.regexp_replace(text, _LONG_ID, '$1"$2"')
    # Spark stops parsing after the first value. To detect trailing content, wrap the text in an array followed by
    # its checksum, which is parsed as the second element only if nothing else follows the value.
    checksum = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )

    def unwrap_if_valid(pair: Column) -> Column:
        checksum_matches = F.try_variant_get(pair, "$[1]", "bigint") == checksum
        return F.when(checksum_matches, F.try_variant_get(pair, "$[0]", "variant"))

    return F.transform(F.array(wrapped), unwrap_if_valid)[0]


def identifier_at(document: Column, path: str) -> Column:
    """Extract the id at ``path``: strings unchanged, whole numbers as digit strings, and null for anything else."""
    # Strings are the only JSON values that can be cast to binary.
    string_value = F.try_variant_get(document, path, "binary").cast("string")
    number = F.try_variant_get(document, path, "string")
    parts = (
        F.regexp_extract(
            number, r"\A(-?[0-9]+)(?:\.([0-9]*?)0*)?(?:E([0-9]+))?\z", group
        )
        for group in (1, 2, 3)
    )
    integer_part, fraction, exponent = parts
    shift = F.zeroifnull(exponent.try_cast("int"))
    is_integer = (integer_part != "") & (
        F.length(fraction) <= F.least(shift, F.lit(_EXACT_DIGITS - 1))
    )
    return F.coalesce(
        string_value,
        F.when(is_integer, F.concat(integer_part, F.rpad(fraction, shift, "0"))),
    )


def integer_at(document: Column, path: str) -> Column:
    """Extract the number or decimal string at ``path`` as an int, truncating toward zero.

    Return null for any other value or on 32-bit overflow.
    """
    value_type = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    exponent_fallback = F.when(
        ~value_type.isin("STRING", "BOOLEAN"), F.try_variant_get(document, path, "int")
    )
    return F.coalesce(
        truncate_to_int(F.try_variant_get(document, path, "string")), exponent_fallback
    )
