"""Strict JSON parsing that optionally preserves each value's JSON type.

Only the leading object is parsed and trailing text is ignored. For duplicate keys, the last value wins.

``from_json`` with string fields accepts any value, but returns the same string for ``7.9`` and ``"7.9"``,
or for ``{}`` and ``"{}"``. Validation needs to distinguish them, so a space is inserted after every
delimiting quote before parsing: outside a string it is ignored as whitespace, and inside one it acts as
a type marker. Each field is then returned as a *token*: a string as its contents prefixed with a space,
JSON null as null, and any other value as its JSON text.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_MARKER = " "
_CORRUPT_RECORD_COLUMN = "malformed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_STRING_OR_NUMBER_PATTERN = (
    r'(?s)"((?:[^"\\]++|\\.)*+)"?|(-?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)'
)


def _mark_strings(text: Column) -> Column:
    """Rewrite escaped backslashes and quotes as Unicode escapes, then mark the remaining (delimiting) quotes."""
    escaped = text
    for char in ("\\", '"'):
        escaped = F.replace(escaped, F.lit(f"\\{char}"), F.lit(f"\\u{ord(char):04x}"))
    return F.replace(
        F.when(text.contains(r"\""), escaped).otherwise(text),
        F.lit('"'),
        F.lit('"' + _STRING_MARKER),
    )


def parse_string_fields(text: Column, fields: Sequence[str]) -> Column:
    """Parse the fields into a struct of strings, regardless of JSON type. Validate it with :func:`is_object`."""
    schema = ", ".join(
        f"`{field}` string" for field in (*fields, _CORRUPT_RECORD_COLUMN)
    )
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_ambiguous_field(text: Column, parsed: Column, field: str) -> Column:
    """Return whether a field from :func:`parse_string_fields` may be an object, array or reformatted number.

    The parser normalizes fractions, exponents and -0. A value that looks normalized is unambiguous if, in the
    raw JSON, its key is never followed by an unquoted number and no key could contain Unicode-escaped letters.
    """
    value = parsed[field]
    # Nearly all timestamps and names contain a space, so this check short-circuits the regex for them.
    maybe_reformatted = ~value.contains(" ") & value.rlike(
        r'\A(?:-?[0-9]++\.[-0-9E]++|0|"-?Infinity")\z'
    )
    has_unquoted_number = text.rlike(rf'{field}"\s*+:\s*+[-0-9]')
    return is_nested(value) | (
        maybe_reformatted & (has_unquoted_number | _has_escaped_letters(text))
    )


def may_have_duplicate_key(text: Column, field: str) -> Column:
    """Return whether the key may appear more than once. False positives are possible; false negatives are not."""
    return _occurs_twice(text, f'{field}"') | _has_escaped_letters(text)


def may_have_nested_value(text: Column, fields: Sequence[str]) -> Column:
    """Return false only if none of these fields can hold an object or array. Only unescaped keys are checked."""
    has_brackets = text.contains("[") | _occurs_twice(text, "{")
    return has_brackets & text.rlike(rf'(?:{"|".join(fields)})"\s*+:\s*+[\[{{]')


def _occurs_twice(text: Column, substring: str) -> Column:
    return F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    ) > len(substring)


def _has_escaped_letters(text: Column) -> Column:
    return text.contains(r"\u00") & text.rlike(r"\\u00[4-7]")


def parse_tokens(text: Column, fields: Sequence[str]) -> Column:
    """Parse the fields as tokens. Read the result with :func:`is_object` and :func:`get_token`."""
    return parse_string_fields(
        _mark_strings(text), [_STRING_MARKER + field for field in fields]
    )


def parse_members(text: Column) -> Column:
    """Parse all top-level fields into a token map, preserving order and duplicates; null if not a strict object."""
    return F.from_json(_mark_strings(text), "map<string, string>", _STRICT_JSON_OPTIONS)


def parse_raw_members(text: Column) -> Column:
    """Parse valid JSON like :func:`parse_members`, but into plain strings, keeping ``1.50`` and ``1e3`` verbatim."""
    return F.from_json(
        F.regexp_replace(text, _STRING_OR_NUMBER_PATTERN, '"$1$2"'),
        "map<string, string>",
        _STRICT_JSON_OPTIONS,
    )


def get_member_strings(members: Column, fields: Sequence[str]) -> Column:
    """Return all values for the given keys from a :func:`parse_raw_members` result, in order."""
    return F.filter(F.map_entries(members), lambda member: member["key"].isin(*fields))[
        "value"
    ]


def get_member_tokens(members: Column, fields: Sequence[str]) -> Column:
    """Return all tokens for the given keys from a :func:`parse_members` result, in order."""
    return get_member_strings(members, [_STRING_MARKER + field for field in fields])


def is_object(parsed: Column) -> Column:
    """Return whether the input parsed as a complete, strict JSON object; never null."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def get_token(parsed: Column, field: str) -> Column:
    """Return one field from a :func:`parse_tokens` result, or null if the field is null or missing."""
    return parsed[_STRING_MARKER + field]


def is_string(value: Column) -> Column:
    """Return whether a token is a JSON string."""
    return value.startswith(_STRING_MARKER)


def is_nested(value: Column) -> Column:
    """Return whether a token is a JSON object or array."""
    return value.startswith("{") | value.startswith("[")


def is_number(value: Column) -> Column:
    """Return whether a token is a JSON number."""
    return ~(is_string(value) | is_nested(value) | value.isin("true", "false"))


def json_type(value: Column) -> Column:
    """Return a token's JSON type: null, string, object, array, boolean or number."""
    return (
        F.when(value.isNull(), "null")
        .when(is_string(value), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def as_string(value: Column) -> Column:
    """Return the contents of a string token; null for any other token."""
    return F.when(is_string(value), F.substr(value, F.lit(len(_STRING_MARKER) + 1)))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer token that fits in 64 bits to bigint; null for any other token."""
    return F.when(value.rlike(r"\A-?[0-9]++\z"), value.try_cast("bigint"))


def as_double(value: Column) -> Column:
    """Cast a number token, or the string NaN, Infinity or -Infinity, to double; null for any other token.

    The parser returns a number that overflows as the quoted string Infinity.
    """
    is_numeric = is_number(value) | as_string(value).isin(
        "NaN", "Infinity", "-Infinity"
    )
    return F.when(
        is_numeric, F.btrim(value, F.lit('"' + _STRING_MARKER)).try_cast("double")
    )


def as_strings(value: Column) -> Column:
    """Return the elements of an array token that contains only strings; null for any other token."""
    items = F.from_json(F.when(value.startswith("["), value), "array<string>")
    return F.when(F.forall(items, is_string), F.transform(items, as_string))
