"""Serialise and parse message payloads: one object keyed by header names, as JSON or a Python dict repr."""

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.text import rewrite_tokens
from tillstream.schema import HEADER_NAMES, string_schema

_STRING = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
# Matches a list or object and its contents. Java regexes cannot recurse, so the pattern is unrolled 64 levels deep.
_NESTED = reduce(
    lambda inner, _: rf"""[\[{{](?:{_STRING}|[^"'\[\]{{}}]++|{inner})*+[\]}}]""",
    range(64),
    "(?!)",
)
# Tokenises an object into its opening brace, strings, non-string values with their colon, and everything else.
# If a value exceeds the nesting limit, the remaining text is passed to the parser unchanged.
_OBJECT_PARTS = rf"""(?s)\A\s*+\{{|{_STRING}|:\s*+(?:[-0-9][-+.0-9eE]*+|{_NESTED})|[\[{{].*+|[^"':\[{{]++|."""

_ENVELOPE_SCHEMA = (
    f"objects array<struct<{string_schema(HEADER_NAMES.values())}>>, flaw string"
)
_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}


def decode_payload(payload: Column) -> Column:
    """Decode the payload as UTF-8; null if the encoding is invalid."""
    return F.try_validate_utf8(payload.cast("string"))


def to_json_payload() -> Column:
    """Serialise the 15 fields as strict JSON. Nulls are written explicitly to distinguish them from empty strings."""
    fields = F.struct(
        *(F.col(field).alias(header) for field, header in HEADER_NAMES.items())
    )
    return F.to_json(fields, {"ignoreNullFields": "false"}).cast("binary")


def extract_values_fast_path(text: Column) -> Column:
    """Extract the 15 values, one per line, if they are in standard order with no escapes; else return the text as is.

    This covers nearly all payloads, and a single regex match is much faster than JSON parsing and validation.
    """

    def extract_values(quote: str) -> Column:
        value = rf"{quote}([^{quote}\\\x00-\x1f]*+){quote}"
        entries = ", ?+".join(
            f"{quote}{re.escape(header)}{quote}: ?+{value}"
            for header in HEADER_NAMES.values()
        )
        return F.regexp_replace(
            text,
            rf"\A\{{{entries}\}}\z",
            "\n".join(f"${n + 1}" for n in range(len(HEADER_NAMES))),
        )

    return F.when(text.startswith("{'"), extract_values("'")).otherwise(
        extract_values('"')
    )


def parse_envelope(text: Column) -> Column:
    """Parse payload text into an envelope struct. Use `extract_single_object` to get the transaction from it.

    `from_json` stops after the first value and ignores trailing content. To detect this, the payload is wrapped in an
    array followed by a sentinel object holding its digest, which the parser reaches only after consuming the payload.
    """
    # Quote bare values to preserve their text; otherwise the parser would normalise 12.50 to 12.5.
    quoted = rewrite_tokens(text, _OBJECT_PARTS, _quote_bare_value)
    body = F.when(text.rlike(r":\s*+(?:[-\[{]|[0-9]++[.eE])"), quoted).otherwise(text)
    envelope = F.concat(
        F.lit('{"objects":['), body, F.lit(',{"User":"'), _digest(text), F.lit('"}]}')
    )
    return F.from_json(envelope, _ENVELOPE_SCHEMA, _JSON_OPTIONS)


def _quote_bare_value(part: Column) -> Column:
    """Quote a bare value, and repeat the original under an unused key so that the parser still validates it."""
    json_array = F.to_json(F.array(F.regexp_replace(part, r"\A:\s*+", "")))
    json_string = F.substring(json_array, 2, F.length(json_array) - 2)
    is_value = part.startswith(":") & (part != ":")
    return F.when(
        is_value, F.concat(F.lit(":"), json_string, F.lit(',""'), part)
    ).otherwise(part)


def extract_single_object(envelope: Column, text: Column) -> Column:
    """Return the fields keyed by header name; null unless the payload contains exactly one well-formed object."""
    objects = envelope["objects"]
    return F.when(
        envelope["flaw"].isNull() & (F.get(objects, 1)["User"] == _digest(text)),
        F.get(objects, 0),
    )


def _digest(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def repair_dict_text(text: Column) -> Column:
    r"""Convert the Python-specific syntax in a dict repr to JSON.

    Handles `None` values, the escapes `\xhh` and `\Uhhhhhhhh`, and the `None: [...]` entry in which a CSV reader
    stores extra cells. `None` inside a string and escape-like text after an escaped backslash are left unchanged.
    """
    text = rewrite_tokens(
        text, rf"""(?s){_STRING}|None\s*+:\s*+\[|None|[^"'N]++|.""", _none_to_json
    )
    return rewrite_tokens(
        text, r"(?s)\\x\p{XDigit}{2}|\\U\p{XDigit}{8}|\\.?|[^\\]++", _to_json_escape
    )


def _none_to_json(token: Column) -> Column:
    return (
        F.when(token == "None", "null")
        .when(token.startswith("None"), '"": [')
        .otherwise(token)
    )


def _to_json_escape(token: Column) -> Column:
    code_point = F.when(
        token.rlike(r"\A\\[xU]."),
        F.conv(F.substring(token, 3, 8), 16, 10).cast("bigint"),
    )
    high_surrogate = F.shiftright(code_point - 0x10000, 10) + 0xD800
    low_surrogate = code_point.bitwiseAND(0x3FF) + 0xDC00
    return (
        F.when(code_point <= 0xFFFF, F.format_string(r"\u%04x", code_point))
        .when(
            code_point <= 0x10FFFF,
            F.format_string(r"\u%04x\u%04x", high_surrogate, low_surrogate),
        )
        .otherwise(token)
    )
