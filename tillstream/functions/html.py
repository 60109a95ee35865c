"""Extract the text of an HTML element selected by CSS class, following browser parsing rules."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.text import rewrite_tokens

# Raw text elements contain no markup. Closing a block element implicitly closes any span left open inside it.
_RAW_TEXT_ELEMENTS = ["script", "style", "textarea", "title"]
_BLOCK_ELEMENTS = "article aside dd div dt footer h1 h2 h3 h4 h5 h6 header li main nav p section td th".split()
_NESTING_ELEMENTS = ["span", *_BLOCK_ELEMENTS]

# Named entities that can appear in or around a number. Any other entity makes the text non-numeric, even if decoded.
_ENTITIES = {
    "&comma;": ",",
    "&period;": ".",
    "&plus;": "+",
    "&Tab;": "\t",
    "&NewLine;": "\n",
    "&nbsp": "\u00a0",
    "&nbsp;": "\u00a0",
    "&NonBreakingSpace;": "\u00a0",
    "&ensp;": "\u2002",
    "&emsp;": "\u2003",
    "&numsp;": "\u2007",
    "&thinsp;": "\u2009",
    "&hairsp;": "\u200a",
}

_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))?+"""
_REST_OF_TAG = rf"(?:[\s/]*+{_ATTRIBUTE})*+[\s/]*+"
_TAG = rf"</?[A-Za-z][^\s/>]*+{_REST_OF_TAG}>?+"
_NESTING_TAG = rf"(?=</?(?i:{'|'.join(_NESTING_ELEMENTS)})(?![^\s/>])){_TAG}"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))|<[!?][^>]*+>?"
_RAW_TEXT = "|".join(
    rf"(?i:<{name}[\s/>].*?(?:</{name}(?:[\s/][^>]*+)?>|\z))"
    for name in _RAW_TEXT_ELEMENTS
)
_NON_RENDERED = f"{_COMMENT}|{_RAW_TEXT}"
_PLAIN_SPAN = rf"{_TAG}([^<]*+)</(?i:span)>"


def slice_from_first_span(html: Column, css_class: str) -> Column:
    """Return the HTML starting at the first `span` with `css_class`; '' if there is none outside comments and scripts.

    If the span contains only text, the rest of the page is not needed to parse it and is dropped.
    """
    escaped = re.escape(css_class)
    class_value = rf"""(?:"(?:[^"]*\s)?{escaped}[\s"]|'(?:[^']*\s)?{escaped}[\s']|{escaped}[\s>])"""
    other_attributes = rf"(?:[\s/]*+(?!(?i:class)[\s/>=]){_ATTRIBUTE})*+[\s/]*+"
    span_tag = rf"<(?i:span)[\s/](?={other_attributes}(?i:class)\s*+=\s*+{class_value}){_REST_OF_TAG}>"
    prefix = rf"(?:[^<]++|{_NON_RENDERED}|(?!{span_tag})(?:{_TAG}|<))*+"
    return F.regexp_extract(html, rf"(?s)\A{prefix}({_PLAIN_SPAN}|.*)", 1)


def extract_span_text(fragment: Column) -> Column:
    """Extract the text of the fragment's leading span, stripping nested tags and comments."""
    tokens = F.regexp_extract_all(
        fragment,
        F.lit(rf"(?s){_NON_RENDERED}|({_NESTING_TAG}|[^<]++|(?!{_TAG})<)|{_TAG}"),
        1,
    )
    nested_text = F.transform(
        F.array(F.array_remove(tokens, "")), _extract_text_until_close
    )[0]
    plain_pattern = rf"\A{_PLAIN_SPAN}"
    return F.when(
        fragment.rlike(plain_pattern), F.regexp_extract(fragment, plain_pattern, 1)
    ).otherwise(nested_text)


def _extract_text_until_close(tokens: Column) -> Column:
    """Concatenate the text tokens up to the point where the first span closes."""

    def get_tag_id(token: Column) -> Column:
        return (
            F.array_position(
                F.lit(_NESTING_ELEMENTS),
                F.lower(F.regexp_extract(token, r"\A</?(\w+)", 1)),
            )
            - 1
        )

    def to_nesting_step(token: Column) -> Column:
        return F.struct(
            get_tag_id(token).alias("kind"),
            F.when(token.startswith("</"), -1).otherwise(1).alias("change"),
        )

    initial_state = F.struct(
        F.array_repeat(F.lit(0), len(_NESTING_ELEMENTS)).alias("open"),
        F.lit(0).alias("taken"),
    )
    token_count = F.aggregate(
        F.transform(tokens, to_nesting_step), initial_state, _update_nesting_state
    )["taken"]
    return F.array_join(
        F.filter(
            F.slice(tokens, 1, token_count), lambda token: ~token.rlike(r"\A</?\w")
        ),
        "",
    )


def _update_nesting_state(state: Column, step: Column) -> Column:
    """Track the nesting depth of each element type until the outermost span or an enclosing block closes."""
    depths = state["open"]
    is_closed = (state["taken"] > 0) & ((depths[0] == 0) | (F.array_min(depths) < 0))
    updated = F.transform(
        depths,
        lambda depth, i: depth + F.when(i == step["kind"], step["change"]).otherwise(0),
    )
    next_depths = F.when(step["kind"] < 0, depths).otherwise(updated)
    return F.when(is_closed, state).otherwise(
        F.struct(next_depths.alias("open"), (state["taken"] + 1).alias("taken"))
    )


def decode_entities(text: Column) -> Column:
    """Decode numeric HTML entities and the named entities that can appear in or around a number."""
    pattern = r"&#[0-9]++;?|&#[xX]\p{XDigit}++;?|&nbsp;?|&\w++;|[^&]++|&"
    return F.when(
        text.contains("&"), rewrite_tokens(text, pattern, _decode_entity)
    ).otherwise(text)


def _decode_entity(token: Column) -> Column:
    decimal_digits = F.regexp_extract(token, r"\A&#0*([0-9]{1,7});?\z", 1)
    hex_digits = F.regexp_extract(token, r"\A&#[xX]0*(\p{XDigit}{1,6});?\z", 1)
    code_point = (
        F.when(decimal_digits != "", decimal_digits)
        .otherwise(F.conv(hex_digits, 16, 10))
        .cast("int")
    )
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    named_entities = F.map_from_arrays(
        F.lit(list(_ENTITIES)), F.lit(list(_ENTITIES.values()))
    )
    decoded_char = F.when(
        is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )
    return F.coalesce(decoded_char, F.try_element_at(named_entities, token), token)
