"""HTML extraction using Spark's regular expressions, which keeps page processing in the JVM.

The patterns use possessive quantifiers to skip whole attributes and text runs. They handle long pages,
single or double quotes, arbitrarily nested tags and pages truncated at any point.
"""

import re
from collections.abc import Sequence
from html import entities, unescape

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring_index,
    transform,
    try_reflect,
    when,
)

from priceloom.functions.binding import let
from priceloom.functions.text import non_blank

# Whitespace characters are listed explicitly because Java matches a class of literals with a single table lookup.
_TAG_NAME = r"\p{Alpha}[^ \t\n\f\r/<>]*+"
# A quote starts an attribute value only after an equals sign.
_ATTRIBUTE_TOKEN = r"""(?:[ \t\n\f\r]|[^ \t\n\f\r<>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|(?!["'])[^ \t\n\f\r<>]*+))"""
_TAG_TAIL = rf"{_ATTRIBUTE_TOKEN}*+>"
_TAG = f"</?{_TAG_NAME}{_TAG_TAIL}"
# Content and end tag of a flat element (one with no nested tag of the same name). Group 1 must capture the tag name.
_FLAT_ELEMENT_TAIL = r"(?:[^<]++|<(?!/?(?i:\1)[\s/>]))*+</(?i:\1)\s*+>"
_COMMENT = r"!--.*?(?:-->|\z)"
_RAW_TEXT = (
    r"(?i:(?<raw>script|style)(?=[\s>])(?:[^<]++|<(?!/\k<raw>\s*>))*+(?:<[^>]*+>)?)"
)

# Lookup table for HTML5 entities that Spark's decoder lacks. Each entry is "<entity>" followed by its numeric
# references. It includes legacy names that need no semicolon and numeric codes that browsers read as Windows-1252.
_ENTITY_NAMES = [
    *entities.html5,
    *(f"#{code_point};" for code_point in range(128, 160)),
]
_ENTITY_TABLE = "".join(
    f"<&{name}>" + "".join(f"&#{ord(c)};" for c in unescape(f"&{name}"))
    for name in _ENTITY_NAMES
)
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in entities.html5 if not name.endswith(";")), reverse=True
)
_UNCOMMON_ENTITY = rf"&(?!(?:amp|lt|gt|quot|nbsp);)(?:\p{{Alnum}}++;|#1[2-5][0-9];|{'|'.join(_LEGACY_ENTITY_NAMES)})"


def extract_visible_markup(page: Column) -> Column:
    """Remove comments, scripts and styles to prepare a page for ``extract_class_texts`` and ``extract_itemprop_values``."""
    return regexp_replace(page, f"(?s)<(?:{_RAW_TEXT}|{_COMMENT})", "")


def extract_script_texts(page: Column, attribute: str, value: str) -> Column:
    """Return the contents of uncommented scripts whose ``attribute`` is ``value``. Truncated scripts yield empty strings."""
    pattern = rf"(?s)<(?i:script){_attribute_lookahead(attribute, value)}{_TAG_TAIL}(?:(.*?)</(?i:script)\s*>|.*)"
    script_texts = regexp_extract_all(_strip_comments(page), lit(pattern), 1)
    return when(page.contains(value), script_texts).otherwise(array())


def extract_class_texts(markup: Column, class_names: Sequence[str]) -> Column:
    """Return the text of the first element with each class, or null where that element is blank or unclosed."""
    elements = array(
        *(_find_first_element(markup, "class", name) for name in class_names)
    )
    return transform(
        elements,
        lambda element: when(
            element != "", let(_extract_element_text(element), _decode_entities)
        ),
    )


def extract_itemprop_values(markup: Column, property_names: Sequence[str]) -> Column:
    """Return the ``content`` attribute of the first element with each ``itemprop``, falling back to its text."""
    content_pattern = rf"""\A<{_attribute_prefix_pattern('content')}["']?((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""

    def extract_value(element: Column) -> Column:
        value = when(
            element.rlike(content_pattern), regexp_extract(element, content_pattern, 1)
        ).otherwise(_extract_element_text(element))
        return when(element != "", let(value, _decode_entities))

    return transform(
        array(
            *(_find_first_element(markup, "itemprop", name) for name in property_names)
        ),
        extract_value,
    )


def _strip_comments(page: Column) -> Column:
    cleaned = regexp_replace(page, f"(?s)(<{_RAW_TEXT})|<{_COMMENT}", "$1")
    return when(page.contains("<!--"), cleaned).otherwise(page)


def _attribute_prefix_pattern(attribute: str) -> str:
    """Build a pattern for the rest of a tag up to the value of ``attribute``. A lazy group would use a stack frame per token."""
    name_pattern = rf"\s(?i:{attribute})\s*+="
    return rf"(?:(?!{name_pattern}){_ATTRIBUTE_TOKEN})*+{name_pattern}\s*+"


def _attribute_lookahead(attribute: str, token: str) -> str:
    """Build a lookahead, used after a tag name, asserting that ``attribute`` contains ``token`` as a whole token."""
    token = re.escape(token)
    quoted_patterns = [
        rf"{quote}(?:[^{quote}]*\s)?{token}[\s{quote}]" for quote in "\"'"
    ]
    return rf"(?={_attribute_prefix_pattern(attribute)}(?:{'|'.join(quoted_patterns)}|{token}[\s>]))"


def _find_first_element(markup: Column, attribute: str, token: str) -> Column:
    """Return the first element whose ``attribute`` contains ``token``, plus the rest of the page if it is not flat."""
    pattern = f"(?s)<({_TAG_NAME}){_attribute_lookahead(attribute, token)}{_TAG_TAIL}(?:{_FLAT_ELEMENT_TAIL}|.*)"
    return when(markup.contains(token), regexp_extract(markup, pattern, 0))


def _extract_element_text(element: Column) -> Column:
    """Return an element's text, using a regex fast path for flat elements and a tag-by-tag scan otherwise."""
    is_flat = element.rlike(rf"\A<({_TAG_NAME}){_TAG_TAIL}{_FLAT_ELEMENT_TAIL}")
    return regexp_replace(
        when(is_flat, element).otherwise(_extract_leading_element(element)), _TAG, ""
    )


def _extract_leading_element(markup: Column) -> Column:
    """Return the element at the start of ``markup`` through its matching end tag, or null if it is unclosed."""
    pieces = regexp_extract_all(markup, lit(f"{_TAG}|<|[^<]++"), 0)

    def get_tag_name(piece: Column) -> Column:
        return lower(regexp_extract(piece, rf"\A<(/?{_TAG_NAME})", 1))

    def update_state(state: Column, piece: Column) -> Column:
        name = state["name"]
        depth = state["depth"]
        length = state["length"]
        depth_delta = (
            when(get_tag_name(piece) == name, 1)
            .when(get_tag_name(piece) == concat(lit("/"), name), -1)
            .otherwise(0)
        )
        next_state = state.withField("depth", depth + depth_delta).withField(
            "length", length + F.length(piece)
        )
        return when((depth > 0) | (length == 0), next_state).otherwise(state)

    initial_state = struct(
        get_tag_name(markup).alias("name"),
        lit(0).alias("depth"),
        lit(0).alias("length"),
    )
    return aggregate(
        pieces,
        initial_state,
        update_state,
        lambda state: when(state["depth"] == 0, left(markup, state["length"])),
    )


def _decode_entities(text: Column) -> Column:
    """Decode HTML entities with the Apache Commons decoder bundled with Spark, then strip whitespace."""
    pieces = regexp_extract_all(text, lit(f"{_UNCOMMON_ENTITY}|&|[^&]++"), 0)
    html4_text = when(
        text.rlike(_UNCOMMON_ENTITY),
        array_join(transform(pieces, _to_numeric_references), ""),
    ).otherwise(text)
    decoded = try_reflect(
        lit("org.apache.commons.text.StringEscapeUtils"),
        lit("unescapeHtml4"),
        html4_text,
    )
    return let(coalesce(when(text.contains("&"), decoded), text), non_blank)


def _to_numeric_references(piece: Column) -> Column:
    """Convert a known entity to numeric character references, leaving any other input unchanged."""
    lookup_key = concat(lit("<"), piece, lit(">"))
    after_key = call_function(
        "substring_index", lit(_ENTITY_TABLE), lookup_key, lit(-1)
    )
    numeric_refs = let(
        substring_index(after_key, "<", 1), lambda refs: when(refs != "", refs)
    )
    return coalesce(when(piece.startswith("&"), numeric_refs), piece)
