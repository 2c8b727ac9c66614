"""Extract tables, cells and options from HTML. Assumes that tables are not nested and tags are closed.

Tag matching is case-insensitive and allows arbitrary attributes.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTES = r"""(?>[^>"']*(?:(?:"[^"]*"|'[^']*'|["'])[^>"']*)*+)"""
_ATTRIBUTE_PREFIX = r"""(?>[^>"'\s]+|\s|"[^"]*"|'[^']*')*?\s"""

# Map lookups are linear, so the entities for ASCII symbols and whitespace come first.
_NAMED_ENTITIES = json.dumps(
    {
        f"&{name}": text
        for name, text in sorted(html5.items(), key=lambda item: item[1])
        if name.endswith(";")
    }
)


def strip_comments_and_scripts(markup: Column) -> Column:
    """Remove comments and scripts, since browsers ignore any tags inside them."""
    needs_stripping = (
        markup.contains("<!--") | markup.contains("cript") | markup.contains("CRIPT")
    )
    return F.when(
        needs_stripping,
        F.regexp_replace(markup, r"(?is)<(?:!--.*?-->|script\b.*?</script\s*>)", ""),
    ).otherwise(markup)


def split_on_closing_tag(markup: Column, tag: str) -> Column:
    """Split on each closing ``tag``, dropping anything after the last one. Splitting is cheaper than matching."""
    fragments = F.split(markup, rf"</(?i:{tag})\s*>")
    return F.reverse(F.slice(F.reverse(fragments), 2, 2**30))


def elements(markup: Column, tag: str) -> Column:
    """Return the inner HTML of each ``tag`` element, in document order."""
    return F.regexp_extract_all(
        markup, F.lit(rf"(?is)<{tag}\b{_ATTRIBUTES}>((?>[^<]*).*?)</{tag}\s*>"), 1
    )


def extract_element_by_id(markup: Column, tag: str, element_id: str) -> Column:
    """Return the inner HTML of the first ``tag`` element with exactly this id, or an empty string if not found."""
    id_lookahead = rf"""(?={_ATTRIBUTE_PREFIX}id\s*=\s*(?-i:"{element_id}"|'{element_id}'|{element_id}[\s>]))"""
    return F.regexp_extract(
        markup, rf"(?is)<{tag}\b{id_lookahead}{_ATTRIBUTES}>(.*?)</{tag}\s*>", 1
    )


def extract_option_values(markup: Column) -> Column:
    """Return the raw ``value`` attribute of each ``option`` element."""
    value_pattern = r"""["']?+((?<=")[^"]*|(?<=')[^']*|[^\s>]*)"""
    return F.regexp_extract_all(
        markup,
        F.lit(rf"(?i)<option\b{_ATTRIBUTE_PREFIX}value\s*=\s*+{value_pattern}"),
        1,
    )


def _decode_entity(entity: Column) -> Column:
    digits = F.btrim(entity, F.lit("&#xX;"))
    code_point = (
        F.when(entity.rlike(r"^&#0*\d{1,7};"), digits)
        .when(entity.rlike(r"^&#[xX]0*\p{XDigit}{1,6};"), F.conv(digits, 16, 10))
        .cast("int")
    )
    is_valid_code_point = code_point.between(1, 0xD7FF) | code_point.between(
        0xE000, 0x10FFFF
    )
    decoded_numeric = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    decoded_named = F.try_element_at(
        F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>"), entity
    )
    return F.when(is_valid_code_point, decoded_numeric).otherwise(decoded_named)


def visible_text(markup: Column) -> Column:
    """Strip tags and decode HTML entities. Unknown entities are left unchanged."""
    stripped = F.regexp_replace(markup, rf"</?[A-Za-z]{_ATTRIBUTES}>", "")
    tokens = F.regexp_extract_all(stripped, F.lit(r"&#?\w+;|&|[^&]+"), 0)
    decoded = F.transform(
        tokens,
        lambda token: F.coalesce(
            F.when(token.startswith("&"), _decode_entity(token)), token
        ),
    )
    return (
        F.when(markup.contains("&"), F.array_join(decoded, ""))
        .when(markup.contains("<"), stripped)
        .otherwise(markup)
    )
