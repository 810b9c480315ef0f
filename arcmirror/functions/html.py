"""Anchor extraction from HTML index pages as JVM-side column expressions.

Index pages are parsed the way a tolerant HTML parser reads start tags, but
with regular expressions evaluated by Spark, so link extraction stays inside
the JVM (no Python worker) and scales with the page table:

1. Comments, ``<script>`` and ``<style>`` content are removed; anchors
   inside them do not count.
2. Every start tag is matched with its quoted attribute values, so an ``<a``
   written inside another tag's attribute is not mistaken for an anchor.
3. Tags named ``a`` (any case) are kept, in document order.
4. Each anchor's attributes are tokenised; the value of the *last* ``href``
   attribute is unquoted and its character references decoded.  A bare
   ``href`` without a value, or no ``href`` at all, gives null.

All character references of HTML are decoded, by its rules for attribute
values: numeric ones of any length, and named ones; those names that need no
semicolon count without it unless a letter, a digit or ``=`` follows.
"""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regions whose content is not markup: comments, script and style bodies.
# An unclosed region runs to the end of the page.
NON_MARKUP = (r"(?is)<!--.*?(?:-->|\z)"
              r"|<script(?=[\s/>]).*?(?:</script\s*>|\z)"
              r"|<style(?=[\s/>]).*?(?:</style\s*>|\z)")

# A start tag, read the way a tolerant HTML parser reads it: a name starting
# with a letter, then attributes -- a name after whitespace, '/' or a quote,
# optionally '=' and a value that is quoted only when it starts with a quote
# (so a quoted value may hold '>') -- and a closing '>' or '/>'.  Possessive
# quantifiers keep a long unterminated tag from backtracking.
START_TAG = (r"""<[a-zA-Z][^\s/>\x00]*+"""
             r"""(?:[\s/]*+(?:(?<=['"\s/])[^\s/>][^\s/=>]*+"""
             r"""(?:\s*+=++\s*+(?:'[^']*+'|"[^"]*+"|(?!['"])[^>\s]*+)\s*+)?+(?:\s|/(?!>))*+)*+)?+"""
             r"""\s*+/?>""")

# An anchor start tag: the tag name is exactly 'a', in either case.
ANCHOR_TAG = r"^<[aA](?:[\s/>])"

# One attribute: a name preceded by a quote, whitespace or '/', optionally
# followed by '=' and a single-quoted, double-quoted or bare value.
ATTRIBUTE = r"""(?s)(?<=['"\s/])[^\s/>][^\s/=>]*(?:\s*=+\s*(?:'[^']*'|"[^"]*"|(?!['"])[^>\s]*))?"""

ATTRIBUTE_NAME = r"^([^\s/>][^\s/=>]*)"
ATTRIBUTE_VALUE = r"(?s)^[^\s/>][^\s/=>]*\s*=+\s*(.*)$"
HAS_VALUE = r"^[^\s/>][^\s/=>]*\s*="

# Pieces of a value with character references: numeric and named references,
# runs of plain text, and lone ampersands.
REFERENCE_PIECES = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[a-zA-Z][a-zA-Z0-9]*+(?:;|(?!=))|[^&]+|&"

# Numeric references to these control characters mean the characters that
# windows-1252 has in their place.
CONTROLS = "".join(map(chr, range(0x80, 0xA0)))
WINDOWS = "".join(bytes([b]).decode("cp1252", "ignore") or chr(b) for b in range(0x80, 0xA0))


def strip_non_markup(html: Column) -> Column:
    """The page with comments, script and style content removed."""
    return F.regexp_replace(html, NON_MARKUP, " ")


def anchor_tags(html: Column) -> Column:
    """array<string>: the page's anchor start tags in document order."""
    tags = F.regexp_extract_all(strip_non_markup(html), F.lit(START_TAG), 0)
    return F.filter(tags, lambda t: t.rlike(ANCHOR_TAG))


def _decode_piece(piece: Column) -> Column:
    digits = F.regexp_extract(piece, r"^&#0*([0-9]+);?$", 1)
    hexdigits = F.regexp_extract(piece, r"^&#[xX]0*([0-9a-fA-F]+);?$", 1)
    code = (F.when(F.length(F.concat(digits, hexdigits)) > 7, F.lit(0x110000))
            .when(digits != "", F.conv(digits, 10, 10).cast("int"))
            .when(hexdigits != "", F.conv(hexdigits, 16, 10).cast("int")))
    # NUL, surrogates and values past U+10FFFF decode to the replacement character.
    invalid = (code == 0) | code.between(0xD800, 0xDFFF) | (code > 0x10FFFF)
    as_char = F.when(invalid, F.lit("\ufffd")).otherwise(F.coalesce(
        F.translate(F.call_function("reflect", F.lit("java.lang.Character"), F.lit("toString"), code), CONTROLS, WINDOWS),
        F.lit("\ufffd")))
    names = F.from_json(F.lit(json.dumps(html5)), "map<string,string>")
    named = F.when(piece.rlike("^&[a-zA-Z]"), F.try_element_at(names, F.substring(piece, 2, 64)))
    return (F.when(piece.startswith("&#") & (code.isNotNull()), as_char)
            .when(piece.startswith("&") & named.isNotNull(), named)
            .otherwise(piece))


def decode_references(value: Column) -> Column:
    """Decode character references; values without '&' pass unchanged."""
    pieces = F.regexp_extract_all(value, F.lit(REFERENCE_PIECES), 0)
    decoded = F.array_join(F.transform(pieces, _decode_piece), "")
    return F.when(value.contains("&"), decoded).otherwise(value)


def last_href_attribute(tag: Column) -> Column:
    """The text of an anchor tag's last href attribute ('href="x"'), or null."""
    attrs = F.regexp_extract_all(tag, F.lit(ATTRIBUTE), 0)
    hrefs = F.filter(attrs, lambda a: F.lower(F.regexp_extract(a, ATTRIBUTE_NAME, 1)) == "href")
    return F.try_element_at(hrefs, F.lit(-1))


def attribute_value(attr: Column) -> Column:
    """The raw (still quoted) value of an attribute, null when it has none."""
    return F.when(attr.rlike(HAS_VALUE), F.regexp_extract(attr, ATTRIBUTE_VALUE, 1))


def unquote(raw: Column) -> Column:
    quoted = (F.length(raw) >= 2) & (
        (raw.startswith('"') & raw.endswith('"')) | (raw.startswith("'") & raw.endswith("'")))
    return F.when(quoted, F.substring(raw, F.lit(2), F.length(raw) - 2)).otherwise(raw)


def page_hrefs(html: Column) -> Column:
    """array<string>: the href of every anchor of a page, in document order.

    Elements are null for anchors without a usable href.  Null or empty
    pages give an empty array.
    """
    # One transform per step: lambda bodies get no common-subexpression
    # elimination, so each intermediate is materialised as an array once.
    attrs = F.transform(anchor_tags(html), last_href_attribute)
    raws = F.transform(attrs, attribute_value)
    values = F.transform(raws, unquote)
    hrefs = F.transform(values, decode_references)
    return F.when(html.isNull() | (html == ""), F.array().cast("array<string>")).otherwise(hrefs)
