"""Column expressions for cleaning marked-up text and splitting it into terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default stop list (33 English function words), removed after tokenizing.
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()

# A term: letters, digits or underscores, optionally joined by single
# apostrophes or periods to more of the same ("don't", "v1.2").
TERM_PATTERN = r"[\p{L}\p{N}_]+(?:['.][\p{L}\p{N}_]+)*"

# Shortest '<' ... '>' run on one line.
TAG_PATTERN = r"<.*?>"

# The five XML entities, decoded once each.
XML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")]

_REST = 1 << 30


def _code_point(code: Column) -> Column:
    """The character of a Unicode code point (NULL when out of range)."""
    ok = (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return F.when(ok, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))


def _decode_piece(p: Column) -> Column:
    """Decode the entity a piece starts with; pieces are split just before '&'."""
    expr = None
    for entity, char in XML_ENTITIES:
        hit = F.concat(F.lit(char), F.substring(p, len(entity) + 1, _REST))
        expr = (F.when(p.startswith(entity), hit) if expr is None
                else expr.when(p.startswith(entity), hit))
    # leading zeros aside, longer numbers are beyond the last code point
    dec = F.regexp_extract(p, r"^&#0*([0-9]{1,7});", 1)
    hexa = F.regexp_extract(p, r"^&#[xX]0*([0-9a-fA-F]{1,6});", 1)
    dec_char = _code_point(dec.try_cast("int"))
    hex_char = _code_point(F.conv(hexa, 16, 10).try_cast("int"))
    expr = expr.when((dec != "") & dec_char.isNotNull(),
                     F.concat(dec_char, F.regexp_replace(p, r"^&#[0-9]+;", "")))
    expr = expr.when((hexa != "") & hex_char.isNotNull(),
                     F.concat(hex_char, F.regexp_replace(p, r"^&#[xX][0-9a-fA-F]+;", "")))
    return expr.otherwise(p)


def unescape_xml(text: Column) -> Column:
    """Decode XML entities and numeric references in one pass: what a decoded
    entity produces is never decoded again, so ``&amp;lt;`` becomes ``&lt;``.
    HTML-only entities such as ``&copy;`` stay as they are."""
    pieces = F.split(text, "(?=&)", -1)
    return F.array_join(F.transform(pieces, _decode_piece), "")


def clean_markup(text: Column) -> Column:
    """Lower-case, delete tags, then decode entities once."""
    return unescape_xml(F.regexp_replace(F.lower(text), TAG_PATTERN, ""))


def terms(text: Column, stop_words: list[str] | tuple[str, ...] = tuple(STOP_WORDS)) -> Column:
    """Lower-cased terms of a text, in order, without stop words."""
    found = F.transform(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0), F.lower)
    if not stop_words:
        return found
    stops = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(found, lambda t: ~F.array_contains(stops, t))
