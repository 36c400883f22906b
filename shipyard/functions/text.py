"""Script text expressions: decoding bytes, normalising and cutting T-SQL text.

The patterns are Java regular expressions.  ``(?d)`` (UNIX_LINES) makes only
LF end a line, so a CR before LF stays part of the line and is matched
explicitly where it matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A batch separator: a whole line holding only optional blanks, GO (any case), optional blanks.
GO_LINE = r"(?imd)^[ \t]*go[ \t]*\r?$"

# Characters trimmed from both ends of a statement or module body.
STATEMENT_BLANKS = " \t\r\n"

# UTF-16LE is valid when every 16-bit unit (4 hex digits, low byte first) is either a
# non-surrogate or a high surrogate directly followed by a low surrogate.
UTF16LE_VALID_HEX = r"^(?:..(?!D[89A-F])..|..D[89AB]..D[C-F])*+$"

# Marker word of each module type: procedure, function, view, trigger, table.
MODULE_MARKERS = {"p": "procedure", "fn": "function", "v": "view", "tr": "trigger", "u": "table"}

_FFFE = bytearray(b"\xff\xfe")
_UTF8_BOM = bytearray(b"\xef\xbb\xbf")
_ZERO = bytearray(b"\x00")


def _bytes_from(b: Column, pos: int) -> Column:
    """Binary suffix starting at 1-based ``pos``."""
    return F.substring(b, F.lit(pos), F.octet_length(b))


def detect_encoding(b: Column) -> Column:
    """Encoding label of raw bytes.

    NULL is ``none``; zero bytes ``empty``; an ``FF FE`` mark ``utf16le_bom``; a zero fourth
    byte ``utf16le``; valid UTF-8 ``utf8`` or ``utf8_bom``; anything else ``latin1``.
    UTF-16LE that is of odd length or holds an unpaired surrogate is ``invalid``.
    """
    n = F.octet_length(b)
    bom16 = F.substring(b, 1, 2) == F.lit(_FFFE)
    zero4 = (n >= 4) & (F.substring(b, 4, 1) == F.lit(_ZERO))
    valid_rest = F.hex(_bytes_from(b, 3)).rlike(UTF16LE_VALID_HEX)
    valid_all = F.hex(b).rlike(UTF16LE_VALID_HEX)
    utf8 = F.is_valid_utf8(b.cast("string"))
    bom8 = F.substring(b, 1, 3) == F.lit(_UTF8_BOM)
    return (
        F.when(b.isNull(), F.lit("none"))
        .when(n == 0, F.lit("empty"))
        .when(bom16, F.when(valid_rest, F.lit("utf16le_bom")).otherwise(F.lit("invalid")))
        .when(zero4, F.when(valid_all, F.lit("utf16le")).otherwise(F.lit("invalid")))
        .when(utf8, F.when(bom8, F.lit("utf8_bom")).otherwise(F.lit("utf8")))
        .otherwise(F.lit("latin1"))
    )


def decode_text(b: Column, encoding: Column) -> Column:
    """Decoded text for an encoding label from :func:`detect_encoding`; marks are removed."""
    return (
        F.when(encoding == "empty", F.lit(""))
        .when(encoding == "utf16le_bom", F.decode(_bytes_from(b, 3), "UTF-16LE"))
        .when(encoding == "utf16le", F.decode(b, "UTF-16LE"))
        .when(encoding == "utf8_bom", _bytes_from(b, 4).cast("string"))
        .when(encoding == "utf8", b.cast("string"))
        .when(encoding == "latin1", F.decode(b, "ISO-8859-1"))
    )


def decode_error(encoding: Column) -> Column:
    return (
        F.when(encoding == "none", F.lit("unreadable"))
        .when(encoding == "empty", F.lit("empty"))
        .when(encoding == "invalid", F.lit("invalid utf-16"))
    )


def is_blank(text: Column) -> Column:
    """Text that is empty or only spaces."""
    return F.length(F.rtrim(text)) == 0


def normalize_text(text: Column, module_type: Column) -> Column:
    """Tabs to four spaces, ``proc`` expanded for procedures, CRLF line ends, tidy GO lines.

    Tabs go first so that ``proc`` followed by a tab is expanded too; applying the
    function to its own output changes nothing.
    """
    out = F.replace(text, F.lit("\t"), F.lit("    "))
    out = F.when(
        module_type == "p",
        F.regexp_replace(out, r"(?i)(create|alter) proc ", "$1 procedure "),
    ).otherwise(out)
    out = F.regexp_replace(out, r"\r?\n", "\r\n")
    return F.regexp_replace(out, r"(?imd)^ *go *(\r?)$", "go$1")


def trim_statement(text: Column) -> Column:
    return F.btrim(text, F.lit(STATEMENT_BLANKS))


def module_from_marker(text: Column, module_type: Column) -> Column:
    """Text from the earliest ``create <word>`` or ``alter <word>`` of the module type to the end.

    ``''`` when the marker is absent, NULL for types without a marker word.  The cut is
    made by the regex itself: ``regexp_instr`` counts UTF-16 units while ``substring``
    counts characters, which disagree after any character outside the BMP.
    """
    expr = None
    for t, word in MODULE_MARKERS.items():
        cut = F.regexp_extract(text, f"(?is)((?:create|alter) {word}.*)", 1)
        expr = F.when(module_type == t, cut) if expr is None else expr.when(module_type == t, cut)
    return expr


def extract_module(text: Column, module_type: Column) -> Column:
    """Text from the earliest create/alter marker up to the next GO line, trimmed; NULL without marker."""
    rest = module_from_marker(text, module_type)
    body = F.split(rest, GO_LINE, 2).getItem(0)
    return F.when(rest != "", trim_statement(body))


def split_batches(text: Column) -> Column:
    """Array of the non-empty, trimmed batches between GO lines, in text order."""
    parts = F.split(text, GO_LINE, -1)
    trimmed = F.transform(parts, trim_statement)
    return F.filter(trimmed, lambda s: s != F.lit(""))


def leading_verb_replaced(text: Column, verb: Column) -> Column:
    """Replace the leading ``create`` or ``alter`` (case ignored) with ``verb``."""
    return F.regexp_replace(text, r"(?i)^(create|alter)", verb)


_DECLARED = r"(?i)^(?:create|alter) (?:procedure|function|view|trigger|table) *([^ \t\r\n(]*)"


def declared_name(module_text: Column) -> Column:
    """Object name a module declares: the token after its marker, brackets removed, last dotted part."""
    token = F.regexp_extract(module_text, _DECLARED, 1)
    token = F.replace(F.replace(token, F.lit("["), F.lit("")), F.lit("]"), F.lit(""))
    return F.regexp_extract(token, r"([^.]*)$", 1)
