"""Text functions with the source systems' semantics, as Column expressions.

The landed data was produced by a database whose default comparison
ignores case and trailing blanks, whose ``+`` on text propagates NULL while
``CONCAT`` skips it, and whose ``LEN`` ignores trailing blanks.  These
helpers reproduce those rules on Spark columns so reports built on them
agree with the source system; all stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.functions.codes import _c

EMPTY_GUID = "00000000-0000-0000-0000-000000000000"  # the all-zero identifier, meaning "empty"


def code_point(col) -> Column:
    """Code of the first character (``ASCII``/``UNICODE``); NULL for empty text."""
    c = _c(col)
    return F.when(F.length(c) > 0, F.ascii(c))


def char_of(code) -> Column:
    """Character of a code up to 0xFFFF (``NCHAR``); Spark's ``char`` wraps at 256."""
    h = F.lpad(F.hex(_c(code).cast("int")), 4, "0")
    return F.decode(F.unhex(h), "UTF-16BE")


def char_index(needle: str, col, start: int = 1) -> Column:
    """1-based position of ``needle`` from ``start``, ignoring case; 0 when absent."""
    return F.locate(needle.lower(), F.lower(_c(col)), start)


def like_to_regex(pattern: str) -> str:
    """Translate a LIKE pattern (``%``, ``_``, ``[a-z]``, ``[^0-9]``) to a Java regex body."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[":
            j = pattern.find("]", i + 1)
            if j < 0:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1:j]
                neg = body.startswith("^")
                body = body[1:] if neg else body
                out.append("[" + ("^" if neg else "") + body.replace("\\", "\\\\") + "]")
                i = j
        else:
            out.append(re.escape(ch))
        i += 1
    return "".join(out)


def like_match(col, pattern: str) -> Column:
    """``LIKE`` with character classes, ignoring case (Spark's ``like`` has no classes)."""
    return _c(col).rlike("(?is)^" + like_to_regex(pattern) + "$")


def pattern_index(pattern: str, col) -> Column:
    """``PATINDEX``: 1-based start of the first match of a LIKE pattern; 0 when none."""
    body = pattern
    lead, trail = body.startswith("%"), body.endswith("%") and len(body) > 1
    core = body[1 if lead else 0: len(body) - (1 if trail else 0)]
    rx = ("" if lead else "^") + like_to_regex(core) + ("" if trail else "$")
    return F.regexp_instr(_c(col), F.lit("(?is)" + rx))


def concat_plus(*cols) -> Column:
    """Text ``+``: NULL when any part is NULL."""
    return F.concat(*[_c(c) for c in cols])


def concat_skip(*cols, sep: str = "") -> Column:
    """``CONCAT`` / ``CONCAT_WS``: NULL parts are skipped."""
    return F.concat_ws(sep, *[_c(c) for c in cols])


def text_len(col) -> Column:
    """``LEN``: characters, trailing blanks not counted."""
    return F.length(F.rtrim(_c(col)))


def data_length(col, wide: bool = False) -> Column:
    """``DATALENGTH``: bytes, UTF-16 for wide (national) text."""
    c = _c(col)
    return F.octet_length(F.encode(c, "UTF-16BE")) if wide else F.octet_length(c)


def sub_string(col, start, length) -> Column:
    """``SUBSTRING``: a start below 1 shortens the result instead of shifting it."""
    s, n = F.lit(start) if isinstance(start, int) else start, F.lit(length) if isinstance(length, int) else length
    first = F.greatest(s, F.lit(1))
    keep = F.greatest(s + n - first, F.lit(0))
    return F.substr(_c(col), first, keep)


def replace_ci(col, old: str, new: str) -> Column:
    """``REPLACE`` ignoring case, as the source comparison does."""
    return F.regexp_replace(_c(col), "(?i)" + re.escape(old), new.replace("\\", "\\\\").replace("$", "\\$"))


def stuff(col, start: int, length: int, new: str) -> Column:
    """``STUFF``: delete ``length`` characters at ``start`` and insert ``new``; NULL when out of range."""
    c = _c(col)
    inside = (F.lit(start) >= 1) & (F.lit(start) <= F.length(c))
    out = F.concat(F.substr(c, F.lit(1), F.lit(start - 1)), F.lit(new), F.substr(c, F.lit(start + length),
                                                                                  F.length(c) + 1))
    return F.when(inside, out)


def replicate(col, n: int) -> Column:
    return F.repeat(_c(col), n)


def space(n: int) -> Column:
    return F.repeat(F.lit(" "), n)


def number_text(col, width: int = 10, decimals: int = 0) -> Column:
    """``STR``: right-aligned to ``width``; stars when the number does not fit."""
    t = F.format_number(_c(col).cast("double"), decimals)
    t = F.regexp_replace(t, ",", "")
    return F.when(F.length(t) > width, F.repeat(F.lit("*"), width)).otherwise(F.lpad(t, width, " "))


def sound_difference(a, b) -> Column:
    """``DIFFERENCE``: 0-4, positions where the two Soundex codes agree."""
    sa, sb = F.soundex(_c(a)), F.soundex(_c(b))
    return sum((F.substr(sa, F.lit(i), F.lit(1)) == F.substr(sb, F.lit(i), F.lit(1))).cast("int")
               for i in range(1, 5))


QUOTE_PAIRS = {"[": "]", "]": "]", '"': '"', "'": "'", "(": ")", ")": ")", "<": ">", ">": ">", "{": "}",
               "}": "}", "`": "`"}  # opening delimiter -> closing delimiter


def quote_name(col, delim: str = "[") -> Column:
    """``QUOTENAME``: wrap in delimiters, doubling the closing one; NULL above 128 characters."""
    close = QUOTE_PAIRS[delim]
    opening = {"]": "[", ")": "(", ">": "<", "}": "{"}.get(delim, delim)
    c = _c(col)
    return F.when(F.length(c) <= 128, F.concat(F.lit(opening), F.replace(c, F.lit(close), F.lit(close * 2)),
                                               F.lit(close)))


def parse_name(col, part: int) -> Column:
    """``PARSENAME``: part 1 (object) to 4 (server) of a dotted, optionally bracketed name."""
    parts = F.regexp_extract_all(_c(col), F.lit(r"(\[(?:[^\]]|\]\])*\]|[^.]+)"), 1)
    n = F.size(parts)
    raw = F.when(n >= part, F.element_at(parts, n - part + 1))
    unq = F.when(raw.startswith("["), F.replace(F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit("]]"), F.lit("]")))
    return F.coalesce(unq, raw)


def ci_equal(a, b) -> Column:
    """Equality ignoring case and trailing blanks."""
    return F.lower(F.rtrim(_c(a))) == F.lower(F.rtrim(_c(b)))


def ci_key(col) -> Column:
    """Grouping or join key under the case- and trailing-blank-insensitive comparison."""
    return F.lower(F.rtrim(_c(col)))


def blank_to_null(col) -> Column:
    """Empty or all-blank text becomes NULL."""
    c = _c(col)
    return F.when(F.trim(c) != "", c)


def guid_state(col) -> Column:
    """``null``, ``empty`` (blank or all zeros) or ``set`` for an identifier column."""
    c = F.lower(F.trim(_c(col)))
    return F.when(c.isNull(), F.lit("null")).when((c == "") | (c == EMPTY_GUID), F.lit("empty")).otherwise(F.lit("set"))


def xml_value(col, path: str) -> Column:
    """Text of the first node at ``path`` (an element's text includes its descendants')."""
    return F.xpath_string(_c(col), F.lit(path))
