"""Message text and id parsing expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate message tokens: Unicode white space as Python's
# str.split() sees it.  Java's (?U)\s is the Unicode White_Space property
# (tab to carriage return, space, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000); Python also splits on the
# file/group/record/unit separators U+001C..U+001F, added explicitly.
TOKEN_SEPARATORS = r"(?U)[\s\x1C-\x1F]+"

# An employee id is a whole base-10 integer, optionally signed, with
# surrounding ASCII spaces allowed.
ID_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters; NULL text gives NULL.

    Case and punctuation are kept, so 'BAD!' and 'bad' are tokens of their own.
    """
    parts = F.split(_col(text), TOKEN_SEPARATORS)
    return F.filter(parts, lambda t: t != F.lit(""))


def raw_tokens(text: Column | str) -> Column:
    """Like :func:`tokens` but may keep one empty string from leading white space.

    Cheaper (no higher-order function); use it where an empty token cannot
    matter, such as matching against a set of non-empty words.
    """
    return F.split(_col(text), TOKEN_SEPARATORS)


def parse_id(text: Column | str) -> Column:
    """Text as a 64-bit id, or NULL when it is not a whole decimal integer.

    '12.5', 'EMP123', '' and out-of-range numbers give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(ID_PATTERN), F.trim(t).try_cast("bigint"))


def plain_form(text: Column | str) -> Column:
    """Text without white space and ASCII punctuation at its ends, with A to Z in lower case."""
    edge = r"(?U)[\s\x1C-\x1F!-/:-@\[-`{-~]+"
    bare = F.regexp_replace(F.regexp_replace(_col(text), "^" + edge, ""), edge + r"\z", "")
    return F.translate(bare, string.ascii_uppercase, string.ascii_lowercase)
