"""Character classes and small text expressions used by the text jobs.

Java's regular-expression ``\\s`` is ASCII-only, and its Unicode mode lacks
the four information separators U+001C..U+001F that Python counts as white
space. The explicit class below is Python's ``str.isspace`` set, so splitting
and cleaning treat every kind of space the way Python's string methods do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white space: ASCII controls \t..\r, the separators U+001C..U+001F,
# space, NEL, no-break space, ogham space, the U+2000 block spaces, line and
# paragraph separators, narrow no-break, medium mathematical and ideographic
# space. A zero-width space (U+200B) is not white space.
WHITE_SPACE_BODY = (
    r"\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
)
WHITE_SPACE = f"[{WHITE_SPACE_BODY}]"
NON_WHITE_SPACE = f"[^{WHITE_SPACE_BODY}]"

# ASCII punctuation, the 32 characters of Python's string.punctuation.
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"
NOT_ASCII_PUNCTUATION = r"[^!-/:-@\[-`{-~]"

# Word runs for keyword extraction: two or more letters, digits or underscores
# (the ``(?u)\b\w\w+\b`` token rule; Java's \w, even with (?U), differs).
WORD_RUN = r"[\p{L}\p{N}_]{2,}"


def has_visible_char(c: Column) -> Column:
    """True when the string has at least one non-white-space character."""
    return F.coalesce(c.rlike(NON_WHITE_SPACE), F.lit(False))


def split_white_space(c: Column) -> Column:
    """Split on runs of white space, dropping the empty edge pieces."""
    return F.filter(F.split(c, f"{WHITE_SPACE}+"), lambda t: F.length(t) > 0)


def is_upper(c: Column) -> Column:
    """Python ``str.isupper``: some cased character and none in lower case."""
    return (c == F.upper(c)) & (c != F.lower(c))


def count_char(c: Column, ch: str) -> Column:
    """Number of occurrences of the single character ``ch`` in ``c``."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))
