"""Text measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: the ASCII controls tab, line feed,
# vertical tab, form feed and carriage return; the information separators
# U+001C-U+001F; space; U+0085; U+00A0; U+1680; U+2000-U+200A; U+2028; U+2029;
# U+202F; U+205F; U+3000.  U+200B (zero-width space) is deliberately absent.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000"
)

_WORD = "[^" + WHITESPACE_CLASS + "]+"


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-white-space characters.

    Empty or all-white-space text gives 0 and NULL text gives NULL, matching a
    plain ``len(text.split())`` for every script, emoji and odd spacing.
    """
    return F.regexp_count(text, F.lit(_WORD))
