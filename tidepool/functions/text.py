"""String splitting and tokenizing as column expressions.

All of these stay JVM-side (built-in functions and higher-order array
functions), so they run inside the scan stage with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters outside ASCII word characters: the ``\W+`` of a JVM regex.
NON_WORD_RUN = "[^A-Za-z0-9_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_split(text: str | Column, pattern: str) -> Column:
    """Regex split with the semantics of ``java.lang.String.split(regex)``.

    Trailing empty strings are dropped, a leading empty string is kept, an
    empty input gives ``[""]`` and an input made only of separators gives
    ``[]``.  Spark's ``split`` keeps the trailing empties, so the array is cut
    after its last non-empty element.
    """
    text = _col(text)
    parts = F.split(text, pattern, -1)
    keep = F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i + 1).otherwise(0)))
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.slice(parts, 1, keep))


def word_tokens(text: str | Column, lower: bool = True, keep_empty: bool = False,
                pattern: str = NON_WORD_RUN) -> Column:
    """Array of words of a line.

    ``lower=True, keep_empty=False`` is the usual word count tokenizer;
    ``lower=False, keep_empty=True`` keeps case and the empty tokens the JVM
    split produces (a leading one, and the single token of an empty line).
    """
    text = _col(text)
    if lower:
        text = F.lower(text)
    if keep_empty:
        return jvm_split(text, pattern)
    return F.filter(F.split(text, pattern, -1), lambda t: t != "")


def is_blank(text: str | Column) -> Column:
    """Null, empty, or only white space."""
    text = _col(text)
    return text.isNull() | text.rlike(r"^\s*$")
