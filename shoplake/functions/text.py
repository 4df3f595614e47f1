"""Text normalisation expressions.

All of them are built from JVM-side Spark functions, so they stay inside
whole-stage code generation (``title_case`` uses a higher-order function,
which Spark interprets; it is only applied to the dimension tables).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# E-mail address pattern used by the customer rules and the identity links.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

# A title-case word is a run of characters that are neither whitespace nor
# ASCII punctuation other than the apostrophe; every other character is a
# one-character token of its own.  (?s) lets '.' take line breaks too.
_WORD_OR_CHAR = r"(?s)[^\s!-&(-/:-@\[-`{-~]+|."


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and inner spaces stay."""
    return F.btrim(_col(c), F.lit(" "))


def title_case(c: Column | str) -> Column:
    """Lower-case the value, then upper-case the first character of each word.

    A word starts at the beginning, or after whitespace or ASCII punctuation
    other than the apostrophe: ``mary-jane o'neil`` -> ``Mary-Jane O'neil``.
    Upper-casing uses the full Unicode mapping (``ß`` -> ``SS``).  Null stays
    null and the empty string stays empty.
    """
    lowered = F.lower(_col(c))
    tokens = F.regexp_extract_all(lowered, F.lit(_WORD_OR_CHAR), 0)
    capitalised = F.transform(
        tokens, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))
    )
    return F.when(lowered.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(capitalised, "")
    )


def upper_trimmed(c: Column | str) -> Column:
    """Upper case of the value with outer spaces removed."""
    return F.upper(trim_spaces(c))


def lower_trimmed(c: Column | str) -> Column:
    """Lower case of the value with outer spaces removed."""
    return F.lower(trim_spaces(c))


def fully_matches(c: Column | str, pattern: str) -> Column:
    """True when the whole value matches ``pattern``.

    Java's ``$`` also accepts a final line break; the pattern is rewritten so
    that ``$`` only matches at the very end of the value (``\\z``).
    """
    body = pattern
    if body.endswith("$") and not body.endswith("\\$"):
        body = body[:-1] + r"\z"
    return _col(c).rlike(body)
