"""Text expressions: words, sentences and escaping, all evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters.
WORD_PATTERN = r"\p{L}+"

# Letter runs and the runs between them; together they cover every character.
TOKEN_PATTERN = r"\p{L}+|\P{L}+"

# A sentence ends after '.', '!' or '?' when white space or the end of the text follows.
SENTENCE_BREAK = r"(?<=[.!?])(?=\s|\z)"


def words(text: Column) -> Column:
    """Lower-case words of a text, in order; null for null text."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))


def strip_ws(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def sentences(text: Column) -> Column:
    """Sentences of a text, trimmed, empty pieces dropped; null for null text."""
    pieces = F.transform(F.split(text, SENTENCE_BREAK, -1), lambda s: strip_ws(s))
    return F.filter(pieces, lambda s: s != "")


def escape_tags(text: Column) -> Column:
    """Escape '&', '<' and '>' so text cannot open or close a delimiter tag."""
    return F.replace(F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")),
                               F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))


def lang_code(lang: Column) -> Column:
    """Language code with surrounding blanks removed, in lower case."""
    return F.lower(strip_ws(lang))
