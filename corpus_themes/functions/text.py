"""Column expressions of the tokeniser.

They are built-in Spark SQL functions (string functions, regular
expressions and higher-order array functions), so they run in the executors'
JVM.  Only the merging of more than a thousand phrases calls into Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpus_themes.functions.phrases import INDEXED_FROM, join_indexed

# Separators between raw pieces: ASCII white space and ';', ',' and '#'.
# The no-break space is deliberately not a separator.
TOKEN_SEPARATORS = "[ \\t\\n\\x0B\\f\\r;,#]"

# A word-shaped piece: ASCII letter at both ends, and only ASCII letters,
# digits, '_', '&' or '-' in between (at least two characters).
WORD_SHAPE = "^[a-zA-Z][a-zA-Z0-9_&\\-]*[a-zA-Z]\\z"

# At least one ASCII letter.
HAS_ASCII_LETTER = "[a-zA-Z]"

# Characters whose runs are removed before splitting, in this order.
REPEATED_CHARS = "_-&"
RUN_MARK = "\x01"  # stands for two of them while their runs are removed


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters that count as white space when text is trimmed: the ASCII
# controls \t \n \v \f \r and \x1c-\x1f, the space, NEL (\x85), the no-break
# space (\xa0) and the Unicode space separators, line and paragraph separators.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def trim_unicode(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spacing stays.

    A character-set trim: native string code, no regular expression.
    """
    return F.trim(_col(text), F.lit(UNICODE_SPACE_CHARS))


def normalize_text(text: Column | str) -> Column:
    """Trim outer Unicode white space and lower-case every letter."""
    return F.lower(trim_unicode(F.coalesce(_col(text), F.lit(""))))


def is_blank(text: Column | str) -> Column:
    """True when the text has no character other than Unicode white space."""
    return trim_unicode(F.coalesce(_col(text), F.lit(""))) == F.lit("")


def replace_each(text: Column, pairs: list[tuple[str, str]]) -> Column:
    """Replace each ``(found, new)`` of a list in turn, where later ones see earlier replacements.

    Most are in few texts, and looking for one takes a fraction of the time of replacing it.
    """
    steps = F.array(*[F.struct(F.lit(found).alias("found"), F.lit(new).alias("new")) for found, new in pairs])
    return F.aggregate(steps, text, lambda acc, x: F.when(
        F.contains(acc, x["found"]), F.replace(acc, x["found"], x["new"])).otherwise(acc))


def strip_repeated_chars(text: Column | str) -> Column:
    """Delete runs of two or more '_', then of '-', then of '&' (neighbours fuse).

    Pairs become a mark, which takes in the last character of an odd run and is then deleted.  That
    takes less time than regular expressions, which serve texts that hold the mark themselves.
    """
    def strip(value: Column) -> Column:
        by_pattern = value
        for char in REPEATED_CHARS:
            by_pattern = F.regexp_replace(by_pattern, f"{char}{{2,}}", "")
        marked = [step for char in REPEATED_CHARS for step in (
            (char * 2, RUN_MARK), (RUN_MARK + char, RUN_MARK), (RUN_MARK, ""))]
        return F.when(F.contains(value, F.lit(RUN_MARK)), by_pattern).otherwise(replace_each(value, marked))

    return F.transform(F.array(_col(text)), strip)[0]  # so that the text is computed once


def split_pieces(text: Column | str) -> Column:
    """Split at ASCII white space, ';', ',' and '#', keeping empty pieces."""
    return F.split(_col(text), TOKEN_SEPARATORS, -1)


def keep_word_shaped(pieces: Column | str) -> Column:
    """Keep (in order, with repeats) only the word-shaped pieces."""
    return F.filter(_col(pieces), lambda w: w.rlike(WORD_SHAPE))


def drop_stopwords(tokens: Column | str, stop_words: Iterable[str]) -> Column:
    """Drop every token listed in ``stop_words`` (case-sensitive).

    The list becomes a literal IN-set, which the optimizer turns into a hash
    set lookup inside the array filter.
    """
    words = sorted(set(stop_words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda w: ~w.isin(words))


def keep_min_length(tokens: Column | str, n: int = 3) -> Column:
    """Keep tokens of at least ``n`` characters."""
    return F.filter(_col(tokens), lambda w: F.length(w) >= n)


def merge_phrases(text: Column | str, phrases: list[tuple[str, str]]) -> Column:
    """Replace each phrase by its underscore form, in the given order.

    ``phrases`` holds ``(phrase, joined)`` pairs already sorted longest first,
    then in binary order.  Every non-overlapping occurrence is replaced left
    to right, and later phrases see earlier replacements.  A short list is folded
    over the text with ``aggregate``; a long one is searched through an index.
    """
    if not phrases:
        return _col(text)
    if len(phrases) > INDEXED_FROM:
        return join_indexed(_col(text), phrases)
    return replace_each(_col(text), phrases)


def word_pieces(text: Column | str, min_length: int = 3) -> Column:
    """Word-shaped pieces of at least ``min_length`` characters, in order.

    Equivalent to splitting at the separators and keeping the word-shaped,
    long-enough pieces, but done by one regular-expression scan: a match has no
    character other than a separator before or after it, so it always covers a whole piece.
    It takes all it can and never gives any back, since a shorter match would not be a whole piece.
    """
    rest = max(min_length, 2) - 1
    inside = TOKEN_SEPARATORS.replace("[", "[^", 1)
    pattern = f"(?<!{inside})[a-zA-Z][a-zA-Z0-9_&\\-]{{{rest},}}+(?<=[a-zA-Z])(?!{inside})"
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def tokens_from_normalized(text: Column | str, stop_words: Iterable[str],
                           min_length: int = 3) -> Column:
    """Steps 2-6 of the tokeniser over already normalised text.

    Runs of repeated characters are stripped, then word-shaped pieces of at
    least ``min_length`` characters are extracted and stop words dropped.
    """
    return drop_stopwords(word_pieces(strip_repeated_chars(text), min_length), stop_words)


def tokenize(text: Column | str, stop_words: Iterable[str], min_length: int = 3) -> Column:
    """The full tokeniser: normalise, strip runs, split, shape, stop words, length."""
    return tokens_from_normalized(normalize_text(text), stop_words, min_length)
