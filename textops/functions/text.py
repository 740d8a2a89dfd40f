"""Column functions for text: cleaning, word counts, terms and transcript words.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation and need no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split() and re's \s understand it for text, by
# code point: tab through carriage return, U+001C..U+001F and the space,
# NEXT LINE, NO-BREAK SPACE, OGHAM SPACE MARK, U+2000..U+200A, LINE and
# PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE and
# IDEOGRAPHIC SPACE.  (These are the space separators of Unicode plus the
# control characters Python counts; listing them is faster than \p{Z}.)
WHITESPACE_CHARS = r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
WHITESPACE_CLASS = "[" + WHITESPACE_CHARS + "]"

# An HTML-like tag: '<', one or more characters other than '>', then '>'.
TAG_PATTERN = r"<[^>]+>"

# Leftover markup after cleaning: '<' followed by an ASCII letter or '/'.
LEFTOVER_TAG_PATTERN = r"<[a-zA-Z/]"

# Vectoriser tokens: runs of two or more Unicode letters, digits or '_'.
TERM_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Fallback-scorer tokens: runs of a-z, U+00E0..U+017E or an apostrophe.
FALLBACK_TOKEN_PATTERN = r"[a-z\x{e0}-\x{17e}']+"

# Transcript words: a-z, 0-9 and these accented letters, as the word error
# rate scores them: à á â ä ç è é ê ë ì í î ï ñ ò ó ô ö ù ú û ü
TRANSCRIPT_LETTERS = "àáâäçèéêëìíîïñòóôöùúûü"
TRANSCRIPT_WORD_PATTERN = "[a-z0-9" + TRANSCRIPT_LETTERS + "]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text) -> Column:
    """Replace tags by a space, collapse whitespace runs to one space, trim.

    Entities stay as they are; an unclosed '<b' survives; prose between a
    stray '<' and a later '>' is removed.  Spark's trim strips only spaces,
    so whitespace is collapsed first.
    """
    no_tags = F.regexp_replace(_col(text), TAG_PATTERN, " ")
    collapsed = F.regexp_replace(no_tags, WHITESPACE_CLASS + "+", " ")
    return F.trim(collapsed)


def token_count(text) -> Column:
    """Number of maximal runs of non-whitespace characters (0 for '' or blanks).

    Whitespace is first made plain spaces: Java matches the negation of the
    long whitespace class about ten times slower than the class itself.
    """
    spaced = F.regexp_replace(_col(text), WHITESPACE_CLASS + "+", " ")
    return F.regexp_count(spaced, F.lit("[^ ]+")).cast("int")


def has_leftover_tag(text) -> Column:
    """True when text still holds '<' followed by an ASCII letter or '/'."""
    return _col(text).rlike(LEFTOVER_TAG_PATTERN)


def term_tokens(text) -> Column:
    """Lower-cased vectoriser tokens, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TERM_TOKEN_PATTERN), 0)


def adjacent_pairs(tokens) -> Column:
    """Every pair of neighbouring tokens joined by one space, in order."""
    t = _col(tokens)
    n = F.size(t)
    return F.when(
        n > 1,
        F.zip_with(F.slice(t, 1, n - 1), F.slice(t, 2, n - 1),
                   lambda a, b: F.concat(a, F.lit(" "), b)),
    ).otherwise(F.array().cast("array<string>"))


def ngrams_of_tokens(tokens, ngram_max: int = 2) -> Column:
    """Unigrams followed by adjacent pairs when ``ngram_max`` is 2, from a token array.

    The expression reads the tokens several times.  Given a token column
    projected in an earlier ``select``, the tokens are extracted once per
    row; given the ``term_tokens`` expression itself, Catalyst may copy the
    regular expression into each use.
    """
    if ngram_max not in (1, 2):
        raise ValueError("ngram_max must be 1 or 2")
    t = _col(tokens)
    if ngram_max == 1:
        return t
    return F.concat(t, adjacent_pairs(t))


def ngram_terms(text, ngram_max: int = 2) -> Column:
    """Unigrams followed by adjacent pairs when ``ngram_max`` is 2."""
    return ngrams_of_tokens(term_tokens(text), ngram_max)


def fallback_tokens(text) -> Column:
    """Tokens of the portable fallback scorer, from the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(FALLBACK_TOKEN_PATTERN), 0)


def transcript_words(text) -> Column:
    """Words scored by the word error rate; null stays null."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TRANSCRIPT_WORD_PATTERN), 0)


def code_point_length(text) -> Column:
    """Length in Unicode code points (an emoji counts once)."""
    return F.char_length(_col(text))
