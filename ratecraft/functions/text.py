"""Tokeniser profiles for review lines, as Spark column expressions.

Four profiles are used by the classifiers; the order of their steps changes
the result:

* ``raw``: runs of characters other than ASCII white space; case and
  punctuation kept.
* ``folded``: ``,`` ``.`` and ``-`` become spaces, letters are lower-cased,
  then the text is split on Unicode white space (no-break space included).
* ``stop_then_lower``: every run of characters outside ``A-Za-z`` becomes one
  space, the text is split, short and stop words are dropped (compared
  case-sensitively, so ``The`` survives), and the rest are lower-cased.
* ``clean``: as ``stop_then_lower`` but lower-cased before the stop filter.

Every function returns an ``ARRAY<STRING>`` column; exploding it (with
``posexplode`` for positions) gives one row per token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 123-word English stop list of the classifiers, in its customary order.
# Tokens in this list, or of at most two characters, are dropped.
STOP_WORDS: tuple[str, ...] = tuple("""
a able about across after all almost also am among an and any are as at be because been but by can
cannot could dear did do does either else ever every for from get got had has have he her hers him
his how however i if in into is it its just least let like likely may me might most must my neither
no nor not of off often on only or other our own rather said say says she should since so some than
that the their them then there these they this tis to too twas us ve wants was we were what when
where which while who whom why will with would yet you your s t re
""".split())

MIN_TOKEN_LENGTH = 3

# Maximal runs of characters other than ASCII white space (space, \t, \n, \v, \f, \r).
_RAW_TOKEN = r"\S+"
# Maximal runs of characters other than Unicode white space.
_UNICODE_TOKEN = r"(?U)\S+"


def _extract_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def raw_tokens(text: Column) -> Column:
    """Tokens split on ASCII white space, case and punctuation kept."""
    return _extract_all(text, _RAW_TOKEN)


def space_split(text: Column) -> Column:
    """Splits at every single space and nothing else; empty words are kept."""
    return F.split(F.coalesce(text, F.lit("")), " ", -1)


def fold_punctuation(text: Column) -> Column:
    """Turns comma, full stop and hyphen into spaces, then lower-cases."""
    return F.lower(F.translate(text, ",.-", "   "))


def letters_only(text: Column) -> Column:
    """Replaces every run of characters outside A-Z and a-z with one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[^A-Za-z]+", " ")


def _keep_content_words(tokens: Column) -> Column:
    stop = list(STOP_WORDS)
    return F.filter(tokens, lambda t: (F.length(t) >= MIN_TOKEN_LENGTH) & ~t.isin(stop))


def folded_tokens(text: Column) -> Column:
    """Lower-cased tokens with commas, full stops and hyphens treated as spaces."""
    return _extract_all(fold_punctuation(F.coalesce(text, F.lit(""))), _UNICODE_TOKEN)


def stop_then_lower_tokens(text: Column) -> Column:
    """Letter-only tokens, stop-filtered case-sensitively, then lower-cased."""
    words = _extract_all(letters_only(text), _RAW_TOKEN)
    return F.transform(_keep_content_words(words), lambda t: F.lower(t))


def clean_tokens(text: Column) -> Column:
    """Letter-only tokens, lower-cased, then stop-filtered."""
    words = _extract_all(F.lower(letters_only(text)), _RAW_TOKEN)
    return _keep_content_words(words)


PROFILES = {
    "raw": raw_tokens,
    "folded": folded_tokens,
    "stop_then_lower": stop_then_lower_tokens,
    "clean": clean_tokens,
}


def tokens(text: Column, profile: str) -> Column:
    """Token array of ``text`` under the named profile."""
    try:
        return PROFILES[profile](text)
    except KeyError:
        raise ValueError(f"unknown tokenizer profile {profile!r}; pick one of {sorted(PROFILES)}") from None
