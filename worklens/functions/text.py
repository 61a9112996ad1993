"""Text expressions: normalisation, whitespace clean-up and case-blind search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens.config import LOCK_PHRASE

# Unicode white space (Java's (?U)\s), the ASCII separators U+001C..U+001F that
# Python also treats as white space, zero-width space/joiners and the BOM.
_WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}\x{200B}-\x{200D}\x{FEFF}]+"


_DROPPED_RUN = r"(?:[^a-z0-9]++|(?<![a-z0-9])[a-z]*+[0-9][a-z0-9]*+)++"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Normalised work-item text used for matching and counting.

    Lower-cases, turns every character outside ``a-z0-9`` into a space, drops
    every word that contains a digit and joins the remaining words with single
    spaces.  Null stays null; text with no word left becomes ``''``.  The result
    holds only ``a-z`` and single inner spaces, so the function is idempotent.
    """
    # One pass: every maximal run made of separators (anything outside
    # a-z0-9) and of words holding a digit becomes a single space.  A digit
    # word is matched only from its first character and possessively, so long
    # letter runs cost linear time.
    return F.trim(F.regexp_replace(F.lower(_col(c)), _DROPPED_RUN, " "))


def clean_whitespace(c) -> Column:
    """Collapse every run of white space (NBSP, zero-width characters and BOM
    included) into one space, trim and lower-case."""
    return F.lower(F.trim(F.regexp_replace(_col(c), _WHITESPACE_RUN, " ")))


def contains_ci(c, token: str) -> Column:
    """Case-blind substring test; null text gives false."""
    return F.coalesce(F.lower(_col(c)).contains(token.lower()), F.lit(False))


def has_lock_phrase(c, phrase: str = LOCK_PHRASE, normalized: bool = False) -> Column:
    """True when the text holds the workflow lock message; null text gives false.

    ``normalized=True`` states that the text is already normalised (lower-case,
    single spaces), which makes the white-space clean-up unnecessary.
    """
    text = _col(c) if normalized else clean_whitespace(c)
    return F.coalesce(text.contains(phrase), F.lit(False))


def normalized_has_phrase(c, phrase: str = LOCK_PHRASE) -> Column:
    """Whether the normalised form of raw text ``c`` contains ``phrase``.

    Equal to ``has_lock_phrase(normalize_text(c), phrase, normalized=True)``,
    but cheaper: normalising keeps the letters of every kept word contiguous,
    so the lower-cased raw text must contain each word of the phrase as a
    substring.  That test runs first, and the normalisation is evaluated only
    for the few rows that pass it.
    """
    lowered = F.lower(_col(c))
    guard = None
    for word in sorted(set(phrase.split()), key=len, reverse=True):
        test = lowered.contains(word)
        guard = test if guard is None else guard & test
    check = normalize_text(c).contains(phrase)
    return F.coalesce(guard & check if guard is not None else check, F.lit(False))
