"""Generic text expressions.

All patterns use Java's ``(?U)`` flag so that ``\\s`` also covers the
no-break space and case folding works for Vietnamese letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.dictionaries import STOP_WORDS

# A character that counts as part of a word: letter, digit or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"


def quote_regex(literal: str) -> str:
    """Quote a literal for a Java regular expression."""
    return r"\Q" + literal + r"\E"


def alternation(words: list[str]) -> str:
    """A non-capturing alternation of literal words."""
    return "(?:" + "|".join(quote_regex(w) for w in words) + ")"


def whole_word_pattern(literal: str, ignore_case: bool = False) -> str:
    """Regex finding ``literal`` with no word character directly around it."""
    flags = "(?iU)" if ignore_case else "(?U)"
    return flags + r"(?<!" + WORD_CHAR + ")" + quote_regex(literal) + r"(?!" + WORD_CHAR + ")"


def strip_ws(col: Column) -> Column:
    """Trim Unicode white space (including no-break spaces) at both ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+\z", "")


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    A Column is inlined wherever it is used, so an expensive expression (a
    regular expression over a long text) referenced several times is also
    evaluated several times.  As the single element of an array handed to
    ``transform``, it is evaluated once and ``body`` receives the value.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def blank_to_null(col: Column) -> Column:
    """The value trimmed of white space, or null when nothing is left."""
    return let(strip_ws(col), lambda v: F.when(v != "", v))


def is_blank(col: Column) -> Column:
    """True when the value is null or only white space."""
    return col.isNull() | (strip_ws(col) == "")


def squeeze(col: Column) -> Column:
    """Collapse white-space runs to one space and trim the ends."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def title_case(col: Column) -> Column:
    """Upper-case each letter that follows a non-letter, lower-case the rest.

    ``'bà rịa-vũng tàu'`` gives ``'Bà Rịa-Vũng Tàu'``.
    """
    def cased(chars: Column) -> Column:
        def one(ch: Column, i: Column) -> Column:
            prev = F.get(chars, i - 1)
            after_letter = F.coalesce(prev.rlike(r"^\p{L}$"), F.lit(False))
            return F.when(after_letter, F.lower(ch)).otherwise(F.upper(ch))

        return F.array_join(F.transform(chars, one), "")

    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(let(F.split(col, ""), cased))


def python_title(text: str) -> str:
    """Title case of a literal, by the same rule as :func:`title_case`."""
    out, prev_letter = [], False
    for ch in text:
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def text_standardize(col: Column) -> Column:
    """Lower-case; keep letters, digits, white space and ``. + # / -``; squeeze.

    ``'Senior C++/C# (Remote)!'`` gives ``'senior c++/c# remote'``.
    """
    kept = F.regexp_replace(F.lower(col), r"(?U)[^\p{L}\p{N}\s.+#/\-]", " ")
    return squeeze(kept)


def tokenize(col: Column, stop_words: list[str] | None = None, min_length: int = 2) -> Column:
    """Lower-case, split on white space, drop short tokens and stop words.

    Repeats and punctuation inside tokens are kept, so ``'c++/c#'`` stays one
    token.  Returns ``array<string>`` in text order.
    """
    stops = F.array(*[F.lit(w) for w in (STOP_WORDS if stop_words is None else stop_words)])
    parts = F.split(F.lower(F.coalesce(col, F.lit(""))), r"(?U)\s+")
    return F.filter(parts, lambda t: (F.length(t) >= min_length) & ~F.array_contains(stops, t))


def remove_first(text: Column, part: Column) -> Column:
    """Remove the first literal occurrence of ``part`` from ``text``."""
    pos = F.call_function("instr", text, part)
    cut = F.concat(
        F.call_function("substr", text, F.lit(1), pos - 1),
        F.call_function("substr", text, pos + F.length(part)),
    )
    return F.when(part.isNull() | (F.length(part) == 0) | (pos == 0), text).otherwise(cut)
