"""Rules that read a candidate profile out of CV text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions import dictionaries as D
from hirescope.functions.text import WORD_CHAR, let, python_title


def cv_position(lower_text: Column, roles: list[str] | None = None,
                default: str = D.DEFAULT_ROLE) -> Column:
    """The first role of the list (list order, not text order) found in the text.

    Returned in title case (``'Ui/Ux Designer'``); ``default`` when none is found.
    """
    roles = D.CV_ROLES if roles is None else roles
    t = F.coalesce(lower_text, F.lit(""))
    return F.coalesce(*[F.when(t.contains(r), F.lit(python_title(r))) for r in roles], F.lit(default))


def cv_experience(lower_text: Column) -> Column:
    """One of five experience buckets for a lower-cased CV text.

    Substring rules first, in order; then the largest ``N năm``/``N years``
    written as a whole word decides; with neither, no experience.
    """
    return let(F.coalesce(lower_text, F.lit("")), _experience_bucket)


def _experience_bucket(t: Column) -> Column:
    expr = None
    for words, bucket in D.CV_EXPERIENCE_RULES:
        cond = F.lit(False)
        for w in words:
            cond = cond | t.contains(w)
        expr = F.when(cond, bucket) if expr is None else expr.when(cond, bucket)
    pattern = r"(?U)(?<!" + WORD_CHAR + r")(\d+) (?:năm|years)(?!" + WORD_CHAR + ")"
    numbers = F.transform(F.regexp_extract_all(t, F.lit(pattern), 1), lambda x: x.try_cast("double"))
    n = F.array_max(numbers)
    by_years = (
        F.when(n >= 5, "Trên 5 năm").when(n >= 3, "3 - 5 năm").when(n >= 1, "1 - 3 năm")
        .when(n.isNotNull(), "Dưới 1 năm")
    )
    return expr.otherwise(F.coalesce(by_years, F.lit(D.CV_NO_EXPERIENCE)))


def score_band(score: Column) -> Column:
    """Dashboard colour band of a fit score: 1 from 70, 2 from 50, 3 from 30, else 4."""
    s = F.coalesce(score, F.lit(0.0))
    return F.when(s >= 70, 1).when(s >= 50, 2).when(s >= 30, 3).otherwise(4).cast("int")
