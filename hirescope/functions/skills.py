"""Skill dictionaries applied to text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions import dictionaries as D
from hirescope.functions.text import let, whole_word_pattern


def job_skill_tags(text: Column, skills: list[str] | None = None,
                   substring_skills: list[str] | None = None) -> Column:
    """Dictionary skills mentioned in ``text``, in dictionary order, each once.

    Matching ignores case and is Unicode-aware: a skill counts when no letter,
    digit or underscore touches it, so ``html`` is not found in ``XHTML`` and
    ``ai`` not in ``đai``.  The entries in ``substring_skills`` (``c++``, ``c#``,
    ``.net``) also count inside longer words.  Names keep the dictionary
    spelling (``UI``).  A cheap ``contains`` on the lower-cased text guards
    every regular expression, so most entries cost one byte scan.
    """
    skills = D.JOB_SKILLS if skills is None else skills
    loose = set(D.JOB_SKILLS_SUBSTRING if substring_skills is None else substring_skills)
    def tags(lowered: Column) -> Column:
        found = []
        for s in skills:
            needle = s.lower()
            hit = lowered.contains(needle)
            if s not in loose:
                hit = hit & lowered.rlike(whole_word_pattern(needle, ignore_case=True))
            found.append(F.when(hit, F.lit(s)))
        return F.array_compact(F.array(*found))

    return let(F.lower(F.coalesce(text, F.lit(""))), tags)


def posting_text(description: Column, requirements: Column) -> Column:
    """Description and requirements as one searchable text (nulls count as empty)."""
    return F.concat_ws("\n", description, requirements)


def requirement_items(text: Column, skills: list[str] | None = None) -> Column:
    """List items of a requirements text that mention a dictionary skill.

    The text is split on ``, ; / |``; each piece is squeezed and lower-cased and
    kept when it contains any entry as a plain substring (so ``airflow`` passes
    through ``ai``; upper-case entries never match).  Items appear once.
    """
    skills = D.JOB_SKILLS if skills is None else skills
    pieces = F.split(text, r"[,;/|]")
    cleaned = F.transform(pieces, lambda p: F.lower(F.trim(F.regexp_replace(p, r"(?U)\s+", " "))))

    def keep(p: Column) -> Column:
        cond = F.lit(False)
        for s in skills:
            cond = cond | F.call_function("contains", p, F.lit(s))
        return (p != "") & cond

    return F.array_distinct(F.filter(cleaned, keep))


def cv_skill_tags(lower_text: Column, skills: list[str] | None = None) -> Column:
    """Dictionary skills named in a lower-cased CV text, in dictionary order.

    An entry counts when it occurs literally (dots are dots) with no letter,
    digit or underscore directly before or after it.  ``nodejs`` also counts
    whenever ``node.js`` does.
    """
    skills = D.CV_SKILLS if skills is None else skills
    def tags(t: Column) -> Column:
        hits = {s: t.contains(s) & t.rlike(whole_word_pattern(s)) for s in skills}
        found = []
        for s in skills:
            hit = hits[s]
            if s == "nodejs" and "node.js" in hits:
                hit = hit | hits["node.js"]
            found.append(F.when(hit, F.lit(s)))
        return F.array_compact(F.array(*found))

    return let(F.coalesce(lower_text, F.lit("")), tags)
