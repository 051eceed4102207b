"""Column rules for raw posting fields: city, experience, sections, dates, links, salary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions import dictionaries as D
from hirescope.functions.text import (
    alternation,
    blank_to_null,
    is_blank,
    let,
    remove_first,
    squeeze,
    strip_ws,
    title_case,
)


def city_normalize(col: Column, aliases: list[tuple[str, str]] | None = None) -> Column:
    """Canonical city of a free-text location.

    The key is the lower-cased text with everything but letters, digits, white
    space and ``.`` turned into spaces, squeezed.  An alias equal to the key
    wins, else the first alias contained in the key, else the trimmed original
    in title case.  Accents are kept, so ``'Hồ Chí Minh'`` stays as it is, and
    short aliases match inside words (``'District 1'`` contains ``'ct'``).
    """
    aliases = D.CITY_ALIASES if aliases is None else aliases
    key = squeeze(F.regexp_replace(F.lower(col), r"(?U)[^\p{L}\p{N}\s.]", " "))
    exact_map = F.create_map(*[F.lit(x) for a, c in dict(reversed(aliases)).items() for x in (a, c)])

    def lookup(k: Column) -> Column:
        contained = F.coalesce(*[F.when(k.contains(a), F.lit(c)) for a, c in aliases])
        return F.coalesce(F.try_element_at(exact_map, k), contained)

    result = F.coalesce(let(key, lookup), title_case(strip_ws(col)))
    return F.when(is_blank(col), F.lit(None).cast("string")).otherwise(result)


def experience_classify(col: Column) -> Column:
    """Fresher, Junior, Mid or Senior from a job's experience text.

    Keywords first (Fresher words, then Senior words, as substrings), then the
    number of years: the mean of the first ``a-b`` range followed by
    ``năm``/``year``, else the first integer followed by one of them.  Up to 1
    year is Fresher, up to 3 Junior, up to 5 Mid, more is Senior.
    """
    result = let(F.lower(col), _experience_of_lower)
    return F.when(is_blank(col), F.lit(None).cast("string")).otherwise(result)


def _experience_of_lower(t: Column) -> Column:
    fresher = F.lit(False)
    for w in D.FRESHER_WORDS:
        fresher = fresher | t.contains(w)
    senior = F.lit(False)
    for w in D.SENIOR_WORDS:
        senior = senior | t.contains(w)
    unit = r"(?U)\s*(?:năm|year)"
    rng = r"(?U)(\d+)\s*[-–]\s*(\d+)" + unit
    lo = F.regexp_extract(t, rng, 1).try_cast("double")
    hi = F.regexp_extract(t, rng, 2).try_cast("double")
    single = F.regexp_extract(t, r"(?U)(\d+)" + unit, 1).try_cast("double")
    years = F.when(lo.isNotNull() & hi.isNotNull(), (lo + hi) / 2).otherwise(single)
    by_years = (
        F.when(years <= 1, "Fresher")
        .when(years <= 3, "Junior")
        .when(years <= 5, "Mid")
        .when(years > 5, "Senior")
    )
    return F.when(fresher, "Fresher").when(senior, "Senior").otherwise(by_years)


def jd_sections(col: Column) -> Column:
    """Split a description into ``struct<desc, req, ben>`` by Vietnamese headings.

    ``req`` runs from the first requirements heading (included) to just before
    the nearest following stop heading, or to the end; ``ben`` likewise.  ``desc``
    is the text with the first literal occurrence of ``req`` and then of ``ben``
    removed, cut before its first closing heading.  All three are trimmed and
    empty values become null.  Each regular expression runs once per row: the
    intermediate values are bound with :func:`let`.
    """
    def section(t: Column, starts: list[str], stops: list[str]) -> Column:
        pattern = "(?isU)" + alternation(starts) + r".*?(?=" + alternation(stops) + r"|\z)"
        return F.regexp_extract(t, pattern, 0)

    closing = "(?isU)" + alternation(D.DESC_STOP) + r".*\z"

    def split(t: Column) -> Column:
        parts = F.struct(section(t, D.REQ_START, D.REQ_STOP).alias("req"),
                         section(t, D.BEN_START, D.BEN_STOP).alias("ben"))

        def cut(p: Column) -> Column:
            without_req = let(remove_first(t, p["req"]), lambda d: remove_first(d, p["ben"]))
            desc = let(without_req, lambda d: F.regexp_replace(d, closing, ""))
            return F.struct(blank_to_null(desc).alias("desc"), blank_to_null(p["req"]).alias("req"),
                            blank_to_null(p["ben"]).alias("ben"))

        return let(parts, cut)

    empty = F.struct(*[F.lit(None).cast("string").alias(n) for n in ("desc", "req", "ben")])
    return F.when(is_blank(col), empty).otherwise(split(col))


def relative_date(text: Column, now: Column) -> Column:
    """Posting time from a relative or day-first date text, relative to ``now``.

    Empty text or "just now" phrases give ``now``; ``N ngày/tuần/tháng`` subtract
    N, 7N or 30N days; a valid ``d/M/yyyy`` (or with ``-``) gives that midnight;
    anything else, impossible dates included, gives ``now``.
    """
    return let(F.lower(strip_ws(text)), lambda t: _posting_time(t, now, now))


def is_readable_date(text: Column) -> Column:
    """Whether :func:`relative_date` understands a text, rather than falling back to ``now``."""
    now = F.lit("2026-01-01").cast("timestamp_ntz")  # any time will do
    unknown = F.lit(None).cast("timestamp_ntz")
    return let(F.lower(strip_ws(text)), lambda t: _posting_time(t, now, unknown)).isNotNull()


def _posting_time(t: Column, now: Column, unknown: Column) -> Column:
    just_now = F.lit(False)
    for w in D.NOW_PHRASES:
        just_now = just_now | t.contains(w)

    def count(unit: str) -> Column:
        return F.regexp_extract(t, r"(?U)(\d+)\s*" + unit, 1).try_cast("long")

    days, weeks, months = count("ngày"), count("tuần"), count("tháng")
    m = r"(\d{1,2})[-/](\d{1,2})[-/](\d{4})"
    d = F.regexp_extract(t, m, 1)
    mo = F.regexp_extract(t, m, 2)
    y = F.regexp_extract(t, m, 3)
    absolute = F.try_to_timestamp(F.concat_ws("-", y, mo, d), F.lit("y-M-d")).cast("timestamp_ntz")

    def minus_days(n: Column) -> Column:
        return F.timestamp_add("DAY", -n, now)

    return (
        F.when(now.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(t.isNull() | (t == "") | just_now, now)
        .when(days.isNotNull(), minus_days(days))
        .when(weeks.isNotNull(), minus_days(weeks * 7))
        .when(months.isNotNull(), minus_days(months * 30))
        .when((y != "") & absolute.isNotNull(), absolute)
        .otherwise(unknown)
    )


def parse_local_timestamp(col: Column) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` local time; null when unreadable."""
    return F.try_to_timestamp(col, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


def url_absolutize(url: Column, source: Column, origins: dict[str, str] | None = None) -> Column:
    """Prefix the site origin to a relative link.

    Null stays null, empty stays empty and links starting with ``http`` are
    unchanged.  ``siteb`` inserts a missing ``/``; ``sitea`` appends as is.
    Rows of other sites keep their link.
    """
    origins = D.SITE_ORIGINS if origins is None else origins
    slash_sites = {"siteb"}
    expr = None
    for site, origin in origins.items():
        if site in slash_sites:
            joined = F.when(url.startswith("/"), F.concat(F.lit(origin), url)).otherwise(
                F.concat(F.lit(origin + "/"), url)
            )
        else:
            joined = F.concat(F.lit(origin), url)
        expr = (F.when(source == site, joined) if expr is None else expr.when(source == site, joined))
    keep = url.isNull() | (url == "") | url.startswith("http")
    return F.when(keep, url).otherwise(expr.otherwise(url))


def salary_range(col: Column, usd_rate: float = 25000.0) -> Column:
    """``struct<salary_min, salary_max, negotiable>`` in millions of dong.

    Forms: ``A - B triệu``; ``trên/từ A triệu`` (minimum); ``tới/up to A triệu``
    (maximum); ``$A - $B`` and ``up to $A`` converted at ``usd_rate`` dong per
    dollar.  Negotiable words give two null bounds and ``negotiable = true``.
    """
    cleaned = F.regexp_replace(F.lower(strip_ws(col)), r"(?<=\d),(?=\d)", "")
    return let(cleaned, lambda t: _salary_of_clean(t, col, usd_rate))


def _salary_of_clean(t: Column, col: Column, usd_rate: float) -> Column:
    num = r"(\d+(?:\.\d+)?)"

    def grab(pattern: str, idx: int = 1) -> Column:
        return F.regexp_extract(t, pattern, idx).try_cast("decimal(24,6)")

    rng_a = grab(r"(?U)^" + num + r"\s*[-–]\s*" + num + r"\s*triệu", 1)
    rng_b = grab(r"(?U)^" + num + r"\s*[-–]\s*" + num + r"\s*triệu", 2)
    above = grab(r"(?U)^(?:trên|từ)\s*" + num + r"\s*triệu")
    upto = grab(r"(?U)^(?:tới|up to)\s*" + num + r"\s*triệu")
    usd_a = grab(r"(?U)^\$\s*" + num + r"\s*[-–]\s*\$\s*" + num, 1)
    usd_b = grab(r"(?U)^\$\s*" + num + r"\s*[-–]\s*\$\s*" + num, 2)
    usd_upto = grab(r"(?U)^up to\s*\$\s*" + num)
    rate = F.lit(usd_rate / 1_000_000.0)
    negotiable = F.lit(False)
    for w in D.NEGOTIABLE_WORDS:
        negotiable = negotiable | t.contains(w)
    dec = "decimal(12,3)"

    def money(x: Column) -> Column:
        return F.round(x.cast("double"), 3).cast(dec)

    lo = (
        F.when(negotiable, None)
        .when(rng_a.isNotNull() & rng_b.isNotNull(), money(rng_a))
        .when(above.isNotNull(), money(above))
        .when(usd_a.isNotNull() & usd_b.isNotNull(), money(usd_a * rate))
    )
    hi = (
        F.when(negotiable, None)
        .when(rng_a.isNotNull() & rng_b.isNotNull(), money(rng_b))
        .when(above.isNotNull(), None)
        .when(upto.isNotNull(), money(upto))
        .when(usd_a.isNotNull() & usd_b.isNotNull(), money(usd_b * rate))
        .when(usd_upto.isNotNull(), money(usd_upto * rate))
    )
    empty = col.isNull() | (F.coalesce(t, F.lit("")) == "")
    return F.struct(
        F.when(empty, None).otherwise(lo).cast(dec).alias("salary_min"),
        F.when(empty, None).otherwise(hi).cast(dec).alias("salary_max"),
        F.when(empty, False).otherwise(negotiable).alias("negotiable"),
    )
