"""Queries over stored listing and detail pages of both job sites."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions import postings as P
from hirescope.functions.text import alternation, let, strip_ws
from hirescope.io import read_table, ship_package
from hirescope.operators import pages as PG
from hirescope.operators.dedup import first_per_site_url
from hirescope.plans.postings import attach_window

# Section heading keywords per site, in priority order (case-sensitive).
HEADING_KEYWORDS = {
    "sitea": {
        "desc": ["Mô tả công việc", "Mô Tả Công Việc", "Job Description", "Mô tả"],
        "req": ["Yêu cầu công việc", "Yêu cầu ứng viên", "Yêu Cầu Công Việc", "Job Requirements",
                "Requirements", "Yêu cầu"],
        "ben": ["Quyền lợi được hưởng", "Phúc lợi", "Quyền lợi", "Những lợi ích", "Lợi ích", "Benefits",
                "Tại sao bạn sẽ yêu thích", "Why You Will Love"],
    },
    "siteb": {
        "desc": ["Mô tả công việc", "Job Description", "Mô tả"],
        "req": ["Yêu cầu công việc", "Yêu cầu ứng viên", "Job Requirements", "Requirements", "Yêu cầu"],
        "ben": ["Các phúc lợi dành cho bạn", "Phúc lợi", "Quyền lợi", "Những lợi ích", "Lợi ích", "Benefits",
                "Tại sao bạn sẽ yêu thích", "Why You Will Love"],
    },
}
HEADING_TAGS = {"sitea": ["h2", "h3", "h4", "strong", "b"], "siteb": ["h2", "h3"]}

# Keyword cuts of the main container, per site and section: (starts, stops).
CONTAINER_CUTS = {
    "sitea": {
        "desc": (["mô tả công việc", "job description"],
                 ["yêu cầu ứng viên", "yêu cầu công việc", "job requirements", "quyền lợi", "phúc lợi", "benefits"]),
        "req": (["yêu cầu ứng viên", "yêu cầu công việc", "job requirements"],
                ["quyền lợi", "phúc lợi", "benefits", "địa điểm làm việc", "cách thức"]),
        "ben": (["quyền lợi", "phúc lợi", "benefits"],
                ["địa điểm làm việc", "thời gian làm việc", "cách thức ứng tuyển", "nộp hồ sơ"]),
    },
    "siteb": {
        "desc": (["mô tả công việc", "job description"], ["yêu cầu", "requirement"]),
        "req": (["yêu cầu công việc", "yêu cầu ứng viên", "requirement"], ["phúc lợi", "quyền lợi", "lợi ích", "benefit"]),
        "ben": (["phúc lợi", "quyền lợi", "lợi ích", "benefit"], ["địa điểm", "thông tin", "cách thức"]),
    },
}
SKIP_COLONS = {"sitea"}

# Page furniture removed from section texts.
SITEA_FURNITURE_CUT = ["Gửi cho tôi việc làm tương tự", "Lưu tin", "Ứng tuyển ngay", "Báo cáo tin", "Hạn nộp hồ sơ"]

# Label lines of detail pages.
SITEA_LABELS = {"experience": ["kinh nghiệm", "experience"], "level": ["cấp bậc", "level"]}
SITEB_LABELS = {"experience": ["Kinh nghiệm", "Năm Kinh Nghiệm"], "level": ["Cấp Bậc", "Cấp bậc", "Level"]}


# Characters of HTML in one part of a table: all pages of a part can reach Python in one batch.
PART_CHARS = 16_000_000


def dealt(pages: DataFrame) -> DataFrame:
    """The pages in parts of about ``PART_CHARS``, so that larger tables have more parts, not larger ones."""
    chars = pages.agg(F.coalesce(F.sum(F.length("html")), F.lit(0))).first()[0]
    return pages.repartition(max(pages.sparkSession.sparkContext.defaultParallelism, -(-chars // PART_CHARS)), "page_id")


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listing pages, each once."""
    return dealt(read_table(spark, data_dir, "listing_pages")).dropDuplicates(["page_id"])


def _details(spark, data_dir):
    return read_table(spark, data_dir, "detail_pages")


def cards(pages: DataFrame) -> DataFrame:
    """One row per job card with page metadata and an absolute link."""
    ship_package(pages.sparkSession)
    raw = pages.select("page_id", "site", "html").mapInArrow(PG.cards_of_pages, PG.CARD_SCHEMA)
    meta = pages.select("page_id", "site", "page_no", "fetched_at")
    out = raw.join(meta, "page_id").withColumn("url", P.url_absolutize(F.col("href"), F.col("site")))
    return out.filter(~(_blank("title") & _blank("url")))


def _blank(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")) == ""


def _overflow(t: Column) -> Column:
    return t.rlike(r"^\+\d+$")


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job cards of the stored listing pages: title, company, salary, city, link, age."""
    c = cards(listing_pages(spark, data_dir))
    return c.select("page_id", "site", "page_no", "card_no", "title", "company", "salary", "city", "url", "age")


def tag_text(site: Column, tags: Column, titles: Column) -> Column:
    """Skill tags of a card joined with ', ', by each site's rules.

    sitea drops truncated texts (ending '...') and the '+N' counter, adds the
    hidden tags listed in tooltips, and de-duplicates.  siteb drops '+N'
    counters and uses a tag's title when its text is blank.
    """
    visible = F.filter(tags, lambda t: ~t.endswith("...") & ~_overflow(t) & (t != ""))
    hidden = F.filter(
        F.flatten(F.transform(titles, lambda x: F.split(x, r",\s*"))),
        lambda t: ~t.endswith("...") & (F.trim(t) != ""),
    )
    a = F.array_distinct(F.concat(visible, F.transform(hidden, lambda t: F.trim(t))))
    zipped = F.arrays_zip(tags.alias("t"), titles.alias("h"))
    b = F.filter(F.transform(zipped, lambda z: F.when(z["t"] == "", z["h"]).otherwise(z["t"])),
                 lambda t: ~_overflow(t) & (F.coalesce(t, F.lit("")) != ""))
    return F.array_join(F.when(site == "siteb", b).otherwise(a), ", ")


def card_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's skill tags as one text."""
    c = cards(listing_pages(spark, data_dir))
    return c.select("page_id", "card_no", "url", tag_text(F.col("site"), F.col("tags"), F.col("tag_titles")).alias("skills"))


def cutoff(card_rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Feed-order date cut: skip cards newer than the window's end; the first
    card older than its start drops itself and the rest of its page.  Cards
    without a date pass.  The window runs over one page (a few dozen cards)."""
    dated = card_rows.withColumn("posted_at", P.relative_date(F.col("age"), F.col("fetched_at").cast("timestamp_ntz")))
    w = attach_window(dated, windows, "site")
    day = F.to_date("posted_at")
    too_new = F.col("_on") & day.isNotNull() & (day > F.col("_hi"))
    too_old = F.col("_on") & day.isNotNull() & (day < F.col("_lo"))
    feed = Window.partitionBy("page_id").orderBy("card_no").rowsBetween(Window.unboundedPreceding, 0)
    flagged = w.withColumn("_stopped", F.max(F.coalesce(too_old, F.lit(False)).cast("int")).over(feed))
    return flagged.filter((F.col("_stopped") == 0) & ~F.coalesce(too_new, F.lit(False))).drop(
        "_on", "_lo", "_hi", "_stopped"
    )


def feed_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards kept by the crawl window in feed order, with their posting time."""
    kept = cutoff(cards(listing_pages(spark, data_dir)), read_table(spark, data_dir, "crawl_windows"))
    return kept.select("page_id", "card_no", "site", "url", "title", "age", "posted_at")


def strip_furniture(site: Column, text: Column) -> Column:
    """Remove the link to the details and all from the apply buttons on, which sitea puts inside the text."""
    a = F.regexp_replace(text, r"(?iU)Chi tiết tuyển dụng", "")
    a = F.regexp_replace(a, "(?isU)" + alternation(SITEA_FURNITURE_CUT) + r".*\z", "")
    return F.when(site == "siteb", text).otherwise(a)


def container_cut(site: Column, container: Column, section: str) -> Column:
    """A section cut from the container text between keywords (ignoring case)."""
    expr = None
    for s, cuts in CONTAINER_CUTS.items():
        starts, stops = cuts[section]
        colons = r"[\s:]*" if s in SKIP_COLONS else ""
        pat = "(?isU)" + alternation(starts) + colons + r"(.*?)(?=" + alternation(stops) + r"|\z)"
        val = let(strip_ws(F.regexp_extract(container, pat, 1)), lambda v: F.when(v != "", v))
        expr = F.when(site == s, val) if expr is None else expr.when(site == s, val)
    return expr


def heading_text(site: Column, page_text: Column, blocks: Column, section: str) -> Column:
    """Text under the heading that fits a section best: by keyword order, then tag, then place on the page."""
    def word(s: str, heading: Column) -> Column:
        return F.coalesce(*[F.when(heading.contains(k), i) for i, k in enumerate(HEADING_KEYWORDS[s][section])])

    def tag(s: str, name: Column) -> Column:
        return F.coalesce(*[F.when(name == t, i) for i, t in enumerate(HEADING_TAGS[s])])

    def per_site(rank, value: Column) -> Column:
        return F.coalesce(*[F.when(site == s, rank(s, value)) for s in HEADING_KEYWORDS])

    def good(place: Column) -> Column:
        # furniture stripping and trimming run once per candidate text
        text = page_text.substr(place["start"], place["length"])
        return let(strip_ws(strip_furniture(site, text)), lambda t: F.when(F.length(t) > 10, t))

    def text(b: Column) -> Column:
        return F.coalesce(good(b["next"]), good(b["parent_next"]), F.when(site == "siteb", good(b["rest"])))

    ranked = F.transform(blocks, lambda b, i: F.struct(
        per_site(word, b["heading"]).alias("word"), per_site(tag, b["tag"]).alias("tag"), i.alias("place"),
        b.alias("block"),
    ))
    hits = F.filter(ranked, lambda h: h["word"].isNotNull() & h["tag"].isNotNull())
    texts = F.transform(hits, lambda h: F.struct(h["word"], h["tag"], h["place"], text(h["block"]).alias("text")))
    return F.array_min(F.filter(texts, lambda t: t["text"].isNotNull()))["text"]


def sections(details: DataFrame) -> DataFrame:
    """(page_id, site, url, fetched_at, page_text and the three sections) of each detail page.

    Each page is parsed once, and its sections are chosen within its row.
    Sections that no heading supplies are cut from the main container text.
    """
    ship_package(details.sparkSession)
    pages = dealt(details.select("page_id", "site", "url", "fetched_at", "html"))
    kept = ", ".join(f"{name} {kind}" for name, kind in pages.dtypes[:-1])
    page = parsed = pages.mapInArrow(PG.parsed_pages, f"{kept}, {PG.DETAIL_SCHEMA}")
    site = F.col("site")
    cont = strip_furniture(site, page["container"])

    def section(name: str) -> Column:
        return F.coalesce(heading_text(site, page["section_text"], page["blocks"], name), container_cut(site, cont, name))

    return parsed.select(
        "page_id", "site", "url", "fetched_at", page["page_text"].alias("page_text"),
        section("desc").alias("job_description"), section("req").alias("requirements"), section("ben").alias("benefits"),
    )


def detail_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description, requirements and benefits of each stored detail page."""
    return sections(_details(spark, data_dir)).select(
        "page_id", "site", "url", "job_description", "requirements", "benefits"
    )


def labels(site: Column, page_text: Column) -> Column:
    """struct<experience, level> read from label lines.

    sitea: the value after the label on its line (ignoring case, skipping
    spaces and colons).  siteb: the line after the last label line, or the
    label line itself when nothing follows.
    """
    def inline(words):
        value = strip_ws(F.regexp_extract(page_text, r"(?iU)" + alternation(words) + r"[\s:]*([^\n]*)", 1))
        return let(value, lambda v: F.when(v != "", v))

    def next_line(lines, words):
        hits = F.filter(
            F.transform(lines, lambda ln, i: F.when(
                F.exists(F.array(*[F.lit(w) for w in words]), lambda w: ln.contains(w)), i)),
            lambda x: x.isNotNull(),
        )

        def pick(last):
            after = F.try_element_at(lines, last + 2)
            return F.when(last.isNotNull(), F.coalesce(after, F.try_element_at(lines, last + 1)))

        return let(F.array_max(hits), pick)

    a = F.struct(inline(SITEA_LABELS["experience"]).alias("experience"), inline(SITEA_LABELS["level"]).alias("level"))
    b = let(F.split(page_text, "\n"), lambda lines: F.struct(
        next_line(lines, SITEB_LABELS["experience"]).alias("experience"),
        next_line(lines, SITEB_LABELS["level"]).alias("level"),
    ))
    return F.when(site == "siteb", b).otherwise(a)


def detail_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Experience and level from the label lines of each detail page."""
    s = sections(_details(spark, data_dir))
    lab = labels(F.col("site"), F.col("page_text"))
    return s.select("page_id", "site", "url", lab["experience"].alias("experience"), lab["level"].alias("level"))


def postings_from_pages(found: DataFrame, details: DataFrame, windows: DataFrame, place: Column | None = None) -> DataFrame:
    """Raw posting rows as the scrapers would have exported them.

    ``found`` are the job cards of listing pages, and ``place`` their order.  Cards pass the feed cut-off, take the latest detail page of their url
    (empty sections when there is none), get audit stamps, and keep the first
    row per site and url.
    """
    kept = cutoff(found, windows)
    sec = sections(details)
    lab = labels(F.col("site"), F.col("page_text"))
    latest = sec.select(
        "url", "fetched_at", "job_description", "requirements", "benefits",
        lab["experience"].alias("experience"), lab["level"].alias("level"),
    ).groupBy("url").agg(F.max_by(F.struct("job_description", "requirements", "benefits", "experience", "level"),
                                  F.col("fetched_at")).alias("d"))
    joined = kept.join(latest, "url", "left")
    fmt = "yyyy-MM-dd HH:mm:ss"
    # feed order: page, then card on the page (a page holds far fewer than a million cards)
    seq = (F.col("page_id") * 1_000_000 + F.col("card_no")).cast("long") if place is None else place
    rows = joined.select(
        seq.alias("ingest_seq"),
        # one export per site and crawl day
        F.concat_ws("_", "site", F.date_format("fetched_at", "yyyy-MM-dd")).alias("file_name"),
        "title", "company", "salary", F.col("city").alias("location"), "url", F.col("site").alias("source"),
        F.date_format("fetched_at", fmt).alias("scraped_at"),
        F.coalesce("d.job_description", F.lit("")).alias("job_description"),
        F.coalesce("d.requirements", F.lit("")).alias("requirements"),
        F.coalesce("d.benefits", F.lit("")).alias("benefits"),
        F.coalesce("d.level", F.lit("")).alias("level"),
        F.coalesce("d.experience", F.lit("")).alias("experience"),
        F.coalesce(F.date_format("posted_at", "yyyy-MM-dd"), F.lit("")).alias("job_date_str"),
    )
    return first_per_site_url(rows)


def pages_to_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw posting rows built from the stored listing and detail pages."""
    return postings_from_pages(cards(listing_pages(spark, data_dir)), _details(spark, data_dir),
                               read_table(spark, data_dir, "crawl_windows"))
