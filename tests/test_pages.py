"""Stored listing and detail pages: cards, tags, feed cut-off, sections, labels.

All pages below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hirescope.plans import pages as PP

SITEA_LISTING = """<html><head><script>var x = "</p>";</script></head><body>
<div class="job-item-search-result">
  <h3 class="title"><a href="/viec-lam/dev-1">Backend Dev</a></h3>
  <a class="company">Co A</a>
  <label class="title-salary">15 - 20 triệu<br></label>
  <span class="city-text">Hà Nội</span>
  <span class="time">10 ngày trước</span>
  <span class="tag">Python</span><span class="tag">Java Spri...</span><span class="tag" title="Docker, AWS">+2</span>
</div>
<div class="job-item-search-result">
  <h3 class="title"><a href="viec-lam/dev-2">Frontend Dev</a></h3>
  <p>unclosed paragraph
  <span class="time">1 ngày trước</span>
</div>
<div class="job-item-search-result">
  <h3 class="title"><a href="/viec-lam/dev-3">Old Job</a></h3>
  <span class="time">30/12/2025</span>
</div>
<div class="job-item-search-result">
  <h3 class="title"><a href="/viec-lam/dev-4">After Old</a></h3>
  <span class="time">2 ngày trước</span>
</div>
</body></html>"""

SITEB_LISTING = """<div class="view_job_item"><a class="job-title" href="/job/3" title="Data Engineer">Data Eng...</a>
<a class="company-name">Co B</a><span class="salary">Thương lượng</span><div class="location">HCM</div>
<span class="date">Hôm nay</span><ul><li>SQL</li><li title="Spark"></li><li>+3</li></ul></div>
<div class="view_job_item"><a class="job-title" href="/job/4">Data Analyst</a><span class="date">Hôm nay</span></div>"""

STRAY_MATCH = '<div class="view_job_item"><a class="job-title" href="/job/5">Advertised job</a></div>'

EMPTY_LISTING = "<html><body><p>Không có việc làm phù hợp</p></body></html>"

FETCHED = dt.datetime(2026, 7, 5, 9, 0, 0)


@pytest.fixture(scope="module")
def listing(spark):
    rows = [(1, "sitea", 1, "https://www.sitea.example.com/p1", SITEA_LISTING, FETCHED),
            (2, "siteb", 1, "https://www.siteb.example.com/p1", SITEB_LISTING, FETCHED),
            (3, "sitea", 2, "https://www.sitea.example.com/p2", EMPTY_LISTING, FETCHED),
            (4, "siteb", 2, "https://www.siteb.example.com/p2", STRAY_MATCH, FETCHED)]
    return spark.createDataFrame(rows, "page_id long, site string, page_no int, url string, html string, "
                                       "fetched_at timestamp_ntz")


def test_cards(listing):
    got = {(r["page_id"], r["card_no"]): r for r in PP.cards(listing).collect()}
    assert set(got) == {(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2)}  # one match alone is no result list
    a = got[(1, 1)]
    assert (a["title"], a["company"], a["salary"], a["city"], a["age"]) == (
        "Backend Dev", "Co A", "15 - 20 triệu", "Hà Nội", "10 ngày trước")
    assert a["url"] == "https://www.sitea.example.com/viec-lam/dev-1"
    assert got[(1, 2)]["url"] == "https://www.sitea.example.comviec-lam/dev-2"
    b = got[(2, 1)]
    assert (b["title"], b["company"], b["url"]) == ("Data Engineer", "Co B", "https://www.siteb.example.com/job/3")


def test_card_tags(listing):
    c = PP.cards(listing)
    tags = {(r[0], r[1]): r[2] for r in c.select(
        "page_id", "card_no", PP.tag_text(F.col("site"), F.col("tags"), F.col("tag_titles"))).collect()}
    assert tags[(1, 1)] == "Python, Docker, AWS"
    assert tags[(2, 1)] == "SQL, Spark"
    assert tags[(1, 2)] == ""


def test_feed_cutoff(spark, listing):
    windows = spark.createDataFrame(
        [("sitea", True, "2026-01-01", "2026-06-30"), (None, False, "2000-01-01", None)],
        "source string, enabled boolean, start_date string, end_date string",
    )
    kept = sorted((r["page_id"], r["card_no"]) for r in PP.cutoff(PP.cards(listing), windows).collect())
    # card 2 is newer than the window (skipped), card 3 is older (stops the page)
    assert kept == [(1, 1), (2, 1), (2, 2)]


DETAIL_HEADINGS = """<html><body><div class="job-detail-content">
<h3>Mô tả công việc</h3><div>Xây dựng hệ thống backend cho sản phẩm.</div>
<h3>Yêu cầu ứng viên</h3><div>Ít nhất 2 năm làm việc với Python.</div>
<h3>Quyền lợi</h3><div>Lương tháng 13, bảo hiểm đầy đủ. Ứng tuyển ngay</div>
<p>Kinh nghiệm: 2 năm</p><p>Cấp bậc: Nhân viên
</div></body></html>"""

DETAIL_CONTAINER = """<html><body><div class="job-description">Mô tả công việc: Phân tích dữ liệu bán hàng
hằng ngày. Yêu cầu công việc: SQL và Excel thành thạo. Quyền lợi: Thưởng theo quý. Địa điểm làm việc: Hà Nội
</div></body></html>"""


def test_detail_sections_and_labels(spark):
    details = spark.createDataFrame(
        [(10, "sitea", "https://www.sitea.example.com/viec-lam/dev-1", DETAIL_HEADINGS, FETCHED),
         (11, "sitea", "https://www.sitea.example.com/viec-lam/dev-9", DETAIL_CONTAINER, FETCHED)],
        "page_id long, site string, url string, html string, fetched_at timestamp_ntz",
    )
    s = PP.sections(details)
    lab = PP.labels(F.col("site"), F.col("page_text"))
    got = {r["page_id"]: r for r in s.select(
        "page_id", "job_description", "requirements", "benefits",
        lab["experience"].alias("experience"), lab["level"].alias("level")).collect()}
    h = got[10]
    assert h["job_description"] == "Xây dựng hệ thống backend cho sản phẩm."
    assert h["requirements"] == "Ít nhất 2 năm làm việc với Python."
    assert h["benefits"] == "Lương tháng 13, bảo hiểm đầy đủ."
    assert (h["experience"], h["level"]) == ("2 năm", "Nhân viên")
    c = got[11]
    assert c["job_description"] == "Phân tích dữ liệu bán hàng\nhằng ngày."
    assert c["requirements"] == "SQL và Excel thành thạo."
    assert c["benefits"] == "Thưởng theo quý."


def test_thousands_of_unclosed_tags_parse():
    from hirescope.operators.pages import parse

    # markup made up for the test
    root = parse("<ul>" + "<li>item" * 5_000 + "</ul><div>" + "<span>deep" * 5_000)
    assert sum(n.tag == "li" for n in root.walk()) == 5_000
    assert root.text().count("deep") == 5_000


@pytest.mark.parametrize("broken", ["<![foo[x]]>", "<![if !IE]>", "<![ x >", "<!-- never closed >", "<!x [[ ]>"])
def test_no_card_is_lost_after_malformed_markup(spark, broken):
    page = SITEA_LISTING.replace('<div class="job-item-search-result">', broken + '<div class="job-item-search-result">')
    pages = spark.createDataFrame([(1, "sitea", 1, page, FETCHED)], "page_id long, site string, page_no int, html string, fetched_at timestamp_ntz")
    found = [r.title for r in PP.cards(pages).orderBy("card_no").collect()]
    assert found == ["Backend Dev", "Frontend Dev", "Old Job", "After Old"]


# A made-up page: the banner stands between a heading and its section, and the last heading has its text beside it.
SITEB_DETAIL = """<html><body><div class="summary"><p>Năm Kinh Nghiệm</p><p>3 năm</p><p>Cấp Bậc</p><p>Nhân viên</p></div>
<div><h2>Mô tả công việc</h2><div class="match">Mức độ phù hợp của bạn với công việc này như thế nào?</div>
<div>Vận hành kho dữ liệu của công ty.</div></div>
<div><h2>Yêu cầu công việc</h2>Thành thạo SQL và Python.</div></body></html>"""


def test_siteb_detail_page_without_its_banner(spark):
    details = spark.createDataFrame(
        [(1, "siteb", "/a", SITEB_DETAIL, FETCHED), (2, "siteb", "/b", None, FETCHED)],
        "page_id long, site string, url string, html string, fetched_at timestamp_ntz",
    )
    lab = PP.labels(F.col("site"), F.col("page_text"))
    full, empty = PP.sections(details).select("*", lab["experience"].alias("experience"), lab["level"].alias("level")).orderBy("page_id").collect()
    assert full.job_description == "Vận hành kho dữ liệu của công ty."
    assert full.requirements == "Thành thạo SQL và Python."
    assert (full.experience, full.level) == ("3 năm", "Nhân viên")
    assert (empty.job_description, empty.requirements, empty.benefits) == (None, None, None)


def test_a_page_with_many_headings_holds_its_text_once():
    from hirescope.operators.pages import detail_blocks

    page = "<div>" + "<h3>Mô tả</h3><div>một đoạn văn</div>" * 500 + "</div>"
    row = detail_blocks(pd.Series([page])).iloc[0]
    assert len(row.blocks) == 500
    assert len(str(row.blocks)) < 150 * 500 + 100_000  # places, not texts
    assert {row.section_text[b["next"]["start"] - 1:][:b["next"]["length"]] for b in row.blocks} == {"một đoạn văn"}


def test_cards_without_title_and_link_are_left_out_and_rows_are_stamped(spark):
    card = '<div class="job-item-search-result"><span class="company-name">Co X</span></div>'
    listing = SITEA_LISTING.replace('<div class="job-item-search-result">', card + '<div class="job-item-search-result">', 1)
    pages = spark.createDataFrame([(1, "sitea", 1, listing, FETCHED)], "page_id long, site string, page_no int, html string, fetched_at timestamp_ntz")
    cards = PP.cards(pages)
    assert [r.title for r in cards.orderBy("card_no").collect()] == ["Backend Dev", "Frontend Dev", "Old Job", "After Old"]
    details = spark.createDataFrame([], "page_id long, site string, url string, html string, fetched_at timestamp_ntz")
    windows = spark.createDataFrame([], "source string, enabled boolean, start_date string, end_date string")
    rows = PP.postings_from_pages(cards, details, windows).collect()
    assert {(r.scraped_at, r.source) for r in rows} == {(FETCHED.strftime("%Y-%m-%d %H:%M:%S"), "sitea")}
    assert {r.job_description for r in rows} == {""}


def test_pages_are_passed_on_a_few_at_a_time():
    import pyarrow as pa

    from hirescope.operators.pages import PAGES_AT_ONCE, parsed_pages

    # made-up pages
    html = [f"<body><h2>Part {k}</h2><p>Text {k}</p></body>" for k in range(2 * PAGES_AT_ONCE + 1)]
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(len(html))), "html": html})
    found = list(parsed_pages(iter([batch])))
    assert [b.num_rows for b in found] == [PAGES_AT_ONCE, PAGES_AT_ONCE, 1]
    assert found[-1].column("page_id").to_pylist() == [len(html) - 1]
    assert found[-1].column("blocks")[0][0]["heading"].as_py() == f"Part {len(html) - 1}"


def test_listing_pages_are_read_a_few_at_a_time(monkeypatch):
    import pyarrow as pa

    from hirescope.operators import pages as PG

    held, plain = [], PG.listing_cards
    monkeypatch.setattr(PG, "listing_cards", lambda few: plain(held.append(len(pages)) or pages for pages in few))
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(300)), "site": ["sitea"] * 300, "html": [SITEA_LISTING] * 300})
    found = pa.Table.from_batches(PG.cards_of_pages(iter([pages])))
    assert max(held) <= PG.PAGES_AT_ONCE and sum(held) == 300
    assert set(found.column("page_id").to_pylist()) == set(range(300))


def test_more_pages_make_more_parts_not_larger_ones(spark, monkeypatch):
    from hirescope.plans import pages as plan

    monkeypatch.setattr(plan, "PART_CHARS", 10_000)

    def largest(n):
        """Characters of the fullest part of ``n`` pages, all read as a single part."""
        stored = spark.range(0, n, 1, 1).selectExpr("id as page_id", "repeat('x', 1000) as html")
        parts = plan.dealt(stored).groupBy(F.spark_partition_id()).agg(F.sum(F.length("html")).alias("chars"))
        return parts.agg(F.max("chars")).first()[0]

    assert largest(4_000) < 40_000
