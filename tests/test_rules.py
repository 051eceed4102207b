"""Row rules as column expressions, checked on literal rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import values
from hirescope.functions import cv as CV
from hirescope.functions import postings as P
from hirescope.functions import skills as S
from hirescope.functions import text as T


def test_text_standardize(spark):
    got = values(spark, T.text_standardize, ["Senior C++/C# (Remote)!", None, "!!!", "  Kỹ  sư Java  "])
    assert got == ["senior c++/c# remote", None, "", "kỹ sư java"]
    again = values(spark, T.text_standardize, got[:1])
    assert again == got[:1]


def test_city_normalize(spark):
    rows = ["TP. HCM", "Ha Noi, Ho Chi Minh", "Hồ Chí Minh", "District 1", "bà rịa-vũng tàu", "", "   ", None, "hue"]
    got = values(spark, P.city_normalize, rows)
    assert got == ["TP.HCM", "TP.HCM", "Hồ Chí Minh", "Cần Thơ", "Bà Rịa-Vũng Tàu", None, None, None, "Huế"]


def test_experience_classify(spark):
    rows = ["1 năm", "2-4 years", "3–5 năm", "6 years", "7 years, international team", "1.5 years",
            "3+ years", None, "", "Senior", "Không yêu cầu kinh nghiệm"]
    got = values(spark, P.experience_classify, rows)
    assert got == ["Fresher", "Junior", "Mid", "Senior", "Fresher", "Mid", None, None, None, "Senior", "Fresher"]


def test_jd_sections(spark):
    text = "Xây API. YÊU CẦU ỨNG VIÊN: SQL. Quyền lợi: thưởng. Địa điểm làm việc: HN"
    df = spark.createDataFrame([(text,), (None,), ("",)], "t string")
    got = df.select(P.jd_sections(F.col("t")).alias("s")).select("s.desc", "s.req", "s.ben").collect()
    assert tuple(got[0]) == ("Xây API.", "YÊU CẦU ỨNG VIÊN: SQL.", "Quyền lợi: thưởng.")
    assert tuple(got[1]) == (None, None, None)
    assert tuple(got[2]) == (None, None, None)


def test_relative_date(spark):
    now = dt.datetime(2026, 6, 17, 10, 30, 0)
    rows = ["3 giờ trước", "2 tuần trước", "1 tháng trước", "5-6-2026", "31/2/2026", None, "hôm qua", "4 ngày trước"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    out = df.select(P.relative_date(F.col("t"), F.lit(now).cast("timestamp_ntz")).alias("d")).collect()
    got = [r["d"] for r in out]
    assert got == [
        now, now - dt.timedelta(days=14), now - dt.timedelta(days=30), dt.datetime(2026, 6, 5),
        now, now, now, now - dt.timedelta(days=4),
    ]


def test_url_absolutize(spark):
    rows = [("/a", "sitea"), ("b", "sitea"), ("/c", "siteb"), ("d", "siteb"), ("http://x/e", "siteb"),
            ("", "sitea"), (None, "siteb"), ("f", "other"), ("g", None)]
    df = spark.createDataFrame(rows, "url string, source string")
    got = [r[0] for r in df.select(P.url_absolutize(F.col("url"), F.col("source"))).collect()]
    assert got == [
        "https://www.sitea.example.com/a", "https://www.sitea.example.comb",
        "https://www.siteb.example.com/c", "https://www.siteb.example.com/d", "http://x/e",
        "", None, "f", "g",
    ]


def test_job_skill_tags(spark):
    got = values(spark, lambda c: S.job_skill_tags(c), ["JavaScript, XHTML, ASP.NET, C++17, ui", "vành đai", None])
    assert got[0] == ["javascript", "c++", ".net", "UI"]
    assert got[1] == []
    assert got[2] == []


def test_requirement_items(spark):
    got = values(spark, lambda c: S.requirement_items(c), ["Python; R / Airflow, python"])
    assert got == [["python", "airflow"]]


def test_tokenize(spark):
    got = values(spark, lambda c: T.tokenize(c), ["R and Python cho SQL SQL", None, "a bb  c++/c#"])
    assert got == [["python", "sql", "sql"], [], ["bb", "c++/c#"]]


def test_cv_rules(spark):
    skills = values(spark, lambda c: S.cv_skill_tags(F.lower(c)), ["C++ and C# with Node.js"])
    assert skills == [["c++", "c#", "node.js", "nodejs"]]
    roles = values(spark, lambda c: CV.cv_position(F.lower(c)), ["Data engineer, once a data analyst", "Chef", None])
    assert roles == ["Data Analyst", "Software Engineer", "Software Engineer"]
    buckets = values(spark, lambda c: CV.cv_experience(F.lower(c)),
                     ["1 - 3 năm", "dưới 1 năm", "2 years here, 7 years there", "", "intern"])
    assert buckets == ["3 - 5 năm", "1 - 3 năm", "Trên 5 năm", "Chưa có kinh nghiệm", "Chưa có kinh nghiệm"]


def test_score_band(spark):
    got = values(spark, CV.score_band, [70.0, 69.99, 50.0, 30.0, 29.9, 0.0, None], "t double")
    assert got == [1, 2, 2, 3, 4, 4, 4]


def test_salary_range(spark):
    rows = ["15 - 30 triệu", "Trên 40 triệu", "Thỏa thuận", "$1000 - $2000", None, "Tới 25 triệu"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    s = P.salary_range(F.col("t"), usd_rate=25000.0)
    out = df.select(s["salary_min"].cast("double"), s["salary_max"].cast("double"), s["negotiable"]).collect()
    assert [tuple(r) for r in out] == [
        (15.0, 30.0, False), (40.0, None, False), (None, None, True), (25.0, 50.0, False),
        (None, None, False), (None, 25.0, False),
    ]


def test_skill_demand_by_month(spark, tmp_path):
    from hirescope.plans import postings as PQ

    # made-up postings: two in March (one repeated), one in April, one undated
    rows = [
        (1, "f", 1, "Dev", "Co", "", "", "u1", "sitea", "2026-03-20 10:00:00", "Python and SQL", None, None, None, None, "2 ngày trước"),
        (2, "f", 2, "Dev", "Co", "", "", "u1", "sitea", "2026-03-21 10:00:00", "Java", None, None, None, None, "1 ngày trước"),
        (3, "f", 3, "Ops", "Co", "", "", "u3", "sitea", "2026-03-05 10:00:00", "Linux, SQL", None, None, None, None, "5/3/2026"),
        (4, "f", 4, "QA", "Co", "", "", "u4", "sitea", "2026-04-02 10:00:00", "QA python", None, None, None, None, ""),
        (5, "f", 5, "BA", "Co", "", "", "u5", "sitea", "not a time", "SQL", None, None, None, None, "1 ngày trước"),
    ]
    schema = ("ingest_seq long, file_name string, row_no long, title string, company string, salary string, "
              "location string, url string, source string, scraped_at string, job_description string, "
              "requirements string, benefits string, level string, experience string, job_date_str string")
    folder = str(tmp_path)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/posting_rows.parquet")
    got = {(str(r["month"]), r["skill_name"]): (r["postings"], r["share"])
           for r in PQ.skill_demand_by_month(spark, folder).collect()}
    assert got == {
        ("2026-03-01", "python"): (1, 0.5), ("2026-03-01", "sql"): (2, 1.0), ("2026-03-01", "linux"): (1, 0.5),
        ("2026-04-01", "python"): (1, 1.0), ("2026-04-01", "qa"): (1, 1.0),
    }


def test_salary_by_experience(spark, tmp_path):
    from hirescope.plans import postings as PQ

    # made-up postings; the third repeats the second posting and is dropped
    rows = [
        (1, "A", "Co", "u1", "10 - 20 triệu", "Hà Nội", "1 năm"),
        (2, "B", "Co", "u2", "Trên 30 triệu", "Hà Nội", "2 năm"),
        (3, "B", "Co", "u2", "40 - 50 triệu", "Hà Nội", "2 năm"),
        (4, "C", "Co", "u4", "$1000 - $2000", "HCM", "3 năm"),
        (5, "D", "Co", "u5", "Thỏa thuận", "HCM", "6 years"),
        (6, "E", "Co", "u6", "20 - 30 triệu", "HCM", None),
    ]
    df = spark.createDataFrame(rows, "ingest_seq long, title string, company string, url string, salary string, "
                                     "location string, experience string")
    df.write.parquet(f"{tmp_path}/posting_rows.parquet")
    got = {r["experience_level"]: tuple(r)[1:] for r in PQ.salary_by_experience(spark, str(tmp_path)).collect()}
    assert got == {"Fresher": (1, 15.0, 15.0, 15.0, 15.0), "Junior": (2, 33.75, 31.875, 33.75, 35.625)}


def _py_city(x):
    """City rule written out in plain Python, from its description."""
    import re

    from hirescope.functions.dictionaries import CITY_ALIASES

    if x is None or x.strip() == "":
        return None
    key = re.sub(r"\s+", " ", re.sub(r"[^\w\s.]|_", " ", x.lower())).strip()
    for a, c in CITY_ALIASES:
        if key == a:
            return c
    for a, c in CITY_ALIASES:
        if a in key:
            return c
    out, prev = [], False
    for ch in x.strip():
        out.append(ch.lower() if prev else ch.upper())
        prev = ch.isalpha()
    return "".join(out)


def _py_sections(x):
    """Section rule written out in plain Python, from its description."""
    import re

    from hirescope.functions import dictionaries as D

    def alt(ws):
        return "(?:" + "|".join(re.escape(w) for w in ws) + ")"

    def cut(starts, stops):
        m = re.search(alt(starts) + r".*?(?=" + alt(stops) + r"|\Z)", x, re.I | re.S)
        return m.group(0) if m else ""

    def strip(v):
        v = re.sub(r"^\s+|\s+$", "", v)
        return v or None

    if x is None or x.strip() == "":
        return (None, None, None)
    req, ben = cut(D.REQ_START, D.REQ_STOP), cut(D.BEN_START, D.BEN_STOP)
    d = x
    for part in (req, ben):
        i = d.find(part) if part else -1
        if i >= 0:
            d = d[:i] + d[i + len(part):]
    d = re.sub(alt(D.DESC_STOP) + r".*\Z", "", d, flags=re.I | re.S)
    return (strip(d), strip(req), strip(ben))


def test_city_and_sections_over_odd_table(spark, odd):
    import os

    import pandas as pd

    from hirescope.plans import postings as PQ

    rows = pd.read_parquet(os.path.join(odd, "posting_rows.parquet"))
    loc = {r.ingest_seq: (None if not isinstance(r.location, str) else r.location) for r in rows.itertuples()}
    desc = {r.ingest_seq: (None if not isinstance(r.job_description, str) else r.job_description)
            for r in rows.itertuples()}
    cities = {r[0]: r[1] for r in PQ.location_normalize(spark, odd).collect()}
    assert cities == {k: _py_city(v) for k, v in loc.items()}
    secs = {r[0]: (r[1], r[2], r[3]) for r in PQ.posting_sections(spark, odd).collect()}
    assert secs == {k: _py_sections(v) for k, v in desc.items()}


def test_thousands_dots_and_experience_ordinal(spark):
    from hirescope.operators import market as M

    got = values(spark, M.thousands_dots, [0, 999, 12345, 1234567], "t long")
    assert got == ["0", "999", "12.345", "1.234.567"]
    order = values(spark, M.experience_ordinal, ["Fresher", "Junior", "Mid", "Senior", "senior", "1 năm", None])
    assert order == [1, 2, 3, 4, None, None, None]


def test_window_filter_with_missing_and_malformed_bounds(spark):
    from hirescope.plans.postings import window_filter

    windows = spark.createDataFrame(
        [("sitea", True, "2026-02-01", None), ("siteb", True, "2026-2-1", "2026-02-10"), ("sitec", False, "2026-02-01", None),
         (None, True, None, "2026-01-31")],
        "source string, enabled boolean, start_date string, end_date string",
    )
    days = ["2026-01-15", "2026-02-15", None]
    sources = ["sitea", "siteb", "sitec", "unlisted", None]
    rows = spark.createDataFrame([(s, d) for s in sources for d in days], "source string, posted_at string")
    kept = {(r.source, r.posted_at) for r in window_filter(rows, windows, "posted_at").collect()}
    # a malformed bound or a disabled window turns the filter off; sites without a window follow the global one
    assert {(s, d) for s in sources for d in days} - kept == {
        ("sitea", "2026-01-15"), ("unlisted", "2026-02-15"), (None, "2026-02-15")
    }


def test_cv_pages_are_joined_in_order_and_counted_once(spark):
    from hirescope.operators.cv import cv_text

    pages = [(1, 2, "SQL"), (1, 1, "Python"), (1, 2, "SQL"), (1, 3, None), (1, 10, "Last"), (2, 1, None)]
    texts = cv_text(spark.createDataFrame(pages, "candidate_id long, page_no int, text string"))
    assert {r.candidate_id: r.text for r in texts.collect()} == {1: "python sql  last", 2: ""}
