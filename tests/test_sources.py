"""Raw CSV exports: encodings, headers, column aliases and canonical rows.

All file contents below are made up for the test.
"""

from __future__ import annotations

import pytest

from hirescope.sources import csv_files as C

BOM = b"\xef\xbb\xbf"
FILES = {
    "exports/sitea_1.csv": BOM + "title,company,url,location\n\" Dev A \",Co A,https://a.example.com/1,Hà Nội\n".encode(),
    "exports/SITEB_2.CSV": ("(Job Title),Link,(Company),Description,Tiêu đề\r\n"
                             "\"Dev \"\"B\"\"\",https://b.example.com/2,Co B,\"line one\nline two\",t\r\n"
                             "NA,https://b.example.com/3,,x,t\r\n").encode(),
    "exports/sitea_latin.csv": "title,company,url\nCafé dev,Société,https://a.example.com/4\n".encode("latin-1"),
    "exports/sitea_header_only.csv": b"title,company,url\n",
    "exports/sitea_empty.csv": b"",
    "exports/sitea_no_url.csv": b"title,company\nX,Y\n",
    "exports/9site.csv": b"job_title,employer,href\nQA,Co Q,\n",
}


@pytest.fixture(scope="module")
def files(spark):
    rows = [(p, "x", 0, len(b), bytearray(b)) for p, b in FILES.items()]
    return spark.createDataFrame(rows, "path string, site string, modified_at long, length long, content binary")


def test_encodings(files):
    got = {r["path"]: (r["encoding"], r["has_bom"]) for r in C.file_encodings(files).collect()}
    assert got["exports/sitea_1.csv"] == ("UTF-8", True)
    assert got["exports/SITEB_2.CSV"] == ("UTF-8", False)
    assert got["exports/sitea_latin.csv"] == ("ISO-8859-1", False)
    assert got["exports/sitea_empty.csv"] == ("UTF-8", False)
    assert len(got) == len(FILES)


def test_header_names(files):
    names = C.header_names(C.csv_records(files))
    got = {(r["path"], r["position"]): (r["raw_name"], r["name"]) for r in names.collect()}
    assert got[("exports/sitea_1.csv", 1)] == ("title", "title")
    assert got[("exports/SITEB_2.CSV", 1)] == ("(Job Title)", "job_title")
    assert got[("exports/SITEB_2.CSV", 3)] == ("(Company)", "company")
    assert got[("exports/SITEB_2.CSV", 5)] == ("Tiêu đề", "ti_u")
    assert not any(p == "exports/sitea_empty.csv" for p, _ in got)


def test_columns_and_rows(files):
    records = C.csv_records(files)
    columns = C.file_columns(C.header_names(records))
    resolved = {(r["path"], r["field"]): (r["column_name"], r["usable"]) for r in columns.collect()}
    assert resolved[("exports/SITEB_2.CSV", "title")] == ("job_title", True)
    assert resolved[("exports/SITEB_2.CSV", "url")] == ("link", True)
    assert resolved[("exports/SITEB_2.CSV", "job_description")][0] == "description"
    assert resolved[("exports/sitea_no_url.csv", "title")][1] is False
    rows = {(r["path"], r["record_no"]): r for r in C.ingest(records, columns).collect()}
    a = rows[("exports/sitea_1.csv", 1)]
    assert (a["title"], a["company"], a["location"], a["source"]) == ("Dev A", "Co A", "Hà Nội", "sitea")
    b = rows[("exports/SITEB_2.CSV", 1)]
    assert b["title"] == 'Dev "B"' and b["job_description"] == "line one\nline two" and b["source"] == "siteb"
    b2 = rows[("exports/SITEB_2.CSV", 2)]
    assert b2["title"] is None and b2["company"] is None
    assert rows[("exports/sitea_latin.csv", 1)]["company"] == "Société"
    q = rows[("exports/9site.csv", 1)]
    assert q["source"] is None and q["url"] is None and q["title"] == "QA"
    assert not any(p in ("exports/sitea_header_only.csv", "exports/sitea_empty.csv", "exports/sitea_no_url.csv")
                   for p, _ in rows)
    reasons = {r["path"]: r["reason"] for r in C.unusable_files(files, records, columns).collect()}
    assert reasons == {
        "exports/sitea_header_only.csv": "header only",
        "exports/sitea_empty.csv": "empty file",
        "exports/sitea_no_url.csv": "missing required column: url",
    }


def test_csv_export_round_trip(spark, odd):
    import os
    import tempfile

    from hirescope.operators import dedup
    from hirescope.plans import load as L

    rows = spark.read.parquet(os.path.join(odd, "posting_rows.parquet"))
    folder = tempfile.mkdtemp(prefix="export-")
    counts = {r["source"]: r["rows"] for r in L.export_csv(rows, folder).collect()}
    kept = dedup.first_per_site_url(rows).select(*L.EXPORT_COLUMNS)
    back = L.read_export(spark, folder).select(*L.EXPORT_COLUMNS)

    def bag(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    # values come back unchanged: empty strings stay empty, nulls stay null
    assert bag(back) == bag(kept)
    assert sum(counts.values()) == kept.count()


def test_long_fields_are_read_and_broken_files_are_reported(spark):
    # texts made up for the test
    long = "x" * 1_000_000
    files = spark.createDataFrame(
        [("sitea_1.csv", bytearray(f'title,company,url\na,b,/1\n"{long}",b,/2\nc,b,/3\n'.encode())),
         ("sitea_2.csv", bytearray(b'title,company,url\r\na,b\rc,/1\r\n"d\re",f,/2')),
         ("sitea_3.csv", bytearray(b'title,company,url\na,b,/1\n"c,b,/2\nd,b,/3\n'))],
        "path string, content binary",
    )
    records = C.csv_records(files)
    columns = C.file_columns(C.header_names(records))
    rows = {r.record_no: len(r.title) for r in C.ingest(records, columns).where("path = 'sitea_1.csv'").collect()}
    assert rows == {1: 1, 2: 1_000_000, 3: 1}
    reasons = {r.path: r.reason for r in C.unusable_files(files, records, columns).collect()}
    assert reasons == {"sitea_3.csv": "cannot be read: a quote opened in record 2 is never closed"}
    returns = C.ingest(records, columns).where("path = 'sitea_2.csv'").collect()
    assert [(r.title, r.company, r.url) for r in returns] == [("a", "b\rc", "/1"), ("d\re", "f", "/2")]
