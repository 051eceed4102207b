"""Raw CSV exports stored as binary files: encoding, headers, columns, rows.

Each file is one row of a ``(path, content)`` table.  Encoding detection,
header normalisation and column resolution are column expressions and joins;
only the record split of a file, which must follow CSV quoting across line
breaks, runs in Python (the standard ``csv`` module inside ``mapInPandas``),
one file per call.  A CSV file with quoted line breaks cannot be split, so
parallelism comes from the number of files, as with Spark's own multi-line
CSV reader.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.dictionaries import COLUMN_ALIASES, REQUIRED_FIELDS
from hirescope.functions.text import let, strip_ws
from hirescope.io import ship_package
from hirescope.operators.ordering import running_total

BOM = bytes.fromhex("EFBBBF")
RECORD_SCHEMA = "path string, record_no long, fields array<string>"


def file_encodings(files: DataFrame) -> DataFrame:
    """(path, encoding, has_bom): UTF-8 when the bytes after a BOM are valid
    UTF-8 (empty counts as valid), otherwise ISO-8859-1."""
    has_bom = F.substring(F.col("content"), 1, 3) == F.lit(BOM)
    body = F.when(has_bom, F.expr("substring(content, 4)")).otherwise(F.col("content"))
    valid = F.call_function("is_valid_utf8", body.cast("string"))
    return files.select(
        "path", F.when(valid, "UTF-8").otherwise("ISO-8859-1").alias("encoding"), has_bom.alias("has_bom")
    )


def decoded_files(files: DataFrame) -> DataFrame:
    """(path, text): content decoded with its detected encoding, BOM removed."""
    has_bom = F.substring(F.col("content"), 1, 3) == F.lit(BOM)
    body = F.when(has_bom, F.expr("substring(content, 4)")).otherwise(F.col("content"))
    valid = F.call_function("is_valid_utf8", body.cast("string"))
    text = F.when(valid, body.cast("string")).otherwise(F.decode(body, "ISO-8859-1"))
    return files.select("path", text.alias("text"))


#: Record number of the reason why a file could not be read.
UNREADABLE = -1


def parse_records(text: str) -> list[list[str]]:
    """Records of a CSV text; raises ``csv.Error`` if a quote is never closed.

    Only a line feed ends a line, with or without a carriage return before it;
    any other carriage return is part of a field.  The parser would end a record
    there, so another character stands for it meanwhile.  A last line is added
    that an open quote would swallow.
    """
    stand_in, last = (next(chr(c) for c in range(start, 0xF8FF) if chr(c) not in text) for start in (0xE000, 0xF000))
    lines = io.StringIO(f"{re.sub(r'\r(?!\n)', stand_in, text)}\n{last}", newline="\n")
    found = [record for record in csv.reader(lines) if record]
    if found.pop() != [last]:
        raise csv.Error(f"a quote opened in record {len(found)} is never closed")
    return [[field.replace(stand_in, "\r") for field in record] for record in found]


def _split_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(2**31 - 1)  # the module refuses fields over 131,072 characters by default
    for pdf in batches:
        for path, text in zip(pdf["path"], pdf["text"]):
            if not text:
                continue
            try:
                fields = parse_records(text)
                numbers = list(range(len(fields)))
            except csv.Error as error:
                fields, numbers = [[str(error)]], [UNREADABLE]
            if fields:
                yield pd.DataFrame({"path": path, "record_no": numbers, "fields": fields})


def csv_records(files: DataFrame) -> DataFrame:
    """(path, record_no, fields): record 0 is the header, data records count from 1.

    Fields follow CSV rules: comma-separated, optionally double-quoted, a
    doubled quote stands for one quote, quoted fields may hold line breaks,
    CRLF and LF both end a record.  Blank lines are skipped.  A file that breaks
    these rules gives one record, number ``UNREADABLE``, that holds the reason.
    """
    ship_package(files.sparkSession)
    return decoded_files(files).mapInPandas(_split_records, RECORD_SCHEMA)


def normalize_name(raw: F.Column) -> F.Column:
    """Lower-case; anything outside a-z, 0-9 and '_' becomes '_'; runs collapse; edges strip."""
    s = F.regexp_replace(F.lower(raw), r"[^a-z0-9_]", "_")
    s = F.regexp_replace(s, r"_+", "_")
    return F.regexp_replace(s, r"^_|_$", "")


def header_names(records: DataFrame) -> DataFrame:
    """(path, position, raw_name, name) for every header field."""
    header = records.filter(F.col("record_no") == 0)
    return header.select("path", F.posexplode("fields").alias("pos", "raw_name")).select(
        "path", (F.col("pos") + 1).cast("int").alias("position"), "raw_name", normalize_name(F.col("raw_name")).alias("name")
    )


def alias_table(spark: SparkSession) -> DataFrame:
    """(field, field_order, pattern_rank, pattern, exact) from the alias dictionary."""
    rows = []
    for fi, (field, patterns) in enumerate(COLUMN_ALIASES):
        for pi, p in enumerate(patterns):
            rows.append((field, fi, pi, p.lstrip("="), p.startswith("=")))
    return spark.createDataFrame(rows, "field string, field_order int, pattern_rank int, pattern string, exact boolean")


def file_columns(names: DataFrame) -> DataFrame:
    """(path, field, column_name, usable): the header column supplying each field.

    For each field the first alias pattern that matches any name wins, then
    the first column in header order that it matches.  ``usable`` is true
    when title, company and url all resolve.  The alias table is a fixed
    literal of a few dozen rows, so it is broadcast.
    """
    aliases = alias_table(names.sparkSession)
    hit = F.when(F.col("exact"), F.col("name") == F.col("pattern")).otherwise(F.col("name").contains(F.col("pattern")))
    pairs = names.join(F.broadcast(aliases), hit)
    best = pairs.groupBy("path", "field").agg(
        F.min(F.struct("pattern_rank", "position", "name")).alias("b")
    ).select("path", "field", F.col("b.name").alias("column_name"), F.col("b.position").alias("position"))
    required = F.array(*[F.lit(f) for f in REQUIRED_FIELDS])
    usable = best.groupBy("path").agg(
        (F.size(F.array_intersect(F.collect_set("field"), required)) == len(REQUIRED_FIELDS)).alias("usable")
    )
    return best.join(usable, "path")


def unusable_files(files: DataFrame, records: DataFrame, columns: DataFrame) -> DataFrame:
    """(path, reason) for every file that contributes no rows."""
    counts = records.groupBy("path").agg(
        F.count("*").alias("records"),
        F.max(F.when(F.col("record_no") == UNREADABLE, F.element_at("fields", 1))).alias("error"),
    )
    ok = columns.select("path", "usable").distinct()
    found = columns.groupBy("path").agg(F.collect_set("field").alias("fields"))
    req = F.array(*[F.lit(f) for f in REQUIRED_FIELDS])
    base = files.select("path").join(counts, "path", "left").join(ok, "path", "left").join(found, "path", "left")
    reason = (
        F.when(F.coalesce("records", F.lit(0)) == 0, "empty file")
        .when(F.col("error").isNotNull(), F.concat(F.lit("cannot be read: "), F.col("error")))
        .when(F.col("records") == 1, "header only")
        .when(~F.coalesce("usable", F.lit(False)), F.concat(
            F.lit("missing required column: "),
            F.array_join(F.array_except(req, F.coalesce("fields", F.array().cast("array<string>"))), ", "),
        ))
    )
    return base.select("path", reason.alias("reason")).filter(F.col("reason").isNotNull())


CANONICAL_FIELDS = [f for f, _ in COLUMN_ALIASES]


def ingest(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Canonical raw posting rows of every usable file.

    Fields are trimmed; empty and ``NA`` become null; fields a file lacks are
    null; ``source`` is the leading letters of the lower-cased file name.
    """
    positions = columns.filter("usable").groupBy("path").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "position"))).alias("pos")
    )
    data = records.filter(F.col("record_no") > 0).join(positions, "path")

    def value(field: str) -> F.Column:
        idx = F.try_element_at(F.col("pos"), F.lit(field))
        raw = F.try_element_at(F.col("fields"), idx)
        return let(strip_ws(raw), lambda v: F.when((v != "") & (v != "NA"), v)).alias(field)

    name = F.lower(F.regexp_extract(F.col("path"), r"([^/]*)$", 1))
    source = F.nullif(F.regexp_extract(name, r"^([a-z]+)", 1), F.lit(""))
    return data.select("path", F.col("record_no").cast("long"), source.alias("source"),
                       *[value(f) for f in ["title", "company", "location", "url", "job_description",
                                            "requirements", "benefits", "level", "experience"]])


def posting_rows(files: DataFrame, records: DataFrame, columns: DataFrame) -> DataFrame:
    """The rows of :func:`ingest` as the loader takes them.

    ``ingest_seq`` counts in file and row order, and the time a file was last
    changed stands for the time its rows were scraped.
    """
    sizes = records.groupBy("path").agg(F.max("record_no").alias("rows"))
    before = running_total(sizes, ["path"], "rows", "before").select("path", "before")
    times = files.select("path", F.date_format("modified_at", "yyyy-MM-dd HH:mm:ss").alias("scraped_at"))
    rows = ingest(records, columns).join(before, "path").join(times, "path")
    return rows.withColumn("ingest_seq", F.col("before") + F.col("record_no")).withColumnRenamed(
        "path", "file_name").drop("before", "record_no")
