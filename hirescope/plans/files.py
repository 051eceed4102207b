"""Queries over the raw CSV exports stored in ``posting_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.io import read_table, run_dir
from hirescope.sources import csv_files as C
from hirescope.sources.store import write_table


def _files(spark, data_dir):
    return read_table(spark, data_dir, "posting_files")


def file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoding and byte-order mark of each raw CSV file."""
    return C.file_encodings(_files(spark, data_dir))


def header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header fields of each CSV file and their normalised names."""
    return C.header_names(C.csv_records(_files(spark, data_dir)))


def file_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header column chosen for each canonical field of each file."""
    return C.file_columns(C.header_names(C.csv_records(_files(spark, data_dir)))).drop("position")


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical raw posting rows read from every usable CSV file.

    The parsed records are written once to the work folder, and a report of
    unusable files with the reason is written beside the rows.
    """
    files = _files(spark, data_dir)
    folder = run_dir(spark, "csv_ingest")
    records = write_table(C.csv_records(files), f"{folder}/records")
    columns = C.file_columns(C.header_names(records))
    write_table(C.unusable_files(files, records, columns), f"{folder}/unusable_files")
    return C.ingest(records, columns)
