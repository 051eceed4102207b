"""hirescope: job-posting and candidate analytics on Apache Spark.

The package turns scraped job postings, stored web pages, CSV exports and CV
texts into clean tables, market metrics and candidate-to-job recommendations.

Layout:
    functions/  Column -> Column expressions (text rules, dictionaries).
    operators/  DataFrame -> DataFrame building blocks: dedup and load ids,
                the TF-IDF model, block-against-block rankings (blocks.py),
                job clusters, nearest-neighbour search over embeddings.
    sources/    readers and writers: CSV exports, the table store.
    plans/      end-to-end queries of the form f(spark, data_dir) -> DataFrame.
    streaming/  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
