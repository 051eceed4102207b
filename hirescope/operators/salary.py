"""Salaries of postings that hide them, estimated from what similar postings pay.

A posting is described by its traits: level, experience, city, company, site,
the words of its title and its skills.  A ridge regression gives each trait its
share of the pay, in Spark, and the fitted pipeline is saved for later postings.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions import postings as P
from hirescope.functions.skills import job_skill_tags, posting_text
from hirescope.functions.text import blank_to_null, tokenize
from hirescope.sources.store import SnapshotStore, fingerprint


def midpoint(salary: Column, usd_rate: float = 25000.0) -> Column:
    """Middle of the salary range that a text names, or its one bound, in million dong."""
    s = P.salary_range(salary, usd_rate)
    lo, hi = s["salary_min"].cast("double"), s["salary_max"].cast("double")
    return F.when(lo.isNotNull() & hi.isNotNull(), (lo + hi) / 2).otherwise(F.coalesce(lo, hi))


def traits() -> Column:
    """What a posting says outside its salary, as distinct texts such as ``city: Hà Nội``."""
    said = {
        "level": F.lower(blank_to_null(F.col("level"))),
        "experience": F.lower(blank_to_null(F.col("experience"))),
        "class": P.experience_classify(F.col("experience")),
        "city": P.city_normalize(F.col("location")),
        "company": F.lower(blank_to_null(F.col("company"))),
        "site": F.col("source"),
    }
    lists = {
        "title": tokenize(F.coalesce("title", F.lit(""))),
        "skill": job_skill_tags(posting_text(F.col("job_description"), F.col("requirements"))),
    }
    return F.array_distinct(F.concat(
        F.array(*(F.concat(F.lit(f"{name}: "), F.coalesce(value, F.lit(""))) for name, value in said.items())),
        *(F.transform(values, lambda v, name=name: F.concat(F.lit(f"{name}: "), v)) for name, values in lists.items()),
    ))


def learn(known: DataFrame, doubt: float = 20.0, most_traits: int = 1 << 16) -> PipelineModel | None:
    """Fit the regression on rows with ``traits`` and ``midpoint``; None if there are no rows.

    A trait counts as if ``doubt`` further postings with it paid the average, so
    rare traits change an estimate little.  The ``most_traits`` most frequent
    ones take part.  Estimates stay within the positive midpoints learned from.
    """
    rows, mean, spread, least, most = known.agg(
        F.count("*"), F.avg("midpoint"), F.stddev_pop("midpoint"),
        F.min(F.when(F.col("midpoint") > 0, F.col("midpoint"))), F.max("midpoint"),
    ).first()
    if not rows:
        return None
    least = least or 0.001  # a thousand dong, if nobody pays anything
    words = CountVectorizer(inputCol="traits", outputCol="features", binary=True, vocabSize=most_traits).fit(known)
    # in units of the spread, so that doubling all salaries doubles all estimates
    scaled = words.transform(known).withColumn("pay", (F.col("midpoint") - mean) / (spread or 1.0))
    pay = LinearRegression(labelCol="pay", predictionCol="share", regParam=doubt / rows, standardization=False, solver="l-bfgs").fit(scaled)
    within = SQLTransformer(statement=(
        f"SELECT *, greatest(least({mean!r}D + share * {spread or 1.0!r}D, {most!r}D), {least!r}D) AS estimate FROM __THIS__"
    ))
    return PipelineModel([words, pay, within])


def stored_estimator(known: DataFrame, folder: str) -> PipelineModel | None:
    """The regression learned from exactly these rows, fitted only if ``folder`` doesn't hold it yet."""
    spark = known.sparkSession
    store = SnapshotStore(spark, f"{folder}/{fingerprint(known)}")
    if store.current() is None:
        model = learn(known)
        if model is None:
            return None
        path = f"{store.root}/models/{uuid.uuid4().hex}"
        model.write().save(path)
        store.publish({"model": spark.createDataFrame([(path,)], "path string")})
    return PipelineModel.load(store.read("model").first().path)


def estimates(postings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``postings`` (with ``traits``) and their ``estimate`` in million dong; null if nothing was learned."""
    if model is None:
        return postings.withColumn("estimate", F.lit(None).cast("double"))
    return model.transform(postings).select(*postings.columns, "estimate")
