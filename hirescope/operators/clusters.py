"""Job clusters of similar TF-IDF vectors, and alternative jobs from them.

Documents become MLlib feature vectors without leaving the JVM: ``HashingTF``
counts tokens into a fixed number of hashed places, ``IDF`` weighs them, and
``Normalizer`` makes them unit length, so the Euclidean distance that KMeans
minimises orders pairs like the cosine.  The model's size depends on the number
of places alone, so the vocabulary may grow with the jobs without limit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.text import tokenize
from hirescope.operators import textmodel as TM

PLACES = 1 << 18  # two terms that share a place count as one


@dataclass
class ClusterModel:
    """Fitted featuriser and KMeans model over the job vectors."""

    stages: list
    kmeans: object = None

    def features(self, documents: DataFrame, id_col: str) -> DataFrame:
        df = documents.select(id_col, tokenize(F.col("document")).alias("_tokens"))
        for stage in self.stages:
            df = stage.transform(df)
        return df.select(id_col, "features")

    def assign(self, documents: DataFrame, id_col: str) -> DataFrame:
        """(id, cluster) of each document: the nearest centroid."""
        out = self.kmeans.transform(self.features(documents, id_col))
        return out.select(id_col, F.col("cluster").cast("int").alias("cluster"))


def fit_clusters(documents: DataFrame, k: int = 5, seed: int = 42, max_iter: int = 30,
                 places: int = PLACES) -> ClusterModel:
    """KMeans with ``k`` clusters on the vectors of (job_id, document).

    Documents without a token do not take part in the fit and are assigned to
    the centroid nearest the origin; a table with no other rows is an error.
    Terms that only one job uses have no weight.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, HashingTF, Normalizer

    filled = documents.filter(F.size(tokenize(F.col("document"))) > 0)
    if filled.isEmpty():
        raise ValueError("cannot cluster jobs: no job has any text")
    count = HashingTF(numFeatures=places, inputCol="_tokens", outputCol="_tf")
    counted = count.transform(filled.select(tokenize(F.col("document")).alias("_tokens")))
    weigh = IDF(minDocFreq=2, inputCol="_tf", outputCol="_w").fit(counted)
    model = ClusterModel([count, weigh, Normalizer(p=2.0, inputCol="_w", outputCol="features")])
    train = model.features(filled, "job_id").persist()
    try:
        km = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster")
        model.kmeans = km.fit(train)
    finally:
        train.unpersist()
    return model


def alternative_jobs(text: TM.TextModel, candidates: DataFrame, jobs: DataFrame, candidate_clusters: DataFrame,
                     job_clusters: DataFrame, best_scores: DataFrame, threshold: float = 50.0,
                     top_n: int = 5) -> DataFrame:
    """For candidates whose best fit score is under ``threshold``: the
    ``top_n`` jobs of their nearest cluster by fit score, ties by job id.

    ``best_scores`` has (candidate_id, best_score), the cluster tables have
    (candidate_id or job_id, cluster).  Candidates and jobs are scored block
    against block within each cluster only, so a candidate never meets the jobs
    of other clusters, and a large cluster is spread over more blocks.  Jobs
    sharing no term with the candidate score 0 and fill the list in id order.
    """
    low = best_scores.filter(F.col("best_score") < threshold).select("candidate_id")
    cands = candidates.join(low, "candidate_id", "left_semi")
    ranked = TM.top_jobs(
        cands.join(candidate_clusters, "candidate_id"), jobs.join(job_clusters, "job_id"), text, top_n,
        group_col="cluster",
    )
    return ranked.join(candidate_clusters, "candidate_id").join(
        jobs.select("job_id", "title", "company"), "job_id", "left"
    ).select("candidate_id", "rank", "job_id", "cluster", "fit_score", "title", "company")
