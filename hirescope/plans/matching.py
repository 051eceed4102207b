"""Text-model and matching queries over stored jobs and candidate profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.skills import job_skill_tags, posting_text
from hirescope.io import read_table, run_dir, stored, work_dir
from hirescope.operators import clusters as CL
from hirescope.operators import dedup
from hirescope.operators import matching as MT
from hirescope.operators import textmodel as TM
from hirescope.operators.next_skills import next_skills as rank_next_skills
from hirescope.sources.store import write_table


def _jobs(spark, data_dir):
    return read_table(spark, data_dir, "job_store")


def _skills(spark, data_dir):
    return read_table(spark, data_dir, "job_skill_store")


def _candidates(spark, data_dir):
    return read_table(spark, data_dir, "candidates")


def model(spark: SparkSession, data_dir: str) -> TM.TextModel:
    return TM.fit(_jobs(spark, data_dir), _skills(spark, data_dir))


def stored_model(spark: SparkSession, data_dir: str) -> TM.TextModel:
    """The model of the stored jobs; later calls reuse it until the jobs change."""
    return TM.stored_fit(_jobs(spark, data_dir), _skills(spark, data_dir), f"{work_dir(spark)}/text_models")


def job_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored job's text document: title, skills, experience and level."""
    return TM.job_documents(_jobs(spark, data_dir), _skills(spark, data_dir))


def job_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept tokens of each job document with their positions."""
    return TM.job_tokens(job_documents(spark, data_dir))


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned vocabulary of the job documents with idf."""
    return model(spark, data_dir).vocab


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse job x kept-term counts."""
    jobs = _jobs(spark, data_dir)
    docs = TM.job_documents(jobs, _skills(spark, data_dir))
    raw = TM.raw_term_counts(docs)
    vocab = TM.vocabulary(raw, jobs.agg(F.count("*")).scalar())
    return TM.kept_counts(raw, vocab).select("job_id", "term", "n")


def tfidf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model, store vocabulary and job weights, return the weights.

    An empty job table is an error.
    """
    jobs = _jobs(spark, data_dir)
    if jobs.isEmpty():
        raise ValueError("cannot fit the text model: there are no jobs")
    m = TM.fit(jobs, _skills(spark, data_dir))
    folder = run_dir(spark, "text_model")
    write_table(m.vocab, f"{folder}/vocabulary")
    return write_table(m.weights, f"{folder}/weights")


def candidate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate weights over the fitted job vocabulary."""
    return TM.candidate_vectors(_candidates(spark, data_dir), model(spark, data_dir))


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine of every candidate and job that share a term."""
    m = stored_model(spark, data_dir)
    return TM.cosine(TM.candidate_vectors(_candidates(spark, data_dir), m), m.weights)


def fit_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit score in percent for every candidate and job scoring above 0."""
    return TM.fit_scores(_candidates(spark, data_dir), stored_model(spark, data_dir))


def ranked_matches(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """(candidate_id, rank, job_id, fit_score): the ``top_n`` jobs per candidate,
    scored block against block without listing every pair."""
    cands = _candidates(spark, data_dir)
    jobs = _jobs(spark, data_dir)
    return TM.top_jobs(cands, jobs, stored_model(spark, data_dir), top_n)


def recommend(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` best jobs of every candidate; the matches are stored."""
    jobs = _jobs(spark, data_dir)
    ranked = ranked_matches(spark, data_dir, top_n)
    out = ranked.join(jobs.select("job_id", "title", "company", "experience"), "job_id", "left").select(
        "candidate_id", "rank", "job_id", "fit_score", "title", "company", "experience"
    )
    return write_table(out, f"{run_dir(spark, 'matches')}/ranked")


def fresh_matches(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """The ``top_n`` scraped postings per candidate whose link isn't stored yet, by fit score above 0.

    They are scored with the model of the stored jobs and don't change it.
    """
    scraped = read_table(spark, data_dir, "posting_rows").select(
        "ingest_seq", *dedup.KEY_COLUMNS, "job_description", "requirements", "experience", "level"
    )
    new = dedup.last_per_url(scraped).join(_jobs(spark, data_dir).select("url"), "url", "left_anti")
    skills = job_skill_tags(posting_text(F.col("job_description"), F.col("requirements")))
    postings = stored(new.select(
        F.col("ingest_seq").alias("job_id"), "url", F.concat_ws(" ", "title", skills, "experience", "level").alias("document")
    ), "new_postings")
    text = stored_model(spark, data_dir)
    scored = TM.TextModel(text.vocab, stored(TM.weigh(postings, text, "job_id"), "new_weights"))
    ranked = TM.top_jobs(_candidates(spark, data_dir), postings, scored, top_n).where("fit_score > 0")
    return ranked.join(postings, "job_id").select("candidate_id", "rank", F.col("job_id").alias("ingest_seq"), "url", "fit_score")


def recommend_by_position(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Best jobs per candidate among titles containing the target position."""
    cands = _candidates(spark, data_dir)
    jobs = _jobs(spark, data_dir)
    return TM.top_jobs(cands, jobs, stored_model(spark, data_dir), top_n, by_position=True)


def skill_gap(spark: SparkSession, data_dir: str, best: int = 3) -> DataFrame:
    """Skill gap of each candidate's ``best`` recommended jobs."""
    ranked = ranked_matches(spark, data_dir, best)
    return MT.skill_gap(ranked, _candidates(spark, data_dir), _jobs(spark, data_dir), _skills(spark, data_dir))


def overlap_scores(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Model-free overlap score; the ``top_n`` best jobs per candidate."""
    out = MT.overlap_scores(_candidates(spark, data_dir), _jobs(spark, data_dir), _skills(spark, data_dir), top_n)
    return out.select("candidate_id", "rank", "job_id", "score")


def skill_gap_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's gap against the best overlap job(s)."""
    cands = _candidates(spark, data_dir)
    skills = _skills(spark, data_dir)
    ranked = MT.overlap_scores(cands, _jobs(spark, data_dir), skills, 5)
    return MT.skill_gap_pooled(ranked, cands, skills)


def top_companies(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """First ``n`` distinct companies in each candidate's full ranking."""
    cands = _candidates(spark, data_dir)
    jobs = _jobs(spark, data_dir)
    return TM.top_companies(cands, jobs, stored_model(spark, data_dir), n)


def match_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best fit score per candidate and its colour band."""
    return MT.match_bands(_candidates(spark, data_dir), ranked_matches(spark, data_dir, 1))


def missing_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many candidates lack each skill for one of their best jobs."""
    return MT.missing_skill_demand(skill_gap(spark, data_dir))


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked matches in display form."""
    return MT.match_report(ranked_matches(spark, data_dir), _jobs(spark, data_dir))


def result_page(spark: SparkSession, data_dir: str, candidate_id: int | None = None, search: str = "",
                sort_by: str = "rank", ascending: bool = True, page: int = 1, size: int = 10) -> DataFrame:
    """One page of one candidate's match table (default: the smallest candidate id).

    Only that candidate is scored.
    """
    cands, jobs = _candidates(spark, data_dir), _jobs(spark, data_dir)
    if candidate_id is None:
        candidate_id = cands.agg(F.min("candidate_id")).scalar()
    one = cands.filter(F.col("candidate_id") == candidate_id)
    report = MT.match_report(TM.top_jobs(one, jobs, stored_model(spark, data_dir)), jobs)
    return MT.result_page(report, search, sort_by, ascending, page, size)


def job_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Stored jobs grouped into ``k`` clusters of similar TF-IDF vectors."""
    docs = stored(job_documents(spark, data_dir), "job_documents")
    clusters = CL.fit_clusters(docs, k).assign(docs, "job_id")
    return clusters.join(_jobs(spark, data_dir).select("job_id", "title"), "job_id", "left")


def alternative_jobs(spark: SparkSession, data_dir: str, k: int = 5, top_n: int = 5,
                     threshold: float = 50.0) -> DataFrame:
    """For candidates whose best fit is under ``threshold``, ``top_n`` jobs of
    their nearest job cluster, ranked by cosine (no title filter)."""
    cands, jobs = _candidates(spark, data_dir), _jobs(spark, data_dir)
    docs = stored(job_documents(spark, data_dir), "job_documents")
    clusters = CL.fit_clusters(docs, k)
    own = stored(clusters.assign(TM.candidate_documents(cands), "candidate_id"), "candidate_clusters")
    offered = stored(clusters.assign(docs, "job_id"), "job_clusters")
    text = stored_model(spark, data_dir)
    best = MT.match_bands(cands, TM.top_jobs(cands, jobs, text, 1))
    return CL.alternative_jobs(text, cands, jobs, own, offered, best, threshold, top_n)


# Reference SQL (DuckDB) for the text-model queries.
def _stop_list() -> str:
    from hirescope.functions.dictionaries import STOP_WORDS

    return "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"


JOB_DOCUMENTS_SQL = """
SELECT j.job_id, concat_ws(' ', j.title, s.skills, j.experience, j.level) AS document
FROM job_store j LEFT JOIN (
  SELECT job_id, string_agg(skill_name, ' ' ORDER BY skill_name) AS skills
  FROM (SELECT DISTINCT job_id, skill_name FROM job_skill_store) GROUP BY job_id) s USING (job_id)
"""

JOB_TERMS_SQL = f"""
SELECT job_id, unnest(list_filter(
  string_split_regex(lower(document), '[\\t\\n\\x{{0B}}\\f\\r\\p{{Z}}\\x{{85}}]+'),
  lambda x: length(x) >= 2 AND NOT list_contains({_stop_list()}, x))) AS term
FROM ({JOB_DOCUMENTS_SQL})
"""

VOCABULARY_SQL = f"""
WITH raw AS (SELECT job_id, term, count(*) AS n FROM ({JOB_TERMS_SQL}) GROUP BY job_id, term),
     total AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM job_store)
SELECT term, CAST(sum(n) AS BIGINT) AS term_count, count(*) AS doc_count,
       ln(1 + (SELECT n FROM total) / count(*)) AS idf
FROM raw GROUP BY term
HAVING sum(n) >= 2 AND count(*) / (SELECT n FROM total) <= 0.95
"""

TERM_COUNTS_SQL = f"""
SELECT job_id, term, count(*) AS n FROM ({JOB_TERMS_SQL})
WHERE term IN (SELECT term FROM ({VOCABULARY_SQL})) GROUP BY job_id, term
"""


NEXT_SKILLS_SQL = """
WITH wanted AS (SELECT DISTINCT job_id, lower(trim(skill_name)) AS skill FROM job_skill_store WHERE trim(skill_name) <> ''),
own AS (SELECT DISTINCT candidate_id, lower(trim(s)) AS skill FROM (SELECT candidate_id, unnest(skills) AS s FROM candidates) WHERE trim(s) <> ''),
missing AS (
  SELECT c.candidate_id, w.job_id, min(w.skill) AS skill_name
  FROM candidates c CROSS JOIN wanted w LEFT JOIN own o ON o.candidate_id = c.candidate_id AND o.skill = w.skill
  WHERE o.skill IS NULL GROUP BY ALL HAVING count(*) = 1)
SELECT candidate_id, skill_name, count(*) AS jobs,
       CAST(row_number() OVER (PARTITION BY candidate_id ORDER BY count(*) DESC, skill_name) AS INTEGER) AS rank
FROM missing GROUP BY candidate_id, skill_name
"""


def next_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills to learn next for each candidate, by how many more stored jobs each opens."""
    return rank_next_skills(read_table(spark, data_dir, "candidates"), read_table(spark, data_dir, "job_skill_store"))
