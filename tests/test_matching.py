"""Text model, rankings and skill gaps on a small worked example.

The six jobs and the candidate (skills python and sql, experience Junior) are
the worked example the scores were derived for by hand and with dense numpy.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from hirescope.functions.text import STOP_WORDS
from hirescope.io import read_table
from hirescope.operators import clusters as CL
from hirescope.operators import cv as CV
from hirescope.operators import matching as MT
from hirescope.operators import textmodel as TM
from hirescope.plans import cv as PC
from hirescope.plans import matching as PM

JOBS = [
    (1, "Data Engineer", "Co A", "Junior", "Staff", ["python", "sql", "aws", "data"]),
    (2, "Senior Data Engineer", "Co B", "Senior", "Lead", ["python", "sql", "docker", "data"]),
    (3, "Java Developer", "Co C", "Mid", "Staff", ["java", "sql", "spring"]),
    (4, "Frontend Developer", "Co D", "Fresher", None, ["react", "css"]),
    (5, "Data Analyst", "Co E", "Junior", None, ["sql", "data"]),
    (6, "Receptionist", "Co F", None, None, []),
]


@pytest.fixture(scope="module")
def tables(spark):
    jobs = spark.createDataFrame(
        [(j, t, c, e, lv, None, f"https://jobs.example.com/{j}") for j, t, c, e, lv, _ in JOBS],
        "job_id long, title string, company string, experience string, level string, location string, url string",
    )
    skills = spark.createDataFrame([(j, s) for j, *_, sk in JOBS for s in sk], "job_id long, skill_name string")
    cands = spark.createDataFrame(
        [(1, ["python", "sql"], "Junior", None), (2, ["python", "sql"], "Junior", "Data Engineer"),
         (3, None, None, None), (4, ["Haskell"], "Junior", "")],
        "candidate_id long, skills array<string>, experience string, position string",
    )
    return jobs, skills, cands


def test_vocabulary(tables):
    jobs, skills, _ = tables
    model = TM.fit(jobs, skills)
    terms = sorted(r["term"] for r in model.vocab.collect())
    assert terms == ["data", "developer", "engineer", "java", "junior", "python", "senior", "sql", "staff"]


def test_fit_scores_worked_example(tables):
    jobs, skills, cands = tables
    scores = TM.fit_scores(cands.filter("candidate_id = 1"), TM.fit(jobs, skills))
    got = {r["job_id"]: r["fit_score"] for r in scores.collect()}
    assert got == {1: 59.22, 2: 25.70, 3: 8.71, 5: 46.32}


def _dense_scores(jobs_rows, cand_doc):
    """The model written out densely in numpy, as an independent check."""
    docs = {}
    for j, t, _, e, lv, sk in jobs_rows:
        parts = [t, " ".join(sorted(set(sk))) if sk else None, e, lv]
        docs[j] = " ".join(p for p in parts if p)

    def toks(text):
        return [w for w in text.lower().split() if len(w) >= 2 and w not in STOP_WORDS]

    n = len(docs)
    total, df = {}, {}
    for d in docs.values():
        for w in toks(d):
            total[w] = total.get(w, 0) + 1
        for w in set(toks(d)):
            df[w] = df.get(w, 0) + 1
    vocab = sorted(w for w in total if total[w] >= 2 and df[w] / n <= 0.95)
    idf = np.array([math.log(1 + n / df[w]) for w in vocab])

    def vec(text):
        counts = np.array([toks(text).count(w) for w in vocab], dtype=float)
        return counts * idf

    c = vec(cand_doc)
    out = {}
    for j, d in docs.items():
        v = vec(d)
        den = np.linalg.norm(c) * np.linalg.norm(v)
        out[j] = 0.0 if den == 0 else round(100 * float(c @ v) / den, 2)
    return out


def test_fit_scores_match_dense_model(tables):
    jobs, skills, cands = tables
    scores = TM.fit_scores(cands.filter("candidate_id = 2"), TM.fit(jobs, skills))
    got = {r["job_id"]: r["fit_score"] for r in scores.collect()}
    want = _dense_scores(JOBS, "Data Engineer python sql Junior")
    assert got == {j: s for j, s in want.items() if s > 0}


def test_recommend_fills_zero_scores(tables):
    jobs, skills, cands = tables
    scores = TM.fit_scores(cands, TM.fit(jobs, skills))
    ranked = MT.recommend(cands, jobs, scores, top_n=10)
    by_cand = {}
    for r in ranked.orderBy("candidate_id", "rank").collect():
        by_cand.setdefault(r["candidate_id"], []).append((r["job_id"], r["fit_score"]))
    assert by_cand[1] == [(1, 59.22), (5, 46.32), (2, 25.70), (3, 8.71), (4, 0.0), (6, 0.0)]
    # no known term: every job at 0, in id order
    assert [j for j, _ in by_cand[3]] == [1, 2, 3, 4, 5, 6]
    assert all(len(v) == 6 for v in by_cand.values())


def test_recommend_by_position(tables):
    jobs, skills, cands = tables
    ranked = TM.top_jobs(cands.filter("candidate_id = 2"), jobs, TM.fit(jobs, skills), top_n=10, by_position=True)
    got = [(r["job_id"], r["fit_score"]) for r in ranked.orderBy("rank").collect()]
    assert got == [(1, 88.30), (2, 51.14)]


def test_skill_gap(tables):
    jobs, skills, cands = tables
    ranked = cands.filter("candidate_id = 1").select("candidate_id", F.lit(1).alias("rank"), F.lit(1).cast("long").alias("job_id"))
    ranked = ranked.unionByName(
        cands.filter("candidate_id = 1").select("candidate_id", F.lit(2).alias("rank"), F.lit(6).cast("long").alias("job_id"))
    )
    rows = {r["job_id"]: r for r in MT.skill_gap(ranked, cands, jobs, skills).collect()}
    assert rows[1]["matching_skills"] == ["python", "sql"]
    assert rows[1]["missing_skills"] == ["aws", "data"]
    assert rows[1]["match_pct"] == 50.0
    assert rows[6]["required_skills"] == [] and rows[6]["match_pct"] is None and rows[6]["job_title"] is None


def test_overlap_scores_worked_example(tables):
    jobs, skills, cands = tables
    ranked = MT.overlap_scores(cands.filter("candidate_id = 1"), jobs, skills, top_n=20)
    got = {r["job_id"]: r["score"] for r in ranked.collect()}
    assert got == {1: 44.0, 2: 40.0, 3: 26.7, 4: 0.0, 5: 44.0, 6: 0.0}
    order = [r["job_id"] for r in ranked.orderBy("rank").collect()]
    assert order == [1, 5, 2, 3, 4, 6]


def test_overlap_by_profile_equals_overlap_by_row(spark):
    import random

    draw = random.Random(3)
    some = lambda: [draw.choice(["SQL", "java", "Go", None]) for _ in range(draw.randrange(4))]
    level = lambda: draw.choice(["Junior", "senior", None])
    jobs = spark.createDataFrame([(k, level()) for k in range(90)], "job_id long, experience string")
    skills = spark.createDataFrame([(k, s) for k in range(80) for s in some()], "job_id long, skill_name string")
    cands = spark.createDataFrame(
        [(k, level(), draw.choice([some(), None])) for k in range(40)], "candidate_id long, experience string, skills array<string>"
    )
    by_row, by_profile = (
        sorted(map(tuple, MT.overlap_scores(cands, jobs, skills, top_n=7, block_rows=16, most_pairs=most).collect()))
        for most in (1_000, 0)
    )
    assert by_row == by_profile and len(by_row) == 40 * 7


def test_positions_held_by_titles(spark):
    titles = ["senior data engineer", "data", "kỹ sư dữ liệu", "aaaa", "", None, "data"]
    positions = ["data", "engineer", "data engineer", "sư", "aa", "x", "", None, "a much longer position than any title"]
    found = TM.held_positions(
        spark.createDataFrame([(t,) for t in titles], "title string"), spark.createDataFrame([(p,) for p in positions], "pattern string")
    ).collect()
    want = {t: {p for p in positions if p and p in t} for t in titles if t}
    assert {r.title: set(r.held) for r in found} == {t: held for t, held in want.items() if held}
    assert len(found) == 4 and all(len(r.held) == len(set(r.held)) for r in found)


def test_cosine_in_unit_interval(tables):
    jobs, skills, cands = tables
    m = TM.fit(jobs, skills)
    cos = TM.cosine(TM.candidate_vectors(cands, m), m.weights).collect()
    assert cos and all(0 < r["cosine"] <= 1 for r in cos)


def test_cosine_pairs_are_listed_without_a_shuffle(tables):
    jobs, skills, cands = tables
    m = TM.fit(jobs, skills)
    plan = TM.cosine(TM.candidate_vectors(cands, m), m.weights)._jdf.queryExecution().executedPlan().toString()
    after_scoring = plan.split("FlatMapGroupsInArrow")[0]
    assert after_scoring != plan and "Exchange" not in after_scoring and "Aggregate" not in after_scoring


@pytest.mark.parametrize("block_rows", [1, 2, 1000])
def test_blocked_top_jobs_equal_pair_ranking(tables, block_rows):
    jobs, skills, cands = tables
    model = TM.fit(jobs, skills)
    pairs = MT.recommend(cands, jobs, TM.fit_scores(cands, model), top_n=4)
    want = sorted(tuple(r) for r in pairs.select("candidate_id", "rank", "job_id", "fit_score").collect())
    got = sorted(tuple(r) for r in TM.top_jobs(cands, jobs, model, top_n=4, block_rows=block_rows).collect())
    assert got == want


def test_salted_cosine_equals_plain(tables):
    jobs, skills, cands = tables
    m = TM.fit(jobs, skills)
    cv = TM.candidate_vectors(cands, m)
    plain = {(r[0], r[1]): r[2] for r in TM.cosine(cv, m.weights).collect()}
    salted = {(r[0], r[1]): r[2] for r in TM.cosine(cv, m.weights, rows_per_split=1).collect()}
    assert plain.keys() == salted.keys()
    assert all(abs(plain[k] - salted[k]) < 1e-12 for k in plain)


def test_top_companies_against_full_ranking(spark, tables):
    jobs, skills, cands = tables
    # same jobs, but companies repeat and one is missing
    companies = {1: "X", 2: "X", 3: None, 4: "Y", 5: "Z", 6: "W"}
    jobs2 = jobs.drop("company").join(
        spark.createDataFrame(list(companies.items()), "job_id long, company string"), "job_id")
    model = TM.fit(jobs2, skills)
    full = MT.recommend(cands, jobs2, TM.fit_scores(cands, model), top_n=100).collect()
    want = {}
    for r in sorted(full, key=lambda r: (r["candidate_id"], r["rank"])):
        lst = want.setdefault(r["candidate_id"], [])
        comp = companies[r["job_id"]]
        if comp is not None and comp not in [c for c, _, _ in lst] and len(lst) < 3:
            lst.append((comp, r["rank"], r["fit_score"]))
    got = {}
    for r in TM.top_companies(cands, jobs2, model, n=3, block_rows=2).orderBy("candidate_id", "position").collect():
        got.setdefault(r["candidate_id"], []).append((r["company"], r["best_rank"], r["best_score"]))
    assert got == want


def test_recommend_on_odd_table_matches_dense_model(spark, odd):
    """The whole recommend query on the odd table against a dense numpy model."""
    import os
    import re
    from decimal import ROUND_HALF_EVEN, Decimal

    import pandas as pd

    def nn(v):
        return None if v is None or (isinstance(v, float) and math.isnan(v)) else v

    def toks(t):
        return [w for w in re.split(r"\s+", (t or "").lower()) if len(w) >= 2 and w not in STOP_WORDS]

    def r2(x):
        return float(Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))

    js = pd.read_parquet(os.path.join(odd, "job_store.parquet")).sort_values("job_id")
    sk = pd.read_parquet(os.path.join(odd, "job_skill_store.parquet"))
    cands = pd.read_parquet(os.path.join(odd, "candidates.parquet"))
    skills_by = sk.groupby("job_id")["skill_name"].apply(lambda s: sorted(set(s))).to_dict()
    docs = {}
    for r in js.itertuples():
        parts = [nn(r.title), " ".join(skills_by[r.job_id]) if r.job_id in skills_by else None,
                 nn(r.experience), nn(r.level)]
        docs[r.job_id] = " ".join(p for p in parts if p is not None)
    n = len(docs)
    total, df = {}, {}
    for t in docs.values():
        for w in toks(t):
            total[w] = total.get(w, 0) + 1
        for w in set(toks(t)):
            df[w] = df.get(w, 0) + 1
    vocab = {w: i for i, w in enumerate(sorted(w for w in total if total[w] >= 2 and df[w] / n <= 0.95))}
    idf = np.zeros(len(vocab))
    for w, i in vocab.items():
        idf[i] = math.log(1 + n / df[w])

    def vec(t):
        v = np.zeros(len(vocab))
        for w in toks(t):
            if w in vocab:
                v[vocab[w]] += 1
        return v * idf

    jids = list(docs)
    jm = np.stack([vec(docs[j]) for j in jids])
    jn = np.linalg.norm(jm, axis=1)
    want = {}
    for c in cands.itertuples():
        parts = ([c.position] if nn(c.position) not in (None, "") else [])
        parts += [] if c.skills is None else [x for x in c.skills if x is not None]
        parts += [c.experience] if nn(c.experience) is not None else []
        v = vec(" ".join(parts))
        den = jn * np.linalg.norm(v)
        cos = np.where(den > 0, (jm @ v) / np.where(den > 0, den, 1), 0.0)
        fs = [r2(100 * min(x, 1.0)) for x in cos]
        order = sorted(range(len(jids)), key=lambda i: (-fs[i], jids[i]))[:10]
        want[c.candidate_id] = [(jids[i], fs[i]) for i in order]
    got = {}
    for r in PM.recommend(spark, odd).orderBy("candidate_id", "rank").collect():
        got.setdefault(r["candidate_id"], []).append((r["job_id"], r["fit_score"]))
    assert got == want


def test_job_lookup(tables, spark):
    jobs, skills, _ = tables
    ids = spark.createDataFrame([(1,), (1,), (6,), (99,)], "job_id long")
    assert sorted(r["job_id"] for r in MT.job_lookup(jobs, ids).collect()) == [1, 6]
    assert sorted(tuple(r) for r in MT.job_lookup(skills, ids).collect()) == [
        (1, "aws"), (1, "data"), (1, "python"), (1, "sql")]


def test_result_page_search_sort_and_paging(spark):
    rows = [(1, r, f"Job {r}", "Co A" if r % 2 else "Co B", f"{100 - r}.0%", "Junior", "Hà Nội", f"https://jobs.example.com/{r}")
            for r in range(1, 13)]
    report = spark.createDataFrame(rows, "candidate_id long, rank int, title string, company string, "
                                         "score_text string, experience string, location string, url string")
    first = [r["rank"] for r in MT.result_page(report, size=5).collect()]
    assert first == [1, 2, 3, 4, 5]
    third = [r["rank"] for r in MT.result_page(report, page=3, size=5).collect()]
    assert third == [11, 12]
    found = [r["rank"] for r in MT.result_page(report, search="co b", size=20).collect()]
    assert found == [2, 4, 6, 8, 10, 12]
    desc = [r["rank"] for r in MT.result_page(report, sort_by="rank", ascending=False, size=5).collect()]
    assert desc == [12, 11, 10, 9, 8]
    by_score = [r["score_text"] for r in MT.result_page(report, sort_by="score_text", size=5).collect()]
    assert by_score == ["88.0%", "89.0%", "90.0%", "91.0%", "92.0%"]
    low = report.limit(1).withColumn("score_text", F.lit("9.5%")).unionByName(report)
    assert MT.result_page(low, sort_by="score_text", size=5).first()["score_text"] == "9.5%"
    with pytest.raises(ValueError):
        MT.result_page(report, size=7)


def test_match_report_rounds_and_fills_blanks(spark, tables):
    jobs, _, _ = tables
    ranked = spark.createDataFrame([(1, 1, 1, 59.25), (1, 2, 6, 0.0)], "candidate_id long, rank int, job_id long, fit_score double")
    assert {tuple(r) for r in MT.match_report(ranked, jobs).collect()} == {
        (1, 1, "Data Engineer", "Co A", "59.2%", "Junior", "—", "https://jobs.example.com/1"),
        (1, 2, "Receptionist", "Co F", "0.0%", "—", "—", "https://jobs.example.com/6"),
    }


def test_match_bands_use_the_best_score(spark, tables):
    _, _, cands = tables
    ranked = spark.createDataFrame([(1, 1, 70.0), (1, 2, 10.0), (2, 1, 49.99), (3, 1, 50.0)], "candidate_id long, rank int, fit_score double")
    assert {tuple(r) for r in MT.match_bands(cands, ranked).collect()} == {(1, 70.0, 1), (2, 49.99, 3), (3, 50.0, 2), (4, 0.0, 4)}


def test_missing_skill_demand_counts_candidates_once(spark):
    gaps = spark.createDataFrame([(1, ["aws", "data"]), (1, ["aws"]), (2, ["aws"]), (3, [])], "candidate_id long, missing_skills array<string>")
    assert {tuple(r) for r in MT.missing_skill_demand(gaps).collect()} == {("aws", 2, 3), ("data", 1, 1)}


def test_pooled_gap_when_the_best_job_has_no_skills(spark, tables):
    _, skills, cands = tables
    ranked = spark.createDataFrame([(1, 1, 6), (1, 2, 5), (1, 3, 4), (1, 6, 1), (2, 1, 3), (2, 2, 4)], "candidate_id long, rank int, job_id long")
    got = {r[0]: tuple(r)[1:] for r in MT.skill_gap_pooled(ranked, cands, skills).collect()}
    assert got == {
        1: (["css", "data", "react", "sql"], ["sql"], ["css", "data", "react"]),
        2: (["java", "spring", "sql"], ["sql"], ["java", "spring"]),
        3: ([], [], []),
        4: ([], ["Haskell"], []),
    }


def test_clusters_and_their_alternative_jobs(spark):
    kinds = ["python backend data", "nurse ward hospital"]
    jobs = spark.createDataFrame([(k, kinds[k % 2], "Co") for k in range(8)] + [(8, None, "Co")], "job_id long, title string, company string")
    docs = jobs.select("job_id", F.coalesce("title", F.lit("")).alias("document"))
    model = CL.fit_clusters(docs, k=2)
    found = model.assign(docs, "job_id")
    groups = {r["job_id"]: r["cluster"] for r in found.collect()}
    assert len(groups) == 9 and {groups[k] for k in (0, 2, 4, 6)} != {groups[k] for k in (1, 3, 5, 7)}
    assert len({groups[k] for k in (0, 2, 4, 6)}) == len({groups[k] for k in (1, 3, 5, 7)}) == 1
    with pytest.raises(ValueError):
        CL.fit_clusters(docs.filter("job_id = 8"))
    cands = spark.createDataFrame([(1, ["nurse"], None, None), (2, ["nurse"], None, None)],
                                  "candidate_id long, skills array<string>, experience string, position string")
    own = model.assign(TM.candidate_documents(cands), "candidate_id")
    best = spark.createDataFrame([(1, 49.9), (2, 50.0)], "candidate_id long, best_score double")
    with_levels = jobs.filter("job_id < 8").withColumns({"experience": F.lit(None).cast("string"), "level": F.lit(None).cast("string")})
    text = TM.fit(with_levels, spark.createDataFrame([], "job_id long, skill_name string"))
    rows = CL.alternative_jobs(text, cands, with_levels, own, found, best, top_n=3).orderBy("rank").collect()
    assert [(r["candidate_id"], r["rank"], r["job_id"]) for r in rows] == [(1, 1, 1), (1, 2, 3), (1, 3, 5)]


def test_cv_match_reports_the_best_job_of_every_cv(spark, odd):
    rows = {r["candidate_id"]: r for r in PC.cv_match(spark, odd).collect()}
    profiles = CV.cv_profiles(read_table(spark, odd, "cv_texts"))
    scores = TM.fit_scores(profiles, PM.stored_model(spark, odd))
    best = {r[0]: r[1] for r in scores.groupBy("candidate_id").agg(F.max("fit_score")).collect()}
    assert rows.keys() == {r[0] for r in profiles.select("candidate_id").collect()}
    for c, r in rows.items():
        assert r["best_score"] == best.get(c, 0.0)
        assert r["band"] == 1 + sum(r["best_score"] < limit for limit in (70, 50, 30))
        assert not set(r["matching_skills"] or []) & set(r["missing_skills"] or [])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("top_n", [1, 10, 390])
def test_index_and_blocks_rank_alike(spark, data_root, folder, top_n):
    read = lambda name: read_table(spark, f"{data_root}/{folder}", name)
    candidates, jobs = read("candidates"), read("job_store")
    model = TM.fit(jobs, read("job_skill_store"))
    by_blocks = TM.top_jobs(candidates, jobs, model, top_n)
    by_index = TM.top_jobs(candidates, jobs, model, top_n, most_pairs=0)
    assert {tuple(r) for r in by_index.collect()} == {tuple(r) for r in by_blocks.collect()}


def test_new_postings_are_scored_with_the_model_of_the_stored_jobs(spark, tables, tmp_path):
    jobs, skills, cands = tables
    # made-up postings: one says what job 1 says, one has the link of a stored job, one has no known word
    postings = [
        (7, "Data Engineer", "New", " https://jobs.example.com/new ", "Junior", "Staff", "python, aws", "sql data"),
        (8, "Data Engineer", "Co A", "https://jobs.example.com/1", "Junior", "Staff", "python", "sql"),
        (9, "Gardener", "New", "https://jobs.example.com/other", None, None, None, None),
    ]
    scraped = spark.createDataFrame(postings, (
        "ingest_seq long, title string, company string, url string, experience string, level string, "
        "job_description string, requirements string"
    ))
    for name, table in {"job_store": jobs, "job_skill_store": skills, "candidates": cands, "posting_rows": scraped}.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = PM.fresh_matches(spark, str(tmp_path)).where("candidate_id = 1").collect()
    assert [(r.rank, r.ingest_seq, r.url) for r in found] == [(1, 7, "https://jobs.example.com/new")]
    assert found[0].fit_score == 59.22  # as job 1 in the worked example, which has the same words


def test_the_text_model_is_fitted_again_only_after_the_jobs_changed(tables, tmp_path):
    jobs, skills, _ = tables
    first = TM.stored_fit(jobs, skills, str(tmp_path))
    again = TM.stored_fit(jobs.orderBy("title"), skills, str(tmp_path))
    assert first.weights.inputFiles() == again.weights.inputFiles()
    changed = TM.stored_fit(jobs.where("job_id > 1"), skills, str(tmp_path))
    assert changed.weights.inputFiles() != first.weights.inputFiles()
    assert TM.stored_fit(jobs.limit(0), skills, str(tmp_path)).weights.isEmpty()


def test_fitting_without_jobs_is_an_error(tables, tmp_path):
    jobs, skills, _ = tables
    jobs.limit(0).write.parquet(str(tmp_path / "job_store.parquet"))
    skills.write.parquet(str(tmp_path / "job_skill_store.parquet"))
    with pytest.raises(ValueError, match="no jobs"):
        PM.tfidf_fit(jobs.sparkSession, str(tmp_path))


def test_a_target_position_is_only_scored_against_titles_that_hold_it(monkeypatch):
    import pandas as pd

    scored, plain = [], TM._cosine_rows
    monkeypatch.setattr(TM, "_cosine_rows", lambda cands, jobs: scored.append((len(cands), len(jobs))) or plain(cands, jobs))
    people = pd.DataFrame({"candidate_id": [1, 2, 3], "terms": [["sql"]] * 3, "units": [[1.0]] * 3, "pattern": ["data", None, "chef"]})
    jobs = pd.DataFrame({
        "job_id": range(100), "terms": [["sql"]] * 100, "units": [[1.0]] * 100, "held": [["data"] if i in (40, 70) else [] for i in range(100)],
    })
    best = TM._block_scores(people, jobs, 3)
    assert sorted(scored) == [(1, 2), (1, 100)]
    assert best.groupby("candidate_id")["job_id"].apply(list).to_dict() == {1: [40, 70], 2: [0, 1, 2]}
