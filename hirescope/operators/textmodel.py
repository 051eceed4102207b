"""The TF-IDF text model that matches candidates to jobs.

Relational form: documents become (id, term, count) rows, the vocabulary is a
grouped aggregate, and cosines are summed over shared terms, block against block.
Only pairs that share a term are ever listed.

    keep t   if  sum_d n(d,t) >= 2  and  df(t) / N <= 0.95
    tf(d,t)  =   n(d,t) / sum over kept terms of n(d,.)
    idf(t)   =   ln(1 + N / df(t))
    cosine   =   w_c . w_j / (|w_c| |w_j|),   w = tf * idf
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.text import tokenize
from hirescope.io import stored
from hirescope.operators.topk import best_matches
from hirescope.sources.store import SnapshotStore, fingerprint


def idf(n_docs: Column, doc_count: Column) -> Column:
    """Smoothed inverse document frequency, ln(1 + N / df)."""
    return F.log(1 + n_docs / doc_count)


def job_documents(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """(job_id, document): title, sorted distinct skills, experience and level.

    Skills are aggregated per job before the join, and null parts are skipped.
    """
    per_job = job_skills.groupBy("job_id").agg(
        F.array_join(F.sort_array(F.collect_set("skill_name")), " ").alias("_skills")
    )
    return jobs.join(per_job, "job_id", "left").select(
        "job_id",
        F.concat_ws(" ", F.col("title"), F.col("_skills"), F.col("experience"), F.col("level")).alias("document"),
    )


def job_tokens(documents: DataFrame) -> DataFrame:
    """(job_id, position, token) for the kept tokens of each document."""
    return documents.select("job_id", F.posexplode(tokenize(F.col("document"))).alias("pos", "token")).select(
        "job_id", (F.col("pos") + 1).cast("int").alias("position"), "token"
    )


def raw_term_counts(documents: DataFrame, id_col: str = "job_id") -> DataFrame:
    """(id, term, n) over all tokens, before pruning."""
    return (
        documents.select(id_col, F.explode(tokenize(F.col("document"))).alias("term"))
        .groupBy(id_col, "term").agg(F.count("*").alias("n"))
    )


def vocabulary(raw_counts: DataFrame, n_docs: Column, min_count: int = 2, max_share: float = 0.95) -> DataFrame:
    """(term, term_count, doc_count, idf) of the kept terms."""
    stats = raw_counts.groupBy("term").agg(
        F.sum("n").alias("term_count"), F.count("*").alias("doc_count")
    )
    return stats.filter(
        (F.col("term_count") >= min_count) & (F.col("doc_count") / n_docs <= max_share)
    ).select("term", "term_count", "doc_count", idf(n_docs, F.col("doc_count")).alias("idf"))


def kept_counts(raw_counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Term counts restricted to the vocabulary."""
    return raw_counts.join(vocab.select("term"), "term", "left_semi")


def tfidf(counts: DataFrame, vocab: DataFrame, id_col: str) -> DataFrame:
    """(id, term, weight): n / (kept terms of the document) * idf."""
    with_idf = counts.join(vocab.select("term", "idf"), "term")
    totals = counts.groupBy(id_col).agg(F.sum("n").alias("_total"))
    return with_idf.join(totals, id_col).select(
        id_col, "term", (F.col("n") / F.col("_total") * F.col("idf")).alias("weight")
    )


@dataclass
class TextModel:
    """A fitted model: the vocabulary with idf and the job weights."""

    vocab: DataFrame
    weights: DataFrame


def fit(jobs: DataFrame, job_skills: DataFrame) -> TextModel:
    """Fit the model over every stored job (jobs without terms count in N)."""
    docs = job_documents(jobs, job_skills)
    raw = raw_term_counts(docs)
    n_docs = jobs.agg(F.count("*")).scalar()
    vocab = vocabulary(raw, n_docs)
    weights = tfidf(kept_counts(raw, vocab), vocab, "job_id")
    return TextModel(vocab=vocab, weights=weights)


def stored_fit(jobs: DataFrame, job_skills: DataFrame, folder: str) -> TextModel:
    """The model fitted on exactly these jobs, read from ``folder``.

    It is fitted and written only if the folder doesn't hold it yet: each state
    of the jobs has a model of its own, named by the fingerprint of their
    documents.  Scoring reads it several times, and a lost executor doesn't send
    the work back to the documents.
    """
    spark = jobs.sparkSession
    model = fit(jobs, job_skills)
    store = SnapshotStore(spark, f"{folder}/{fingerprint(job_documents(jobs, job_skills))}")
    if store.current() is None:
        store.publish({"vocabulary": model.vocab, "weights": model.weights})
    found = store.current()
    return TextModel(
        spark.read.schema(model.vocab.schema).parquet(f"{found}/vocabulary"),
        spark.read.schema(model.weights.schema).parquet(f"{found}/weights"),
    )


def weigh(documents: DataFrame, model: TextModel, id_col: str) -> DataFrame:
    """(id, term, weight) of documents that the model wasn't fitted on; unknown terms are dropped."""
    return tfidf(kept_counts(raw_term_counts(documents, id_col), model.vocab), model.vocab, id_col)


def candidate_documents(candidates: DataFrame) -> DataFrame:
    """(candidate_id, document): position (if set), skills in order, experience."""
    return candidates.select(
        "candidate_id",
        F.concat_ws(" ", F.nullif(F.col("position"), F.lit("")), F.col("skills"), F.col("experience")).alias("document"),
    )


def candidate_vectors(candidates: DataFrame, model: TextModel) -> DataFrame:
    """(candidate_id, term, weight) with the fitted vocabulary and idf."""
    return weigh(candidate_documents(candidates), model, "candidate_id")


def unit_vectors(weights: DataFrame, id_col: str) -> DataFrame:
    """Divide each weight by the Euclidean norm of its vector."""
    norms = weights.groupBy(id_col).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("_norm"))
    return weights.join(norms, id_col).select(
        id_col, "term", (F.col("weight") / F.col("_norm")).alias("unit")
    )


def cosine(candidate_weights: DataFrame, job_weights: DataFrame, rows_per_split: int | None = None) -> DataFrame:
    """(candidate_id, job_id, cosine) for every pair that shares a term.

    Candidates and jobs meet in blocks of ``rows_per_split`` rows (by default,
    :func:`~hirescope.operators.blocks.block_size` chooses).  The task of a block
    pair lists its pairs as it scores them, so no pair is ever shuffled or held,
    and a term that most jobs share is no task of its own.  A zero vector never
    appears, which leaves its pairs at the implied cosine 0.
    """
    from hirescope.operators.blocks import stream_blocks

    return stream_blocks(
        _packed(candidate_weights, "candidate_id"), _packed(job_weights, "job_id"), "candidate_id", "job_id",
        _positive_pairs, "candidate_id long, job_id long, cosine double", rows_per_split,
    )


def _positive_pairs(cands, jobs):
    """Batches of (candidate_id, job_id, cosine) of a block pair's cosines above 0."""
    import numpy as np

    ids = jobs["job_id"].to_numpy(dtype=np.int64)
    found, size = [], 0
    for (_, cosines), who in zip(_cosine_rows(cands, jobs), cands["candidate_id"]):
        at = np.flatnonzero(cosines > 0)
        found.append((np.full(len(at), who, np.int64), ids[at], cosines[at]))
        size += len(at)
        if size > 200_000:
            yield [np.concatenate(c) for c in zip(*found)]
            found, size = [], 0
    if size:
        yield [np.concatenate(c) for c in zip(*found)]


def fit_scores(candidates: DataFrame, model: TextModel) -> DataFrame:
    """(candidate_id, job_id, fit_score) with 100 x cosine rounded half-even to 2 places.

    Only scores above 0 are listed; every other pair scores 0.
    """
    cos = cosine(candidate_vectors(candidates, model), model.weights)
    return cos.select(
        "candidate_id", "job_id", F.bround(100 * F.col("cosine"), 2).alias("fit_score")
    ).filter(F.col("fit_score") > 0)


def _packed(weights: DataFrame, id_col: str) -> DataFrame:
    """(id, terms, units): the terms and unit weights of each vector, in order of the terms."""
    parts = unit_vectors(weights, id_col).groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("term", "unit"))).alias("_v"))
    return parts.select(id_col, F.col("_v.term").alias("terms"), F.col("_v.unit").alias("units"))


def _sparse_rows(weights: DataFrame, ids: DataFrame, id_col: str, keep: list[str] | None = None) -> DataFrame:
    """(id, terms, units, *keep): each vector's terms and unit weights as arrays.

    Every id of ``ids`` appears, with empty arrays when it has no kept term;
    the ``keep`` columns of ``ids`` are carried along.
    """
    empty_terms = F.array().cast("array<string>")
    empty_units = F.array().cast("array<double>")
    keep = keep or []
    return ids.select(id_col, *keep).join(_packed(weights, id_col), id_col, "left").select(
        id_col, F.coalesce("terms", empty_terms).alias("terms"), F.coalesce("units", empty_units).alias("units"), *keep,
    )


def held_positions(titles: DataFrame, patterns: DataFrame) -> DataFrame:
    """(title, held): for each distinct title, the distinct ``pattern`` texts that it contains.

    A title is cut into all its parts that are as long as some pattern, and
    the parts are looked up by an equi-join, so no title meets every pattern.
    Titles that contain none are left out, and so are null and empty patterns.
    """
    wanted = patterns.where("pattern != ''").distinct()
    lengths = wanted.agg(F.collect_set(F.length("pattern"))).scalar()
    parts = (
        titles.where("title is not null").distinct()
        .select("title", F.explode(lengths).alias("size")).where(F.length("title") >= F.col("size"))
        .select("title", "size", F.explode(F.sequence(F.lit(1), F.length("title") - F.col("size") + 1)).alias("at"))
        .select("title", F.substring(F.col("title"), F.col("at"), F.col("size")).alias("pattern"))
    )
    return parts.join(wanted, "pattern").groupBy("title").agg(F.collect_set("pattern").alias("held"))


def _cosine_rows(cands, jobs):
    """For each candidate, its place in the block and its cosines with all jobs of the block.

    Only the jobs that hold one of the candidate's terms are touched, and one
    row is held at a time.
    """
    import numpy as np

    from hirescope.operators.blocks import value_places

    places = value_places(jobs["terms"], jobs["units"])
    for row, (terms, units) in enumerate(zip(cands["terms"], cands["units"])):
        cosines = np.zeros(len(jobs))
        for term, unit in zip(terms, units):
            if term in places:
                at, weights = places[term]
                cosines[at] += unit * weights
        yield row, np.minimum(cosines, 1.0)


def _block_scores(cands, jobs, top_n: int):
    """Jobs of one block that can be among a candidate's ``top_n``, per candidate.

    Jobs are ordered by fit score (100 x cosine, two decimals) descending, then
    job id.  Jobs a rounding step below the last kept score stay too, so the
    exact rounding done afterwards by Spark decides the order at the boundary.
    When the candidates carry a ``pattern`` (a lower-cased target position),
    only jobs that list it among the positions ``held`` by their title take part,
    and no others are scored.
    """
    import numpy as np
    import pandas as pd

    from hirescope.operators.blocks import leading_entries, value_places
    from hirescope.operators.runs import Runs, leading_pairs

    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if not jobs.empty:
        jobs = jobs.sort_values("job_id", kind="stable")
        if "pattern" not in cands.columns:
            ids, who = jobs["job_id"].to_numpy(dtype=np.int64), cands["candidate_id"].to_numpy(dtype=np.int64)
            runs = Runs(jobs["terms"], jobs["units"])
            for row, at, cosine in leading_pairs(runs, cands["terms"], cands["units"], top_n, 2.1e-4, 1.0):
                found.append((who[row], ids[at], np.minimum(cosine, 1.0)))
        else:
            holding = value_places(jobs["held"])
            for pattern, asking in cands.groupby("pattern", dropna=False):
                offered = jobs if pd.isna(pattern) else jobs.iloc[holding[pattern][0] if pattern in holding else []]
                ids = offered["job_id"].to_numpy(dtype=np.int64)
                for (_, cosines), who in zip(_cosine_rows(asking, offered), asking["candidate_id"]) if len(ids) else ():
                    at = leading_entries(cosines, top_n, 2.1e-4)
                    found.append((np.full(len(at), who, np.int64), ids[at], cosines[at]))
    return pd.DataFrame(dict(zip(["candidate_id", "job_id", "cosine"], map(np.concatenate, zip(*found)))))


def top_jobs(candidates: DataFrame, jobs: DataFrame, model: TextModel, top_n: int = 10,
             block_rows: int | None = None, by_position: bool = False, group_col: str | None = None,
             most_pairs: int | None = None) -> DataFrame:
    """(candidate_id, rank, job_id, fit_score): every candidate's ``top_n`` jobs.

    Ranks every job, zero-scoring ones included (fit score descending, ties
    by job id).  Candidates and jobs are scored block against block
    (:mod:`hirescope.operators.blocks`), and each block pair keeps only its best
    ``top_n`` per candidate.  Where terms are rare, an index of terms can find
    the jobs that can be among the first (:mod:`hirescope.operators.topk`)
    without scoring most pairs; it is used beyond ``most_pairs`` pairs of
    blocks, if that is given.  It lists all pairs that share a telling term, so
    it needs far more disk than the blocks where terms are common.

    With ``by_position``, a candidate whose position is set (not null, not
    empty) only ranks jobs whose title contains it, ignoring case; the model
    itself is still fitted on every job.  A candidate with no such job gets
    no rows.

    With ``group_col`` (a column of both tables, such as a job cluster), a
    candidate only ranks the jobs of its own group.
    """
    from hirescope.operators.blocks import block_count, cogroup_blocks

    free = not by_position and group_col is None
    size = block_rows or 1024
    if free and most_pairs is not None and block_count(candidates, size) * block_count(jobs, size) > most_pairs:
        return _rank_jobs(_indexed_matches(candidates, jobs, model, top_n), top_n)
    keep = [group_col] if group_col else []
    cand_vec = _sparse_rows(candidate_vectors(candidates, model), candidates, "candidate_id", keep)
    job_vec = _sparse_rows(model.weights, jobs, "job_id", keep)
    if by_position:
        pattern = F.when(F.col("position").isNotNull() & (F.col("position") != ""), F.lower("position"))
        cand_vec = cand_vec.join(candidates.select("candidate_id", pattern.alias("pattern")), "candidate_id")
        held = held_positions(jobs.select(F.lower("title").alias("title")), candidates.select(pattern.alias("pattern")))
        titles = jobs.select("job_id", F.lower("title").alias("title")).join(held, "title", "left")
        none = F.array().cast("array<string>")
        job_vec = job_vec.join(titles.select("job_id", F.coalesce("held", none).alias("held")), "job_id")
    partial = cogroup_blocks(
        cand_vec, job_vec, "candidate_id", "job_id",
        lambda c, j: _block_scores(c, j, top_n), "candidate_id long, job_id long, cosine double", block_rows,
        group_col,
    )
    return _rank_jobs(partial, top_n)


def _indexed_matches(candidates: DataFrame, jobs: DataFrame, model: TextModel, top_n: int) -> DataFrame:
    """(candidate_id, job_id, cosine) of all jobs that can be among a candidate's ``top_n``."""
    ask = unit_vectors(candidate_vectors(candidates, model), "candidate_id").withColumnRenamed("candidate_id", "id")
    found = unit_vectors(model.weights, "job_id").withColumnRenamed("job_id", "id")
    matches = best_matches(ask, found, top_n).select(F.col("asking").alias("candidate_id"), F.col("found").alias("job_id"), "cosine")
    # a candidate with fewer matches goes on with jobs that score 0, by id: fewer than top_n of the first ids can be matches
    first_ids = [r[0] for r in jobs.select("job_id").orderBy("job_id").limit(2 * top_n).collect()]
    others = candidates.select(
        "candidate_id", F.explode(F.array(*map(F.lit, first_ids)).cast("array<long>")).alias("job_id"), F.lit(0.0).alias("cosine")
    )
    return matches.unionByName(others).groupBy("candidate_id", "job_id").agg(F.max("cosine").alias("cosine"))


def _rank_jobs(matches: DataFrame, top_n: int) -> DataFrame:
    scored = matches.select("candidate_id", "job_id", F.bround(100 * F.col("cosine"), 2).alias("fit_score"))
    w = Window.partitionBy("candidate_id").orderBy(F.desc("fit_score"), F.asc("job_id"))
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top_n)
        .select("candidate_id", "rank", "job_id", "fit_score")
    )


def _company_heads(cands, jobs, n: int):
    """Per candidate, the best job of each of the block's first ``n`` companies
    (order: fit score descending, then job id)."""
    import numpy as np
    import pandas as pd

    from hirescope.operators.runs import Runs, nth_in_row

    jobs = jobs[jobs["company"].notna()].sort_values("job_id", kind="stable")
    companies, names = pd.factorize(jobs["company"])
    # companies are numbered as they appear, so these are the first ones and their first jobs
    openers = np.unique(companies, return_index=True)[1][: 2 * n]

    def heads(row, at, cosine):
        """Places of the best job of each row's first companies, in order."""
        order = np.lexsort((at, -_hundredths(cosine), row))
        first = np.sort(np.unique(row[order] * len(names) + companies[at[order]], return_index=True)[1])
        return order[first[nth_in_row(row[order[first]]) < n]]

    def counts(pairs, rows):
        row, _, cosine = (part[heads(*pairs)] for part in pairs)
        last = nth_in_row(row) == n - 1
        reach = np.zeros(rows)
        reach[row[last]] = cosine[last]
        return reach - 2.1e-4

    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for rows, pairs in Runs(jobs["terms"], jobs["units"]).reaching(cands["terms"], cands["units"], counts=counts) if len(jobs) else ():
        best = heads(*pairs)
        scoring = pairs[0][best][_hundredths(pairs[2][best]) > 0]
        few = np.flatnonzero(np.bincount(scoring, minlength=len(rows)) < n)
        zero = (np.repeat(few, len(openers)), np.tile(openers, len(few)), np.zeros(len(few) * len(openers)))
        row, at, cosine = (np.append(a, b) for a, b in zip(pairs, zero))
        best = heads(row, at, cosine)
        found.append((rows[row[best]], at[best], np.minimum(cosine[best], 1.0)))
    row, at, cosine = map(np.concatenate, zip(*found))
    return pd.DataFrame({
        "candidate_id": cands["candidate_id"].to_numpy(dtype=np.int64)[row],
        "company": jobs["company"].to_numpy(dtype=object)[at],
        "job_id": jobs["job_id"].to_numpy(dtype=np.int64)[at],
        "cosine": cosine,
        "approx": _hundredths(cosine) / 100,
    })


def _hundredths(cosines):
    """Fit scores in whole hundredths of a percent."""
    import numpy as np

    return np.rint(1e4 * np.minimum(cosines, 1.0)).astype(np.int64)


def _jobs_ahead(cands, jobs):
    """Per candidate and head: the block's jobs ranked before the head's job."""
    import numpy as np
    import pandas as pd

    from hirescope.operators.runs import Runs

    out = [(np.zeros(0, np.int64), np.zeros(0, object), np.zeros(0, np.int64))]
    if not jobs.empty:
        jobs = jobs.sort_values("job_id", kind="stable")
        size = len(jobs) + 1
        heads = pd.DataFrame([(row, h["company"], h["job_id"], round(100 * h["approx"])) for row, own in enumerate(cands["heads"]) for h in own],
                             columns=["row", "company", "job_id", "limit"])
        heads["before"] = np.searchsorted(jobs["job_id"].to_numpy(dtype=np.int64), heads["job_id"])
        least = (heads.groupby("row")["limit"].min().to_numpy() - 0.6) / 1e4
        by_row = np.searchsorted(heads["row"], np.arange(len(cands) + 1))
        who = cands["candidate_id"].to_numpy(dtype=np.int64)
        for rows, (row, at, cosine) in Runs(jobs["terms"], jobs["units"]).reaching(cands["terms"], cands["units"], least):
            score = _hundredths(cosine)
            # one number ranks a job: its score in hundredths, then its place by id
            rank = np.sort((row * 10_001 + score) * size + len(jobs) - at)
            ends = np.searchsorted(rank, (np.arange(len(rows)) + 1) * 10_001 * size)
            # jobs that score 0 aren't all listed: they are those before the head that don't score
            scoring = np.sort((row * size + at)[score > 0])
            mine = np.repeat(np.arange(len(rows)), by_row[rows + 1] - by_row[rows])
            own = heads.iloc[np.concatenate([np.arange(by_row[r], by_row[r + 1]) for r in rows])]
            limit, before = own["limit"].to_numpy(), own["before"].to_numpy()
            ahead = ends[mine] - np.searchsorted(rank, (mine * 10_001 + np.maximum(limit, 1)) * size + np.where(limit > 0, len(jobs) - before, -1), "right")
            earlier = np.searchsorted(scoring, mine * size + before) - np.searchsorted(scoring, mine * size)
            out.append((who[rows[mine]], own["company"].to_numpy(object), ahead + np.where(limit > 0, 0, before - earlier)))
    return pd.DataFrame(dict(zip(["candidate_id", "company", "ahead"], map(np.concatenate, zip(*out)))))


def top_companies(candidates: DataFrame, jobs: DataFrame, model: TextModel, n: int = 5,
                  block_rows: int | None = None) -> DataFrame:
    """(candidate_id, position, company, best_rank, best_score): the first
    ``n`` distinct companies in each candidate's ranking over every job.

    A company's place is the rank of its best job (fit score descending, then
    job id, zero-scoring jobs included).  Two block passes, never listing
    candidate x job pairs: the first keeps, per block, each candidate's first
    ``n`` companies with their best job, and a per-candidate window picks the
    overall first ``n``; the second counts, block by block, the jobs ranked
    before each chosen job, which gives its absolute rank.
    """
    from hirescope.operators.blocks import cogroup_blocks

    cand_vec = _sparse_rows(candidate_vectors(candidates, model), candidates, "candidate_id")
    job_vec = _sparse_rows(model.weights, jobs, "job_id").join(jobs.select("job_id", "company"), "job_id")
    heads = cogroup_blocks(
        cand_vec, job_vec, "candidate_id", "job_id", lambda c, j: _company_heads(c, j, n),
        "candidate_id long, company string, job_id long, cosine double, approx double", block_rows,
    )
    per_company = heads.groupBy("candidate_id", "company").agg(
        F.min(F.struct((-F.col("approx")).alias("neg"), "job_id", "cosine", "approx")).alias("h")
    ).select("candidate_id", "company", "h.job_id", "h.cosine", "h.approx")
    w = Window.partitionBy("candidate_id").orderBy(F.desc("approx"), F.asc("job_id"))
    # stored, since the second pass and the result both read it
    chosen = stored(
        per_company.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= n), "first_companies"
    )
    packed = chosen.groupBy("candidate_id").agg(
        F.collect_list(F.struct("company", "job_id", "approx")).alias("heads")
    )
    ahead = cogroup_blocks(
        cand_vec.join(packed, "candidate_id"), job_vec.select("job_id", "terms", "units"),
        "candidate_id", "job_id", _jobs_ahead, "candidate_id long, company string, ahead long", block_rows,
    ).groupBy("candidate_id", "company").agg(F.sum("ahead").alias("ahead"))
    return chosen.join(ahead, ["candidate_id", "company"]).select(
        "candidate_id", "position", "company", (F.col("ahead") + 1).cast("long").alias("best_rank"),
        F.bround(100 * F.col("cosine"), 2).alias("best_score"),
    )
