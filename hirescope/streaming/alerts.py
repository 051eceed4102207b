"""Alerts for candidates, once per posting link, while scraped postings arrive.

Candidates are indexed by target position and skill.  A posting finds the
positions that its title contains by their first characters, and then only the
candidates who also have one of its rarest skills: a candidate who has nearly all
of them can't lack these.  The alerts sent so far are the
keyed state of a streaming aggregate, so a link alerts a candidate once however
the rows are split into batches, and also after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.skills import job_skill_tags, posting_text
from hirescope.functions.text import blank_to_null, is_blank
from hirescope.io import broadcast_if_small, stored
from hirescope.operators import dedup

KEY_LENGTH = 3  # characters of a position by which titles find it
LEAST_SCORE = 70.0
SKILL_WEIGHT, EXPERIENCE_WEIGHT = 80.0, 4.0
COMMON_SKILLS = 1_000  # skills whose candidates are counted, to tell a posting's rarest skills


def title_keys(title: Column) -> Column:
    """All distinct parts of a title of up to ``KEY_LENGTH`` characters."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(title), F.lit(1)))
    return F.array_distinct(F.flatten(F.transform(
        starts, lambda i: F.array(*(title.substr(i, F.lit(n)) for n in range(1, KEY_LENGTH + 1)))
    )))


def candidate_index(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored positions by key, and candidates with a target position by position and skill."""
    skills = F.filter(F.transform("skills", lambda s: F.lower(s)), lambda s: s.isNotNull())
    people = candidates.where(~is_blank(F.col("position"))).select(
        "candidate_id", F.lower("position").alias("position"), skills.alias("own"), F.lower("experience").alias("own_level"),
    )
    repeats = F.size("own") > F.size(F.array_distinct("own"))
    index = stored(
        people.withColumn("repeats", repeats).withColumn("skill", F.explode(F.array_distinct("own"))), "candidate_index"
    )
    positions = index.select(F.col("position").substr(1, KEY_LENGTH).alias("key"), "position").distinct()
    return stored(positions, "candidate_positions"), index


def rarest_first(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` with their ``tags`` ordered by the number of candidates who have them."""
    counts = index.groupBy("skill").count().orderBy(F.desc("count"), "skill").limit(COMMON_SKILLS)
    common = counts.agg(F.map_from_entries(F.collect_list(F.struct("skill", "count"))).alias("common"))
    ranked = F.array_sort(F.transform("tags", lambda t: F.struct(F.coalesce(F.try_element_at("common", t), F.lit(0)).alias("n"), t.alias("t"))))
    return rows.crossJoin(F.broadcast(common)).withColumn("tags", ranked["t"]).drop("common")


def meeting_skills(tags: Column, least: float) -> Column:
    """The (skill, repeats) by which a posting meets every candidate who can reach ``least``.

    If a candidate must have k of n skills, they have one of any n - k + 1.
    Candidates who list a skill twice are counted twice for it, so they meet all skills.
    """
    needed = F.greatest(F.ceil((least - 0.05 - EXPERIENCE_WEIGHT) / SKILL_WEIGHT * F.size(tags) - 1e-9), F.lit(1))
    telling = F.slice(tags, F.lit(1), F.greatest(F.size(tags) - needed + 1, F.lit(0)).cast("int"))

    def keys(part: Column, repeats: bool) -> Column:
        return F.transform(part, lambda t: F.struct(t.alias("skill"), F.lit(repeats).alias("repeats")))

    return F.concat(keys(telling, False), keys(tags, True))


def alert_updates(stream: DataFrame, positions: DataFrame, index: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Streaming aggregate: per candidate and link, the first row that suits.

    A row suits a candidate when its title contains their position, ignoring
    case, and its overlap score is at least ``least``: the share of the row's
    skills that the candidate has, and a bonus for equal experience.
    """
    tags = job_skill_tags(posting_text(F.col("job_description"), F.col("requirements")))
    rows = stream.select(
        blank_to_null(F.col("url")).alias("url"), "ingest_seq", F.lower("title").alias("title"),
        F.array_distinct(F.transform(tags, lambda s: F.lower(F.trim(s)))).alias("tags"), F.lower("experience").alias("level"),
    ).where("url is not null and title is not null")
    placed = (
        rarest_first(rows, index).withColumn("key", F.explode(title_keys(F.col("title")))).join(broadcast_if_small(positions), "key")
        .where(F.col("title").contains(F.col("position"))).drop("key", "title")
    )
    # a pair that shares several skills is kept at the first of them
    met = placed.select("*", F.inline(meeting_skills(F.col("tags"), least))).join(index, ["position", "skill", "repeats"]).where(
        F.col("skill") == F.array_intersect("tags", "own")[0]
    )
    hits = F.size(F.filter("own", lambda s: F.array_contains("tags", s)))
    same = F.coalesce(F.col("level") == F.col("own_level"), F.lit(False)).cast("int")
    score = F.least(F.lit(100.0), F.bround(SKILL_WEIGHT * hits / F.size("tags") + EXPERIENCE_WEIGHT * same, 1))
    return (
        met.withColumn("score", score).where(F.col("score") >= least)
        .groupBy("candidate_id", "url").agg(F.min_by(F.struct("ingest_seq", "score"), "ingest_seq").alias("row"))
        .select("candidate_id", "url", "row.ingest_seq", "row.score")
    )


def sent_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts sent so far, one per candidate and link."""
    rows = spark.read.schema("candidate_id long, url string, ingest_seq long, score double").parquet(sink)
    return dedup.first_rows(rows, ["candidate_id", "url"])
