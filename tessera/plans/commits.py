"""Commit log joined to developer profiles: sums, joins, look-ups, co-groups, bag unions.

One handle (a merge bot) makes a large share of all commits.  Sums and
counts by author use partial aggregation, so each task sends one row per
author it saw.  The profile join is left to adaptive execution, which sends
the profiles to every task if they turn out small, and splits the partitions
of hot authors if not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import utc_date
from tessera.operators.grouping import cogroup
from tessera.sources.tables import once_per_id, read_table


def _commits(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return once_per_id(read_table(spark, root, "commits").select("commit_id", *cols), "commit_id")


def _developers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "developers").select("author", "language")


def lines_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Net lines per author; null when all of an author's line counts are null."""
    return _commits(spark, root, "author", "lines").groupBy("author").agg(
        F.sum("lines").cast("bigint").alias("total_lines")
    )


LINES_BY_AUTHOR_SQL = """
SELECT author, CAST(sum(lines) AS BIGINT) AS total_lines
FROM (SELECT DISTINCT commit_id, author, lines FROM commits) GROUP BY author
"""

_JOINED_CTE = """
WITH c AS (SELECT DISTINCT commit_id, author, lines FROM commits),
     j AS (SELECT c.commit_id, c.author, d.language, c.lines FROM c JOIN developers d ON c.author = d.author)
"""


def commits_with_language(spark: SparkSession, root: str) -> DataFrame:
    """Each commit whose author has a profile, with the profile's language."""
    return _commits(spark, root, "author", "lines").join(_developers(spark, root), "author").select(
        "commit_id", "author", "language", "lines"
    )


COMMITS_WITH_LANGUAGE_SQL = _JOINED_CTE + "SELECT * FROM j"


def commit_counts_by_author(spark: SparkSession, root: str) -> DataFrame:
    """Number of joined commits per profiled author; commits are counted before they meet the profiles."""
    counts = _commits(spark, root, "author").groupBy("author").agg(F.count(F.lit(1)).alias("n"))
    profiles = _developers(spark, root).groupBy("author").agg(F.count(F.lit(1)).alias("profiles"))
    return counts.join(profiles, "author").select("author", (F.col("n") * F.col("profiles")).alias("n_commits"))


COMMIT_COUNTS_BY_AUTHOR_SQL = _JOINED_CTE + "SELECT author, count(*) AS n_commits FROM j GROUP BY author"


def author_commit_lookup(spark: SparkSession, root: str, author: str = "merge-bot") -> DataFrame:
    """(language, lines) of one author's joined commits; the filter reaches both scans."""
    return commits_with_language(spark, root).where(F.col("author") == author).select(
        "commit_id", "language", "lines"
    )


AUTHOR_COMMIT_LOOKUP_SQL = _JOINED_CTE + "SELECT commit_id, language, lines FROM j WHERE author = 'merge-bot'"


def author_cogroup(spark: SparkSession, root: str) -> DataFrame:
    """Per author in either table: profile languages and ascending commit line counts."""
    grouped = cogroup(_developers(spark, root), _commits(spark, root, "author", "lines"), "author", "language", "lines")
    return grouped.select(
        "author",
        F.transform("l", lambda s: s["v"]).alias("languages"),
        F.transform(F.sort_array("r"), lambda s: s["v"]).alias("lines"),
    )


AUTHOR_COGROUP_SQL = """
WITH c AS (SELECT DISTINCT commit_id, author, lines FROM commits),
     a AS (SELECT author FROM developers UNION SELECT author FROM c)
SELECT a.author,
  coalesce((SELECT list(d.language ORDER BY d.language NULLS FIRST) FROM developers d WHERE d.author = a.author),
           []::VARCHAR[]) AS languages,
  coalesce((SELECT list(c.lines ORDER BY c.lines NULLS FIRST) FROM c WHERE c.author = a.author),
           []::BIGINT[]) AS lines
FROM a
"""


def author_cogroup_flat(spark: SparkSession, root: str) -> DataFrame:
    """Per author, languages then line counts as text in one list, authors descending."""
    return author_cogroup(spark, root).select(
        "author",
        F.concat(F.col("languages"), F.transform("lines", lambda v: v.cast("string"))).alias("values"),
    ).orderBy(F.col("author").desc())


def bag_union_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Elements per distinct key in the bag union of two key columns (duplicates kept)."""
    handles = left.select(key).unionAll(right.select(key))
    return handles.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def author_keys_union(spark: SparkSession, root: str) -> DataFrame:
    """Bag union of author handles from commits and profiles, counted per handle."""
    return bag_union_counts(_commits(spark, root, "author"), _developers(spark, root), "author")


AUTHOR_KEYS_UNION_SQL = """
SELECT author, count(*) AS n FROM (
  SELECT author FROM (SELECT DISTINCT commit_id, author FROM commits)
  UNION ALL SELECT author FROM developers) GROUP BY author
"""


def author_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each profile language and each commit line count occurs per author.

    One row per value instead of one list per author, so that no row grows
    with an author's commits.
    """
    profiles = _developers(spark, root).select("author", F.lit("profile").alias("source"), F.col("language").alias("value"))
    lines = _commits(spark, root, "author", "lines").select("author", F.lit("commit"), F.col("lines").cast("string"))
    return profiles.union(lines).groupBy("author", "source", "value").agg(F.count("*").alias("n"))


AUTHOR_VALUE_COUNTS_SQL = """
SELECT author, source, value, count(*) AS n FROM (
  SELECT author, 'profile' AS source, language AS value FROM developers
  UNION ALL
  SELECT author, 'commit', CAST(lines AS VARCHAR) FROM (SELECT DISTINCT commit_id, author, lines FROM commits))
GROUP BY author, source, value
"""


def monthly_language_activity(spark: SparkSession, root: str) -> DataFrame:
    """Commits, active authors and net lines per month and language, and per month over all languages.

    Commits are summed per month and author first, so each author is one
    row in both groupings.  An author with several profiles counts under the
    alphabetically last language; commits without a time have no month.
    """
    month = F.trunc(utc_date(F.col("committed_at")), "month").alias("month")
    active = (
        _commits(spark, root, "author", "lines", "committed_at").where("committed_at IS NOT NULL")
        .groupBy(month, "author").agg(F.count("*").alias("n"), F.sum("lines").alias("lines"))
    )
    languages = _developers(spark, root).groupBy("author").agg(F.max(F.lower("language")).alias("language"))
    joined = active.join(languages, "author", "left")
    return joined.groupingSets([["month", "language"], ["month"]], "month", "language").agg(
        (F.grouping("language") == 1).alias("is_total"), F.sum("n").alias("n_commits"),
        F.count("author").alias("n_authors"), F.sum("lines").alias("net_lines"),
    )


MONTHLY_LANGUAGE_ACTIVITY_SQL = """
WITH c AS (SELECT CAST(date_trunc('month', committed_at) AS DATE) AS month, author, lines
           FROM (SELECT DISTINCT commit_id, author, lines, committed_at FROM commits) WHERE committed_at IS NOT NULL),
     j AS (SELECT c.*, d.language FROM c LEFT JOIN
             (SELECT author, max(lower(language)) AS language FROM developers GROUP BY author) d ON c.author = d.author)
SELECT month, language, false AS is_total, count(*) AS n_commits, count(DISTINCT author) AS n_authors,
       CAST(sum(lines) AS BIGINT) AS net_lines FROM j GROUP BY month, language
UNION ALL
SELECT month, NULL, true, count(*), count(DISTINCT author), CAST(sum(lines) AS BIGINT) FROM j GROUP BY month
"""


def author_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the authors who first committed in a month, how many have a commit in each later month.

    Commits are reduced to one row per author and month before anything else,
    so a merge bot weighs no more than other authors.
    """
    month = F.trunc(utc_date(F.col("committed_at")), "month").alias("month")
    active = read_table(spark, root, "commits").where("committed_at IS NOT NULL").select("author", month).distinct()
    cohort = F.min("month").over(Window.partitionBy("author"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    kept = active.withColumn("cohort", cohort).groupBy("cohort", since.alias("months_since")).agg(
        F.count("*").alias("n_authors")
    )
    # Every author of a cohort is there in its first month.
    size = F.max("n_authors").over(Window.partitionBy("cohort"))
    return kept.withColumn("share", F.col("n_authors") / size)


AUTHOR_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT author, CAST(date_trunc('month', committed_at) AS DATE) AS month FROM commits
           WHERE committed_at IS NOT NULL),
     f AS (SELECT author, min(month) AS cohort FROM a GROUP BY author),
     n AS (SELECT cohort, count(*) AS size FROM f GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS n_authors,
       count(*) / size AS share
FROM a JOIN f ON a.author IS NOT DISTINCT FROM f.author JOIN n USING (cohort) GROUP BY cohort, months_since, size
"""
