"""How the forum's activity moves: threads on the rise, and users who stay.

Id rules are those of :mod:`orgyard.plans.threads`; days and months are those of the UTC
posting time, so late rows count when they were posted.  ``NAME_SQL`` constants
state the results in SQL over a table named ``posts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orgyard.functions.text import blank_to_null
from orgyard.functions.times import utc_day
from orgyard.operators.cooccurrence import clean_posts
from orgyard.sources.tables import read_posts

WEEK = 7


def weekly_changes(posts: DataFrame) -> DataFrame:
    """``thread_id, day, change``: by how much the distinct users of a thread in the
    seven days ending with a day differ from those of the day before, if at all.

    A user's post covers the days until the user's next one in the thread, a week at
    most.  So no day is covered twice, and users are counted without telling them apart.
    """
    days = (clean_posts(posts).where(F.col("user_id").isNotNull())
            .select("thread_id", "user_id", utc_day("posted_at").alias("day")).distinct())
    following = F.lead("day").over(Window.partitionBy("thread_id", "user_id").orderBy("day"))
    after = F.least(F.date_add("day", WEEK), following)
    ends = F.array(F.struct("day", F.lit(1).alias("change")), F.struct(F.col("after").alias("day"), F.lit(-1).alias("change")))
    return (days.withColumn("after", after).select("thread_id", F.explode(ends).alias("end"))
            .groupBy("thread_id", "end.day").agg(F.sum("end.change").alias("change")).where("change <> 0"))


def weekly_gains(posts: DataFrame) -> DataFrame:
    """``thread_id, day, users, users_before``: the threads and days with more users in
    the last seven days than in the seven before.

    Only changes are sent to a thread's task, at most one for each day of the
    calendar; days are made from them there.
    """
    last = (clean_posts(posts).where(F.col("user_id").isNotNull())
            .agg(F.max(utc_day("posted_at"))).scalar())
    none = F.lit(0).cast("bigint")
    both = F.array(F.struct("day", F.col("change").alias("users"), none.alias("users_before")),
                   F.struct(F.date_add("day", WEEK).alias("day"), none.alias("users"), F.col("change").alias("users_before")))
    changes = (weekly_changes(posts).repartition("thread_id").select("thread_id", F.explode(both).alias("c"))
               .groupBy("thread_id", "c.day").agg(F.sum("c.users").alias("users"), F.sum("c.users_before").alias("users_before")))
    by_day = Window.partitionBy("thread_id").orderBy("day")
    steps = changes.select("thread_id", "day", F.sum("users").over(by_day).alias("users"),
                           F.sum("users_before").over(by_day).alias("users_before"), F.lead("day").over(by_day).alias("next"))
    return (steps.where("users > users_before").withColumn("last", last).where("day <= last")
            .select("thread_id", F.explode(F.sequence("day", F.least(F.date_sub("next", 1), "last"))).alias("day"),
                    "users", "users_before"))


def trending_threads(posts: DataFrame, k: int = 10) -> DataFrame:
    """For each day, the ``k`` threads that gained most posters against the week before.

    How often each gain occurs on a day tells the least gain that can be among the
    ``k`` best, so only few threads of a day have to be sorted.
    """
    gains = weekly_gains(posts).withColumn("gain", F.col("users") - F.col("users_before"))
    larger = Window.partitionBy("day").orderBy(F.desc("gain")).rowsBetween(Window.unboundedPreceding, -1)
    least = (gains.groupBy("day", "gain").agg(F.count(F.lit(1)).alias("threads"))
             .withColumn("larger", F.coalesce(F.sum("threads").over(larger), F.lit(0))).where(F.col("larger") < k)
             .groupBy("day").agg(F.min("gain").alias("least")))
    best = Window.partitionBy("day").orderBy(F.desc("gain"), F.asc("thread_id"))
    return (gains.join(F.broadcast(least), "day").where("gain >= least")
            .withColumn("pos", F.row_number().over(best).cast("bigint")).where(F.col("pos") <= k)
            .select("day", "pos", "thread_id", "users", "users_before"))


def trending_threads_job(spark: SparkSession, folder: str) -> DataFrame:
    return trending_threads(read_posts(spark, folder))


TRENDING_THREADS_SQL = """
WITH p AS (SELECT DISTINCT trim(thread_id) AS thread_id, trim(user_id) AS user_id, CAST(posted_at AS DATE) AS posted
           FROM posts WHERE user_id IS NOT NULL AND trim(user_id) <> ''),
d AS (SELECT thread_id, user_id, posted + CAST(shift AS INTEGER) AS day, shift < 7 AS recent
      FROM p, generate_series(0, 13) AS s(shift)),
c AS (SELECT day, thread_id, count(DISTINCT user_id) FILTER (WHERE recent) AS users,
             count(DISTINCT user_id) FILTER (WHERE NOT recent) AS users_before
      FROM d WHERE day <= (SELECT max(posted) FROM p) GROUP BY day, thread_id)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY users - users_before DESC, thread_id) AS pos,
       thread_id, users, users_before
FROM c WHERE users > users_before
QUALIFY pos <= 10
"""


def user_retention(posts: DataFrame) -> DataFrame:
    """For each month's new users, how many still posted in each month since.

    Months are numbers; a user has one short array of them, whatever the posts.
    """
    users = posts.select(blank_to_null("user_id").alias("user_id"), utc_day("posted_at").alias("day"))
    months = (users.where(F.col("user_id").isNotNull())
              .select("user_id", (F.year("day") * 12 + F.month("day") - 1).alias("month"))
              .groupBy("user_id").agg(F.collect_set("month").alias("months")))
    active = (months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", "month").agg(F.count(F.lit(1)).alias("active")))
    cohorts = (active.groupBy("first").agg(F.max(F.when(F.col("month") == F.col("first"), F.col("active"))).alias("cohort_users"))
               .select("first", "cohort_users", F.explode(F.sequence("first", active.agg(F.max("month")).scalar())).alias("month")))
    return cohorts.join(active, ["first", "month"], "left").select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("month") - F.col("first")).cast("bigint").alias("months_later"), "cohort_users",
        F.coalesce("active", F.lit(0).cast("bigint")).alias("active_users"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_users")).alias("retention"))


def user_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_retention(read_posts(spark, folder))


USER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT trim(user_id) AS user_id, year(posted_at) * 12 + month(posted_at) - 1 AS m
           FROM posts WHERE user_id IS NOT NULL AND trim(user_id) <> ''),
f AS (SELECT user_id, min(m) AS c FROM p GROUP BY user_id),
s AS (SELECT c, count(*) AS cohort_users FROM f GROUP BY c),
g AS (SELECT c, cohort_users, unnest(generate_series(c, (SELECT max(m) FROM p))) AS m FROM s),
a AS (SELECT f.c, p.m, count(*) AS n FROM f JOIN p USING (user_id) GROUP BY 1, 2)
SELECT make_date(g.c // 12, g.c % 12 + 1, 1) AS cohort, g.m - g.c AS months_later, cohort_users,
       coalesce(a.n, 0) AS active_users, coalesce(a.n, 0) / cohort_users AS retention
FROM g LEFT JOIN a ON a.c = g.c AND a.m = g.m
"""
