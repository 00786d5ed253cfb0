"""Forum jobs: related threads for a seed, per-thread and per-user activity.

Shared rules: thread and user ids are trimmed and compared exactly
(case-sensitive, binary order, so ``t10`` sorts before ``t9``); posts without a
user (null or blank) do not count as participation.

``NAME_SQL`` constants state the results in SQL over a table named ``posts``
(and ``rec_requests``) with the default parameters; the test-suite runs them
in DuckDB.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orgyard.functions.text import blank_to_null
from orgyard.functions.times import utc_day
from orgyard.operators import cooccurrence as C
from orgyard.operators.ordering import with_position
from orgyard.sources.sinks import STAGE_NULL, read_tsv, write_tsv
from orgyard.sources.tables import read_posts, read_rec_requests

DEFAULT_SEED = "t1"

# Leading SQL: distinct participation pairs.
PAIRS_SQL = """
WITH pr AS (SELECT DISTINCT trim(thread_id) AS thread_id, trim(user_id) AS user_id
            FROM posts WHERE user_id IS NOT NULL AND trim(user_id) <> '')
"""


def related_threads_cohort(posts: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """Every distinct (thread, user) pair of users who posted in the seed."""
    return C.cohort_pairs(C.participation(posts), seed)


def related_threads_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    return related_threads_cohort(read_posts(spark, folder))


RELATED_THREADS_COHORT_SQL = PAIRS_SQL + """
SELECT thread_id, user_id FROM pr
WHERE user_id IN (SELECT user_id FROM pr WHERE thread_id = 't1')
"""


def rank_related(counts: DataFrame) -> DataFrame:
    """Order per-thread counts by count descending then id, with ``pos``."""
    ranked = with_position(counts, [F.desc("user_count"), F.asc("thread_id")])
    return ranked.select("pos", "thread_id", "user_count")


def related_threads(posts: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """Threads sharing posters with the seed thread, with the number of shared
    users, most shared first (the seed itself included)."""
    return rank_related(C.thread_counts(related_threads_cohort(posts, seed)))


def related_threads_job(spark: SparkSession, folder: str) -> DataFrame:
    return related_threads(read_posts(spark, folder))


RELATED_THREADS_SQL = PAIRS_SQL + """,
cnt AS (SELECT thread_id, count(*) AS user_count FROM pr
        WHERE user_id IN (SELECT user_id FROM pr WHERE thread_id = 't1')
        GROUP BY thread_id)
SELECT row_number() OVER (ORDER BY user_count DESC, thread_id) AS pos, thread_id, user_count
FROM cnt
"""


def related_threads_report(posts: DataFrame, seed: str = DEFAULT_SEED) -> DataFrame:
    """The related threads as ordered lines ``<thread_id>\\t<user_count>``."""
    r = related_threads(posts, seed)
    return r.select("pos", F.concat_ws("\t", "thread_id", F.col("user_count").cast("string"))
                    .alias("line"))


def related_threads_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return related_threads_report(read_posts(spark, folder))


RELATED_THREADS_REPORT_SQL = f"""
SELECT pos, thread_id || chr(9) || CAST(user_count AS VARCHAR) AS line
FROM ({RELATED_THREADS_SQL})
"""


def related_threads_staged(spark: SparkSession, posts: DataFrame, out_dir: str,
                           seed: str = DEFAULT_SEED) -> DataFrame:
    """The related-threads job as three stored stages under ``out_dir``.

    ``cohort/`` holds the cohort's (thread, user) pairs, ``counts/`` the
    per-thread counts read back from ``cohort/``, and ``ranked/`` the ordered
    ``thread_id, user_count`` lines read back from ``counts/``; each is
    tab-separated text, and each stage fails if its folder exists.  Returns the
    ranked result read from the stored counts.
    """
    cohort_dir = os.path.join(out_dir, "cohort")
    counts_dir = os.path.join(out_dir, "counts")
    ranked_dir = os.path.join(out_dir, "ranked")
    write_tsv(related_threads_cohort(posts, seed), cohort_dir, null_text=STAGE_NULL)
    cohort = read_tsv(spark, cohort_dir, "thread_id string, user_id string")
    write_tsv(C.thread_counts(cohort), counts_dir, null_text=STAGE_NULL)
    counts = read_tsv(spark, counts_dir, "thread_id string, user_count bigint")
    ranked = rank_related(counts)
    write_tsv(ranked.orderBy("pos").select("thread_id", "user_count"), ranked_dir)
    return ranked


def related_threads_batch(posts: DataFrame, rec_requests: DataFrame) -> DataFrame:
    """Related threads for every distinct seed named in the request log."""
    seeds = (rec_requests.select(blank_to_null("thread_id").alias("seed"))
             .where(F.col("seed").isNotNull()).distinct())
    return C.seeded_related(C.participation(posts), seeds)


def related_threads_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    return related_threads_batch(read_posts(spark, folder), read_rec_requests(spark, folder))


RELATED_THREADS_BATCH_SQL = PAIRS_SQL + """,
s AS (SELECT DISTINCT trim(thread_id) AS seed FROM rec_requests
      WHERE thread_id IS NOT NULL AND trim(thread_id) <> ''),
coh AS (SELECT s.seed, pr.user_id FROM s JOIN pr ON pr.thread_id = s.seed),
cnt AS (SELECT coh.seed, pr.thread_id, count(*) AS user_count
        FROM coh JOIN pr ON pr.user_id = coh.user_id GROUP BY coh.seed, pr.thread_id)
SELECT seed, row_number() OVER (PARTITION BY seed ORDER BY user_count DESC, thread_id) AS pos,
       thread_id, user_count
FROM cnt
"""


#: Sketches of 2^12 registers: a relative error of about 1.3%.
SKETCH_SIZE = 12


def _estimated_users(size: int) -> Column:
    """Distinct users by a HyperLogLog sketch, which stays a short list of hashes
    (and so all but exact) while a thread has few users."""
    return F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(size)))


def related_threads_approx(posts: DataFrame, seed: str = DEFAULT_SEED,
                           sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Related threads with estimated shared-user counts.

    The cohort is found exactly, but posts are not deduplicated per (thread,
    user): each thread's cohort posts feed a HyperLogLog sketch that is
    merged map-side, so the job needs a single shuffle of sketches.
    """
    seed = C.clean_seed(seed)
    p = C.clean_posts(posts).where(F.col("user_id").isNotNull())
    if seed is None:
        p = p.where(F.lit(False))
    users = p.where(F.col("thread_id") == F.lit(seed)).select("user_id").distinct()
    reach = p.join(users, "user_id", "left_semi")
    est = reach.groupBy("thread_id").agg(
        _estimated_users(sketch_size).alias("user_count"))
    return rank_related(est)


def related_threads_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return related_threads_approx(read_posts(spark, folder))


def thread_user_counts(posts: DataFrame) -> DataFrame:
    """Per trimmed thread: distinct known users and post rows."""
    p = C.clean_posts(posts)
    per_pair = p.groupBy("thread_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("thread_id").agg(
        F.count("user_id").alias("users"), F.sum("_n").alias("posts"))


def thread_user_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return thread_user_counts(read_posts(spark, folder))


THREAD_USER_COUNTS_SQL = """
SELECT trim(thread_id) AS thread_id,
       count(DISTINCT CASE WHEN trim(user_id) <> '' THEN trim(user_id) END) AS users,
       count(*) AS posts
FROM posts GROUP BY 1
"""


def thread_user_counts_approx(posts: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per trimmed thread, an estimate of its distinct known users
    (HyperLogLog, merged map-side; one shuffle of sketches)."""
    return C.clean_posts(posts).groupBy("thread_id").agg(_estimated_users(sketch_size).alias("users"))


def thread_user_counts_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return thread_user_counts_approx(read_posts(spark, folder))


def user_thread_counts(posts: DataFrame) -> DataFrame:
    """Per trimmed user: distinct threads, post rows and first post time."""
    p = C.clean_posts(posts).where(F.col("user_id").isNotNull())
    per_pair = p.groupBy("user_id", "thread_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("posted_at").alias("_first"))
    return per_pair.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("threads"), F.sum("_n").alias("posts"),
        F.min("_first").alias("first_posted_at"))


def user_thread_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return user_thread_counts(read_posts(spark, folder))


USER_THREAD_COUNTS_SQL = """
SELECT trim(user_id) AS user_id, count(DISTINCT trim(thread_id)) AS threads,
       count(*) AS posts, min(posted_at) AS first_posted_at
FROM posts WHERE user_id IS NOT NULL AND trim(user_id) <> '' GROUP BY 1
"""


def posts_dedup(posts: DataFrame) -> DataFrame:
    """Distinct (thread, user) participation with post counts and the first
    and last post times."""
    p = C.clean_posts(posts).where(F.col("user_id").isNotNull())
    return p.groupBy("thread_id", "user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"))


def posts_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    return posts_dedup(read_posts(spark, folder))


POSTS_DEDUP_SQL = """
SELECT trim(thread_id) AS thread_id, trim(user_id) AS user_id, count(*) AS posts,
       min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM posts WHERE user_id IS NOT NULL AND trim(user_id) <> '' GROUP BY 1, 2
"""


def thread_pair_shared_users(posts: DataFrame) -> DataFrame:
    """Every pair of threads with a common poster and the number of shared
    users."""
    return C.shared_user_pairs(C.participation(posts))


def thread_pair_shared_users_job(spark: SparkSession, folder: str) -> DataFrame:
    return thread_pair_shared_users(read_posts(spark, folder))


THREAD_PAIR_SHARED_USERS_SQL = PAIRS_SQL + """
SELECT a.thread_id AS thread_a, b.thread_id AS thread_b, count(*) AS shared_users
FROM pr a JOIN pr b ON a.user_id = b.user_id AND a.thread_id < b.thread_id
GROUP BY 1, 2
"""


def thread_top_related(posts: DataFrame, k: int = 10) -> DataFrame:
    """For every thread, its ``k`` threads with the most shared posters."""
    return C.top_related(C.participation(posts), k)


def thread_top_related_job(spark: SparkSession, folder: str) -> DataFrame:
    return thread_top_related(read_posts(spark, folder))


THREAD_TOP_RELATED_SQL = f"""
WITH p AS ({THREAD_PAIR_SHARED_USERS_SQL}),
both_ways AS (SELECT thread_a AS thread_id, thread_b AS related_id, shared_users FROM p
              UNION ALL
              SELECT thread_b, thread_a, shared_users FROM p),
ranked AS (SELECT thread_id, row_number() OVER (PARTITION BY thread_id
                                                ORDER BY shared_users DESC, related_id) AS pos,
                  related_id, shared_users FROM both_ways)
SELECT thread_id, pos, related_id, shared_users FROM ranked WHERE pos <= 10
"""


def late_posts(posts: DataFrame, lateness_s: int = 3600) -> DataFrame:
    """Post rows received more than ``lateness_s`` seconds after posting,
    with the delay in whole seconds (rounded down)."""
    micros = F.unix_micros("received_at") - F.unix_micros("posted_at")
    p = C.clean_posts(posts).where(micros > F.lit(lateness_s * 1_000_000))
    return p.select("thread_id", "user_id", "posted_at", "received_at",
                    F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay_s"))


def late_posts_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_posts(read_posts(spark, folder))


LATE_POSTS_SQL = """
SELECT trim(thread_id) AS thread_id, CASE WHEN trim(user_id) = '' THEN NULL ELSE trim(user_id) END AS user_id,
       posted_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(posted_at)) / 1000000) AS BIGINT) AS delay_s
FROM posts WHERE epoch_us(received_at) - epoch_us(posted_at) > CAST(3600 AS BIGINT) * 1000000
"""


#: Post rows that one task counts by day.
ROWS_PER_TASK = 1_000_000


def thread_daily_activity(posts: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Per thread and UTC posting day: post rows and distinct known users.

    Nearly every row is another (thread, day, user), so they are dealt out by thread and
    day before they are counted, over as many tasks as keep a task's table small
    however many posts there are.
    """
    tasks = max(int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions")), posts.count() // rows_per_task + 1)
    p = (C.clean_posts(posts).select("thread_id", utc_day("posted_at").alias("day"), "user_id")
         .repartition(tasks, "thread_id", "day"))
    per_pair = p.groupBy("thread_id", "day", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_pair.groupBy("thread_id", "day").agg(
        F.sum("_n").alias("posts"), F.count("user_id").alias("users"))


def thread_daily_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return thread_daily_activity(read_posts(spark, folder))


THREAD_DAILY_ACTIVITY_SQL = """
SELECT trim(thread_id) AS thread_id, CAST(posted_at AS DATE) AS day, count(*) AS posts,
       count(DISTINCT CASE WHEN trim(user_id) <> '' THEN trim(user_id) END) AS users
FROM posts GROUP BY 1, 2
"""
