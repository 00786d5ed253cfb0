"""Thread/user co-occurrence operators over forum posts.

Posts form a bipartite graph between threads and users.  The operators work
on the distinct ``(thread_id, user_id)`` participation pairs: deduplicating
first (a partial aggregate on both ids, which spreads a hot thread over many
tasks) turns "distinct users per thread" into a plain count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgyard.functions.text import blank_to_null, trimmed
from orgyard.operators.ordering import with_position
from orgyard.operators.skew import split_hot_key_join
from orgyard.session import checkpoint_root

# Joins against derived sides (a cohort, a seed list) are left to adaptive
# execution: it broadcasts a side once its measured size is below the
# broadcast threshold and otherwise shuffle-joins, splitting hot users.


def clean_posts(posts: DataFrame) -> DataFrame:
    """Posts with trimmed thread ids and trimmed user ids (blank users null)."""
    cols = [trimmed("thread_id").alias("thread_id"), blank_to_null("user_id").alias("user_id")]
    rest = [c for c in posts.columns if c not in ("thread_id", "user_id")]
    return posts.select(*cols, *rest)


def participation(posts: DataFrame) -> DataFrame:
    """Distinct ``(thread_id, user_id)`` pairs with a known user."""
    p = clean_posts(posts).where(F.col("user_id").isNotNull())
    return p.select("thread_id", "user_id").distinct()


def number_pairs(pairs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct ``thread_id, user_id`` pairs as ``thread, user``, and the tables ``thread_id,
    thread`` and ``user_id, user``.  Numbers follow the binary order of the ids."""
    threads, users = (with_position(pairs.select(f"{x}_id").where(F.col(f"{x}_id").isNotNull()).distinct(), [F.asc(f"{x}_id")], x)
                      for x in ("thread", "user"))
    return pairs.join(threads, "thread_id").join(users, "user_id").select("thread", "user"), threads, users


def clean_seed(seed):
    """Trimmed seed id, or None when unset or blank."""
    if seed is None:
        return None
    seed = seed.strip()
    return seed or None


def cohort_pairs(pairs: DataFrame, seed) -> DataFrame:
    """The pairs of every user who has a pair in the seed thread (the seed's
    own pairs included).  An unset, blank or unknown seed gives no rows."""
    seed = clean_seed(seed)
    if seed is None:
        return pairs.where(F.lit(False))
    users = pairs.where(F.col("thread_id") == F.lit(seed)).select("user_id")
    return pairs.join(users, "user_id", "left_semi").select("thread_id", "user_id")


def thread_counts(pairs: DataFrame) -> DataFrame:
    """``(thread_id, user_count)``: distinct users per thread of distinct pairs."""
    return pairs.groupBy("thread_id").agg(F.count(F.lit(1)).alias("user_count"))


#: Meetings of two threads in one user that a task counts, and the most tasks for them.
MEETINGS_PER_TASK = 2_000_000
MOST_MEETING_TASKS = 10_000
#: A user whose threads go to more tasks than this is joined in several tasks.
MANY_PARTS = 50


def _meetings(pairs: DataFrame, of: DataFrame) -> DataFrame:
    """``part, seed, thread_id``: once for every user of ``pairs``, each of the user's
    threads in ``of`` (some of the same pairs) with each of all the user's threads.

    The threads of ``of`` are dealt over the tasks, and each task gets the thread lists of
    their users.  A list is sent once to a task, however many of the user's
    threads are there, and rows per meeting come into being in the task that counts
    them.  What is grouped by ``part`` and ``seed`` needs no further shuffle.
    """
    spark = pairs.sparkSession
    threads = lambda df, name: df.groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias(name))
    meetings = (threads(of, "seeds").join(threads(pairs, "threads"), "user_id")
                .agg(F.sum(F.col("seeds") * F.col("threads"))).first()[0] or 0)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                min(int(meetings // MEETINGS_PER_TASK) + 1, MOST_MEETING_TASKS))
    part = F.pmod(F.xxhash64("thread_id"), F.lit(tasks)).cast("int")
    seeds = of.groupBy("user_id", part.alias("part")).agg(F.collect_list("thread_id").alias("seeds"))
    lists = pairs.groupBy("user_id").agg(F.collect_list("thread_id").alias("threads"))
    dealt = (split_hot_key_join(seeds, lists, "user_id", min_hot_rows=MANY_PARTS)
             .select("part", "seeds", "threads").repartitionById(tasks, F.col("part")))
    return (dealt.select("part", "threads", F.explode("seeds").alias("seed"))
            .select("part", "seed", F.explode("threads").alias("thread_id")))


def seeded_related(pairs: DataFrame, seeds: DataFrame) -> DataFrame:
    """``seed, pos, thread_id, user_count`` for many seeds at once: every thread that
    shares users with the seed, by their number and then by id (binary order).

    Because pairs are distinct, each (seed, thread, user) arises once and a count
    per (seed, thread) is the distinct-user count.
    """
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.checkpoint()
    of = pairs.join(seeds.select(F.col("seed").alias("thread_id")), "thread_id", "left_semi")
    counts = _meetings(pairs, of).groupBy("part", "seed", "thread_id").agg(F.count(F.lit(1)).alias("user_count"))
    order = Window.partitionBy("part", "seed").orderBy(F.desc("user_count"), F.asc("thread_id"))
    return counts.select("seed", F.row_number().over(order).cast("bigint").alias("pos"), "thread_id", "user_count")


def shared_user_pairs(pairs: DataFrame) -> DataFrame:
    """``(thread_a, thread_b, shared_users)`` for every pair of threads with a
    common user, ``thread_a < thread_b``.  The output is quadratic in each user's
    thread count by definition; what is shuffled is not."""
    checkpoint_root(pairs.sparkSession)
    pairs = pairs.checkpoint()
    counts = (_meetings(pairs, pairs).where("seed < thread_id").groupBy("part", "seed", "thread_id")
              .agg(F.count(F.lit(1)).alias("shared_users")))
    return counts.select(F.col("seed").alias("thread_a"), F.col("thread_id").alias("thread_b"), "shared_users")


#: So many of the users with the most threads are kept as bits of each thread.
BUSY_USERS = 8


def busiest_users(pairs: DataFrame, users: int = BUSY_USERS) -> DataFrame:
    """``user_id, bit``: the ``users`` with the most threads, numbered from 0."""
    most = (pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("threads"))
            .orderBy(F.desc("threads"), F.asc("user_id")).limit(users))
    return most.agg(F.array_sort(F.collect_list("user_id")).alias("users")).select(F.posexplode("users").alias("bit", "user_id"))


def best_related(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of each thread in ``thread_id, related_id, shared_users``, with
    their position ``pos``.  The limit holds in each task before the shuffle, so a
    thread related to nearly every other one still sends only ``k`` rows per task."""
    w = Window.partitionBy("thread_id").orderBy(F.desc("shared_users"), F.asc("related_id"))
    return (counts.withColumn("pos", F.row_number().over(w).cast("bigint")).where(F.col("pos") <= k)
            .select("thread_id", "pos", "related_id", "shared_users"))


def top_related(pairs: DataFrame, k: int, busy_users: int = BUSY_USERS) -> DataFrame:
    """``thread_id, pos, related_id, shared_users``: for every thread of distinct
    ``pairs`` the ``k`` others with the most users in common, ties going to the
    lesser id (binary order).

    A user in ``d`` threads makes ``d * d`` pairs of threads, nearly all of which end in
    no list.  So the busiest users make none: each thread has a bit for each of them,
    and two threads share as many busy users as they have bits in common.  Threads
    that share other users too are counted pair by pair, bits included.  For the rest
    only the bits count, so the least ids of each set of bits are all that can
    get into a list.  A list's true members are in one of the two, with their full count.
    """
    busy = F.broadcast(busiest_users(pairs, busy_users))
    bits = pairs.join(busy, "user_id").groupBy("thread_id").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    quiet = (pairs.join(busy, "user_id", "left_anti").join(bits, "thread_id", "left")
             .select("user_id", "thread_id", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits")))
    a, b = (quiet.select("user_id", F.col("thread_id").alias(f"thread_{x}"), F.col("bits").alias(f"bits_{x}")) for x in "ab")
    common = F.bit_count(F.col("bits_a").bitwiseAND(F.col("bits_b")))
    counted = (split_hot_key_join(a, b, "user_id").where("thread_a < thread_b").groupBy("thread_a", "thread_b")
               .agg((F.count(F.lit(1)) + F.max(common)).alias("shared_users")))
    ways = [F.struct(F.col(x).alias("thread_id"), F.col(y).alias("related_id"))
            for x, y in (("thread_a", "thread_b"), ("thread_b", "thread_a"))]
    counted = best_related(counted.select(F.explode(F.array(*ways)).alias("way"), "shared_users")
                           .select("way.*", "shared_users"), k)

    # One more than k, as a thread may find itself among them.
    least = Window.partitionBy("bits_b").orderBy("related_id")
    first = (bits.select(F.col("bits").alias("bits_b"), F.col("thread_id").alias("related_id"))
             .withColumn("at", F.row_number().over(least)).where(F.col("at") <= k + 1).drop("at"))
    sets = bits.select(F.col("bits").alias("bits_a")).distinct()
    best = Window.partitionBy("bits_a").orderBy(F.desc("shared_users"), F.asc("related_id"))
    near = (sets.join(F.broadcast(first), F.col("bits_a").bitwiseAND(F.col("bits_b")) != 0)
            .select("bits_a", "related_id", common.cast("bigint").alias("shared_users"))
            .withColumn("at", F.row_number().over(best)).where(F.col("at") <= k + 1))
    by_bits = (bits.join(F.broadcast(near), F.col("bits") == F.col("bits_a")).where("thread_id <> related_id")
               .select("thread_id", "related_id", "shared_users"))
    return best_related(counted.drop("pos").unionByName(by_bits).groupBy("thread_id", "related_id")
                        .agg(F.max("shared_users").alias("shared_users")), k)
