"""Held-out evaluation: reproducible splits, dense item index, negative sampling and AUC.

Nothing here gathers items, users or scores on the driver. Splits and draws come from
seeded hashes that any engine can recompute; AUC is computed from per-score counts with
running sums instead of the quadratic positive-by-negative product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playrank.operators.ordering import number_chunk, positions, running_sums

SEED = 42
# Width of the score ranges that bound how many scores of one listener are sorted together.
SCORE_CHUNK = 1.0 / 1024
# Draw numbers are exploded and numbered in segments of this many draws.
DRAW_SEGMENT = 4096


def pair_hash(user: str | Column = "user", item: str | Column = "item", seed: int = SEED) -> Column:
    """Integer value of the first 8 hex digits of md5("seed:user:item")."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(user) if isinstance(user, str) else user,
                       F.col(item) if isinstance(item, str) else item)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def holdout_split(ratings: DataFrame, seed: int = SEED, buckets: int = 10, test_bucket: int = 0) -> DataFrame:
    """Add ``side``: "test" for pairs whose hash falls in ``test_bucket`` of ``buckets``, else "train"."""
    side = F.when(F.pmod(pair_hash(seed=seed), F.lit(buckets)) == test_bucket, "test").otherwise("train")
    return ratings.withColumn("side", side)


def assign_folds(ratings: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    """Add ``fold`` = pair hash mod ``k``."""
    return ratings.withColumn("fold", F.pmod(pair_hash(seed=seed), F.lit(k)).cast("int"))


def item_index(ratings: DataFrame, buckets: int = 256) -> DataFrame:
    """Dense ``idx`` 0..N-1 over the distinct items, computed without a driver-side list.

    Items are spread over hash buckets, numbered inside each bucket, and shifted by the
    sizes of the earlier buckets (a table of ``buckets`` rows).
    """
    items = ratings.select("item").distinct().withColumn("_b", F.pmod(F.xxhash64("item"), F.lit(buckets)))
    return positions(items, [], ["item"], F.col("_b"), out="idx").select("item", "idx")


def sample_negatives(heldout: DataFrame, index: DataFrame, seed: int = SEED) -> DataFrame:
    """Per user with ``p`` held-out items, ``p`` random items that aren't held out, numbered ``draw`` 0..p-1.

    Draws are uniform, with replacement, over the ``N`` indexed items without the user's held-out
    ones; training items may be drawn. Each draw picks one of ``N - p`` places directly: with the
    held-out positions h_0 < h_1 < ..., the r-th free position is r plus the number of j with
    h_j - j <= r. No draw is rejected. A user whose held-out items cover every item gets none.
    """
    index = index.select("item", "idx").checkpoint(eager=True)
    n_items = index.count()
    held = heldout.select("user", "item").distinct().join(index, "item").select("user", "idx")
    held = positions(held, ["user"], ["idx"], number_chunk("idx", DRAW_SEGMENT), out="_j").checkpoint(eager=True)
    need = held.groupBy("user").agg(F.count(F.lit(1)).alias("p")).where(F.col("p") < n_items)

    last_segment = F.floor((F.col("p") - 1) / DRAW_SEGMENT).cast("bigint")
    segments = need.select("user", "p", F.explode(F.sequence(F.lit(0).cast("bigint"), last_segment)).alias("_seg"))
    low = F.col("_seg") * DRAW_SEGMENT
    high = F.least(F.col("p"), low + DRAW_SEGMENT) - 1
    draws = segments.repartition("user", "_seg").select("user", "p", F.explode(F.sequence(low, high)).alias("draw"))
    place = F.pmod(F.xxhash64(F.lit(seed), "user", "draw"), F.lit(n_items) - F.col("p"))

    rows = held.select("user", (F.col("idx") - F.col("_j")).alias("place"), F.lit(-1).cast("bigint").alias("draw"),
                       F.lit(1).alias("taken")).unionByName(
        draws.select("user", place.alias("place"), "draw", F.lit(0).alias("taken"))).checkpoint(eager=True)
    passed = running_sums(rows, ["user"], ["place", "draw"], number_chunk("place", DRAW_SEGMENT), ["taken"])
    free = passed.where("draw >= 0").select("user", "draw", (F.col("place") + F.col("cum_taken")).alias("idx"))
    return free.join(index, "idx").select("user", F.col("draw").cast("int").alias("draw"), "item")


def _auc_from_counts(counts: DataFrame, key: str = "user") -> DataFrame:
    """``counts``: key, score, npos, nneg. Adds running negatives strictly below each score."""
    cum = running_sums(counts, [key], ["score"], number_chunk("score", SCORE_CHUNK), ["nneg"])
    below = F.col("cum_nneg") - F.col("nneg")
    return cum.groupBy(key).agg(
        F.sum("npos").cast("bigint").alias("positives"),
        F.sum("nneg").cast("bigint").alias("negatives"),
        F.sum(F.col("npos") * below).alias("_wins"),
    )


def per_user_auc(pos_scores: DataFrame, neg_scores: DataFrame) -> DataFrame:
    """Per user: share of (positive, negative) pairs where the positive scores strictly higher.

    Inputs are ``user, score`` rows; repeated negatives count each time. Users without
    a positive or a negative are absent. Ties count 0.
    """
    rows = pos_scores.select("user", F.col("score").cast("double").alias("score"),
                             F.lit(1).alias("npos"), F.lit(0).alias("nneg")).unionByName(
        neg_scores.select("user", F.col("score").cast("double").alias("score"),
                          F.lit(0).alias("npos"), F.lit(1).alias("nneg")))
    counts = rows.groupBy("user", "score").agg(F.sum("npos").alias("npos"), F.sum("nneg").alias("nneg"))
    per = _auc_from_counts(counts).where((F.col("positives") > 0) & (F.col("negatives") > 0))
    return per.select("user", "positives", "negatives",
                      (F.col("_wins") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def mean_auc(per_user: DataFrame) -> float | None:
    """Unweighted mean of per-user AUC; None when no user qualifies."""
    return per_user.agg(F.avg("auc")).first()[0]


def popularity_baseline_auc(split: DataFrame, universe: DataFrame) -> DataFrame:
    """Exact per-user AUC when items are scored by their total training rating.

    Negatives of a user are all universe items outside the user's held-out set, so
    the count of negatives below a positive is (universe items below it) minus (the
    user's own held-out items below it); no user-by-item product is formed.
    """
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test").select("user", "item").distinct()
    items = universe.select("item").distinct()
    pop = train.groupBy("item").agg(F.sum("rating").alias("_s"))
    scored = items.join(pop, "item", "left").select("item", F.coalesce("_s", F.lit(0.0)).alias("score"))
    n_universe = items.count()
    # Universe items strictly below each score: running counts over the distinct scores.
    by_score = scored.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    log_chunk = F.floor(F.log2(F.greatest(F.abs(F.col("score")), F.lit(1.0))) * 64) * F.signum(F.col("score"))
    below_all = running_sums(by_score, [], ["score"], log_chunk, ["n"]).select(
        "score", (F.col("cum_n") - F.col("n")).alias("below_all"))
    pos = test.join(scored, "item")
    counts = pos.groupBy("user", "score").agg(F.count(F.lit(1)).alias("npos"))
    cum = running_sums(counts, ["user"], ["score"], log_chunk, ["npos"])
    cum = cum.withColumn("below_own", F.col("cum_npos") - F.col("npos")).join(below_all, "score")
    per = cum.groupBy("user").agg(
        F.sum("npos").cast("bigint").alias("positives"),
        F.sum(F.col("npos") * (F.col("below_all") - F.col("below_own"))).alias("_wins"),
    ).withColumn("negatives", (F.lit(n_universe) - F.col("positives")).cast("bigint"))
    return per.where(F.col("negatives") > 0).select(
        "user", "positives", "negatives",
        (F.col("_wins") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def popular_picks(history: DataFrame, asked: DataFrame, n: int = 5) -> DataFrame:
    """``user, item, popular`` for the pairs of ``asked`` that are among the user's ``n`` popular picks.

    Picks are the items with the highest rating summed over all users, ties by smaller id, without those that
    the user has in ``history``. An item's place in a user's list is its place in the one global
    ranking less the user's own items before it, so no list is ever built.
    """
    totals = history.groupBy("item").agg(F.sum("rating").alias("_total"))
    chunk = F.floor(-8 * F.log2(F.greatest("_total", F.lit(1.0))))
    places = positions(totals, [], [F.col("_total").desc(), "item"], chunk, out="_place").select("item", "_place")
    own = history.select("user", "item").join(asked.select("user").distinct(), "user", "left_semi")
    both = own.withColumn("_own", F.lit(1)).unionByName(asked.select("user", "item", F.lit(0).alias("_own"))).join(places, "item")
    before = F.sum("_own").over(Window.partitionBy("user").orderBy("_place"))
    return both.withColumn("_before", before).where((F.col("_own") == 0) & (F.col("_place") - F.col("_before") < n)).select(
        "user", "item", F.lit(True).alias("popular"))
