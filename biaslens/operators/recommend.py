"""Top-k unrated movies per user under an additive bias model.

The prediction for user ``u`` and movie ``m`` is ``mu + b_u[u] + s[m]`` where
``s[m]`` sums the movie-side effects (movie effect plus the effect of the
movie's age).  The user term is the same for all of a user's candidates, so
every user ranks movies in one global order: by ``s`` descending, then
``movieId``.  A user's top ``k`` unrated movies are therefore the first ``k``
positions of that order that the user has not rated.

With the user's rated positions sorted, ``q_1 < q_2 < ...``, the ``k``-th
unrated position is ``k + t`` where ``t`` counts the rated positions with
``q_j - j < k``.  So each user needs only the positions ``1 .. k + t`` minus the
rated ones: exactly the answer rows plus at most one row per rated movie.  No
user is paired with every movie, and the work grows with the ratings.

The rank ``j`` of a rated position within its user comes from one global
numbering of the (user, position) pairs, range-partitioned, minus the user's
first number.  A user who rated most of the catalogue is therefore spread over
many tasks; no window gathers one user's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biaslens.operators.joins import lookup

# Bits of monotonically_increasing_id that hold the row position within a partition.
POSITION_BITS = 33


def global_rank(df: DataFrame, order: list, store, name: str = "ranked_rows", column: str = "pos") -> DataFrame:
    """Add ``column`` (1-based) in the total order ``order`` without a single-task window.

    The rows are range-partitioned and sorted, numbered within each partition,
    and written (``store``) so the numbering is fixed; partition offsets come
    from a small table of per-partition counts.
    """
    numbered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    numbered = store(numbered, name)
    part = F.shiftright(F.col("_id"), POSITION_BITS)
    local = F.col("_id") - F.shiftleft(part, POSITION_BITS)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted table: a small table.
    offsets = counts.select("_part", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_off"))
    out = numbered.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return out.select(*df.columns, (F.col("_off") + local + 1).alias(column))


def top_unrated(
    movie_scores: DataFrame,
    user_scores: DataFrame,
    rated: DataFrame,
    k: int,
    mu: float,
    store,
    user_rows: int | None = None,
) -> DataFrame:
    """Top ``k`` movies per user among those the user has not rated.

    ``movie_scores``: ``movieId, s`` (movie-side effect sum, non-null);
    ``user_scores``: ``userId, b`` (user effect); ``rated``: ``userId, movieId`` pairs.
    Returns ``userId, rank, movieId, pred``.
    """
    ranked = global_rank(movie_scores, [F.desc("s"), F.asc("movieId")], store)
    n_movies = ranked.count()
    pairs = rated.select("userId", "movieId").distinct()
    rated_pos = pairs.join(ranked.select("movieId", "pos"), "movieId")
    # j: rank of each rated position within its user, from a global numbering.
    numbered = global_rank(rated_pos, [F.asc("userId"), F.asc("pos")], store, "rated_positions", "g")
    first = numbered.groupBy("userId").agg(F.min("g").alias("g0"))
    j = F.col("g") - F.col("g0") + 1
    t = (
        numbered.join(first, "userId")
        .where(F.col("pos") - j < k)
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("t"))
    )
    users = lookup(user_scores.select("userId", "b"), t, ["userId"], "left")
    reach = F.least(F.lit(k) + F.coalesce(F.col("t"), F.lit(0)), F.lit(n_movies))
    slots = users.where(reach >= 1).select("userId", "b", F.explode(F.sequence(F.lit(1), reach.cast("long"))).alias("pos"))
    # Read the rated positions back from the written numbering instead of recomputing the distinct pairs.
    open_slots = slots.join(numbered.select("userId", "pos"), ["userId", "pos"], "left_anti")
    picks = open_slots.join(ranked.select("movieId", "s", "pos"), "pos")
    wr = Window.partitionBy("userId").orderBy("pos")
    return picks.select(
        "userId",
        F.row_number().over(wr).cast("int").alias("rank"),
        "movieId",
        (F.lit(float(mu)) + F.col("b") + F.col("s")).alias("pred"),
    )
