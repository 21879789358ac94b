"""Graph jobs on the bipartite review graph: known users linked to the products they reviewed.

All three run on the distinct (user, product) edge list with joins and
aggregations; none builds every pair of products a user reviewed when that
user's product list is unbounded. Iterative jobs cut their lineage each round
with ``checkpoint()`` into the session's checkpoint folder, so a lost
executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.workspace import stored

# Users with more distinct products than this are "heavy" in the pair job:
# their product pairs are never enumerated; an exact side path counts them.
PAIR_DEGREE_LIMIT = 1000
DAMPING = 0.85
# PageRank stops when the total absolute change of one round is below this.
RANK_TOLERANCE = 1e-10
# Tasks that share the products of one label when groups are merged.
LABEL_SPREAD = 32
# Safety stop for iterative jobs that fail to converge (raises, never truncates).
MAX_ROUNDS = 10_000


def review_edges(reviews: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) pairs of known users."""
    return reviews.where(F.col("user_id").isNotNull()).select("user_id", "product_id").distinct()


def _require_checkpoint_dir(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for iterative graph jobs")
        spark.sparkContext.setCheckpointDir(configured)


def _lookup_join(edges: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Join per-node values to the edge list by a shuffle, which adaptive execution splits where one node holds many edges.

    A broadcast would send the values of all nodes through Spark's driver in every round.
    """
    return edges.join(values.hint("merge"), key)


def co_review_components(reviews: DataFrame) -> DataFrame:
    """(node_type, node_id, component): component = smallest product_id in the connected group.

    Min-label propagation: each round a user takes the smallest label of its
    products and each product the smallest label of its users; a
    pointer-jumping step then replaces each label by the label of the product
    it names, which shortens long chains. Rounds repeat until no label changes.
    """
    spark = reviews.sparkSession
    _require_checkpoint_dir(spark)
    edges = review_edges(reviews).checkpoint()
    products = reviews.select("product_id").distinct()
    labels = products.select("product_id", F.col("product_id").alias("label")).checkpoint()
    for _ in range(MAX_ROUNDS):
        user_labels = (
            _lookup_join(edges, labels, "product_id")
            .groupBy("user_id")
            .agg(F.min("label").alias("ulabel"))
        )
        offered = (
            _lookup_join(edges, user_labels, "user_id")
            .groupBy("product_id")
            .agg(F.min("ulabel").alias("offer"))
        )
        stepped = labels.join(offered.hint("merge"), "product_id", "left").select(
            "product_id", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        # Most products of a large group name the same label, so their rows are dealt over several tasks.
        hop = stepped.where(F.col("label") != F.col("product_id")).select(
            F.col("product_id").alias("label"), F.col("label").alias("hop"), F.explode(F.sequence(F.lit(0), F.lit(LABEL_SPREAD - 1))).alias("spread")
        )
        spread = F.pmod(F.hash("product_id"), F.lit(LABEL_SPREAD)).alias("spread")
        jumped = stepped.select("*", spread).join(hop.hint("merge"), ["label", "spread"], "left").select(
            "product_id", F.least("label", F.coalesce("hop", "label")).alias("label")
        ).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old").hint("merge"), "product_id").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError("components did not converge")
    user_nodes = edges.join(labels, "product_id").groupBy("user_id").agg(F.min("label").alias("component"))
    return labels.select(
        F.lit("product").alias("node_type"), F.col("product_id").alias("node_id"), F.col("label").alias("component")
    ).unionByName(
        user_nodes.select(
            F.lit("user").alias("node_type"), F.col("user_id").alias("node_id"), "component"
        )
    )


def product_rank(
    reviews: DataFrame,
    damping: float = DAMPING,
    tolerance: float = RANK_TOLERANCE,
) -> DataFrame:
    """PageRank of products on the shared-reviewer graph, computed through the users.

    With w(p, q) the number of users who reviewed both and W(q) = sum of w(q, x),
    a product passes rank(q) * w(q, p) / W(q) to p. Since
    sum_q rank(q) w(q, p) / W(q) = sum over users u of p of (S(u) - x(p)),
    with x(q) = rank(q) / W(q) and S(u) = sum of x over u's products, each
    round is two joins with the edge list and never materialises product
    pairs. W(q) = sum over q's users of (their product count - 1). Products
    with W = 0 spread their rank evenly. They receive none, so all m of them have
    the rank that every product starts from: (1 - damping) / (n - damping * m).

    As w is symmetric, the steps can be lengthened by Chebyshev's weights, which
    reach the same fixed point in about a third of the rounds. Each round is stored,
    so that Spark plans no earlier one again.
    """
    spark = reviews.sparkSession
    _require_checkpoint_dir(spark)
    edges = review_edges(reviews).checkpoint()
    degree = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("deg")).checkpoint()
    out_weight = edges.join(degree, "user_id").groupBy("product_id").agg(
        F.sum(F.col("deg") - 1).alias("W"), F.count(F.lit(1)).alias("k")
    )
    ranks = (
        reviews.select("product_id").distinct().join(out_weight, "product_id", "left")
        .select("product_id", F.coalesce("W", F.lit(0)).alias("W"), F.coalesce("k", F.lit(0)).alias("k"))
        .checkpoint()
    )
    n, unlinked = ranks.agg(F.count("*"), F.count_if(F.col("W") == 0)).first()
    if n == 0:
        return spark.createDataFrame([], "product_id string, page_rank double")
    base = (1.0 - damping) / (n - damping * unlinked)
    ranks = ranks.withColumn("rank", F.when(F.col("W") == 0, base).otherwise(1.0 / n)).withColumn("before", F.col("rank"))
    weight = 1.0
    for round_no in range(1, MAX_ROUNDS + 1):
        share = F.when(F.col("W") > 0, F.col("rank") / F.col("W")).otherwise(0.0)
        x = ranks.select("product_id", share.alias("x"))
        user_sums = (
            _lookup_join(edges, x, "product_id").groupBy("user_id").agg(F.sum("x").alias("s"))
        )
        incoming = (
            _lookup_join(edges, user_sums, "user_id")
            .groupBy("product_id")
            .agg(F.sum("s").alias("s_in"))
        )
        received = F.lit(base) + F.lit(damping) * (F.coalesce("s_in", F.lit(0.0)) - F.col("k") * share)
        ranks = stored(ranks.join(incoming.hint("merge"), "product_id", "left").select(
            "product_id",
            "W",
            "k",
            (F.lit(weight) * received + F.lit(1.0 - weight) * F.col("before")).alias("rank"),
            F.col("rank").alias("before"),
        ), "ranks")
        weight = 1.0 / (1.0 - damping**2 / (2.0 if round_no == 1 else 4.0) * weight)
        change = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before")))).first()[0]
        if change < tolerance:
            break
    else:
        raise RuntimeError("page rank did not converge")
    return ranks.select("product_id", F.col("rank").alias("page_rank"))


def product_co_review_pairs(
    reviews: DataFrame, min_shared: int = 2, degree_limit: int = PAIR_DEGREE_LIMIT
) -> DataFrame:
    """(product_a, product_b, shared_users) for product pairs with ``min_shared`` common users.

    Pairs are enumerated only through users with at most ``degree_limit``
    products, so no user contributes more than degree_limit^2 pairs. Users
    above the limit ("heavy") are few; they are counted by joining each candidate
    pair to their edges. Pairs that no light user links but two heavy users share
    come from joining heavy users pairwise on common products. Counts are exact. The
    edge list feeds several branches, so it is checkpointed once.
    """
    _require_checkpoint_dir(reviews.sparkSession)
    edges = review_edges(reviews).checkpoint()
    degree = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("deg"))
    tagged = edges.join(degree, "user_id")
    light = tagged.where(F.col("deg") <= degree_limit).select("user_id", "product_id")
    heavy = tagged.where(F.col("deg") > degree_limit).select("user_id", "product_id")

    a, b = light.alias("a"), light.alias("b")
    light_pairs = (
        a.join(b, (F.col("a.user_id") == F.col("b.user_id")) & (F.col("a.product_id") < F.col("b.product_id")))
        .groupBy(F.col("a.product_id").alias("product_a"), F.col("b.product_id").alias("product_b"))
        .agg(F.count(F.lit(1)).alias("light_shared"))
    )

    ha, hb = heavy.alias("ha"), heavy.alias("hb")
    heavy_user_pairs = ha.join(
        hb, (F.col("ha.product_id") == F.col("hb.product_id")) & (F.col("ha.user_id") < F.col("hb.user_id"))
    ).select(
        F.col("ha.user_id").alias("u1"), F.col("hb.user_id").alias("u2"), F.col("ha.product_id").alias("product_id")
    )
    pa, pb = heavy_user_pairs.alias("pa"), heavy_user_pairs.alias("pb")
    heavy_pairs = (
        pa.join(
            pb,
            (F.col("pa.u1") == F.col("pb.u1"))
            & (F.col("pa.u2") == F.col("pb.u2"))
            & (F.col("pa.product_id") < F.col("pb.product_id")),
        )
        .select(F.col("pa.product_id").alias("product_a"), F.col("pb.product_id").alias("product_b"))
        .distinct()
    )

    candidates = light_pairs.join(heavy_pairs, ["product_a", "product_b"], "full_outer")
    # Heavy users of each candidate pair: those with an edge to both products.
    heavy_counts = (
        candidates.select("product_a", "product_b")
        .join(heavy.withColumnRenamed("product_id", "product_a"), "product_a")
        .join(heavy.withColumnRenamed("product_id", "product_b"), ["user_id", "product_b"])
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("heavy_shared"))
    )
    shared = F.coalesce("light_shared", F.lit(0)) + F.coalesce("heavy_shared", F.lit(0))
    return (
        candidates.join(heavy_counts, ["product_a", "product_b"], "left")
        .select("product_a", "product_b", shared.cast("bigint").alias("shared_users"))
        .where(F.col("shared_users") >= min_shared)
    )
