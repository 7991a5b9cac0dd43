"""Hashtag co-occurrence: pairs of tags carried by the same post, and their connected groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.tokens import entity_tags


def tag_sets(posts: DataFrame, keep=()) -> DataFrame:
    """``(*keep, tags)``: the distinct non-null entity hashtag texts of each post, sorted."""
    texts = entity_tags(F.col("entities"))
    distinct = F.array_sort(F.array_distinct(F.filter(texts, lambda t: t.isNotNull())))
    return posts.select(*keep, distinct.alias("tags")).where(F.size("tags") > 0)


def pair_rows(sets: DataFrame) -> DataFrame:
    """One row ``(tag_a, tag_b)`` with tag_a < tag_b for every unordered pair in each set.

    A post with k tags yields k(k-1)/2 pairs: the work is bounded by each
    post's own tags, never by a group of posts.
    """
    pairs = F.expr("""
        flatten(transform(sequence(0, size(tags) - 2),
                          i -> transform(slice(tags, i + 2, size(tags)),
                                         b -> named_struct('tag_a', tags[i], 'tag_b', b))))""")
    return (sets.where(F.size("tags") >= 2)
            .select(F.explode(pairs).alias("p"))
            .select("p.tag_a", "p.tag_b"))


def pair_counts(posts: DataFrame) -> DataFrame:
    """``(tag_a, tag_b, n)``: posts carrying both tags."""
    return pair_rows(tag_sets(posts)).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n"))


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``(node, component)``: the smallest node of each connected group, by label propagation.

    Each round takes the smallest label among a node and its neighbours, then
    jumps each label to its own label (pointer jumping), which shortens long
    chains quickly.  A round is one checkpointed pass that also marks changed
    labels; the loop stops when a round changes none.  ``max_rounds`` only
    guards against a runaway job: reaching it without converging is an error,
    never a partial answer.  A node with many
    edges (a very common tag) is one join key on the edge side only, so
    adaptive skew handling can split it.
    """
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))).distinct().checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    rounds = 0
    while True:
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"labels did not converge within {max_rounds} rounds")
        rounds += 1
        offered = both.join(labels, both["src"] == labels["node"]).select(
            F.col("dst").alias("node"), F.col("label").alias("cand"), F.lit(None).cast("string").alias("old"))
        own = labels.select("node", F.col("label").alias("cand"), F.col("label").alias("old"))
        spread = own.unionByName(offered).groupBy("node").agg(
            F.min("cand").alias("label"), F.max("old").alias("old"))
        target = spread.select(F.col("node").alias("t_node"), F.col("label").alias("t_label"))
        jumped = (spread.join(target, spread["label"] == target["t_node"], "left")
                  .select("node", F.least(F.col("label"), F.coalesce(F.col("t_label"), F.col("label"))).alias("label"),
                          "old")
                  .withColumn("changed", F.col("label") != F.col("old"))
                  .checkpoint())
        labels = jumped.select("node", "label")
        if jumped.where("changed").limit(1).count() == 0:
            break
    return labels.select("node", F.col("label").alias("component"))


def star_edges(sets: DataFrame) -> DataFrame:
    """``(a, b)``: each post's smallest tag linked to each of its other tags.

    A post with k tags gives k - 1 edges that connect the same tags as its
    k(k-1)/2 pairs, which is all that connected groups need.
    """
    first = F.col("tags").getItem(0)
    others = F.slice(F.col("tags"), 2, F.size("tags"))
    return sets.where(F.size("tags") >= 2).select(first.alias("a"), F.explode(others).alias("b"))


def cooccurrence_components(posts: DataFrame) -> DataFrame:
    """``(tag, component, size)`` over the entity-hashtag graph of the posts."""
    sets = tag_sets(posts)
    nodes = sets.select(F.explode("tags").alias("node")).distinct()
    edges = star_edges(sets).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("node").alias("tag"), "component", "size")
