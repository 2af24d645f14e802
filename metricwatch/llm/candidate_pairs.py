"""Candidate pair generation within signature buckets, without enumerating all pairs.

A member row has ``bucket``, ``node``, ``tile``, ``sketch`` and all of the node's shared ``buckets``. A pair row has the
node, tile and sketch of both members, with the second member's columns prefixed by ``other_``.
"""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.blocks import MESSAGE_SCHEMA, apply_per_bucket
from metricwatch.llm.components import joined_with
from metricwatch.llm.similarity import (
    SHINGLES_AT_ONCE,
    SKETCH_BITS,
    SimilarityConfig,
    count_singleton_shingles,
    extract_shingles,
    emit_shingle_counts,
)
from metricwatch.sources.storage import materialize

TILE_NODES = 128
_MEMBER_COLUMNS = ("node", "tile", "sketch")
_PAIR_COLUMNS = (*_MEMBER_COLUMNS, "other_node", "other_tile", "other_sketch")
_BOUND_COLUMNS = ("offer", "need", "oddity")
_SHINGLE_COUNT_SCHEMA = "node bigint, root bigint, weight bigint, shingle bigint, n_holders bigint, n_rare bigint"
# Maximum document frequency of a rare shingle, and also the maximum size of a small bucket.
_MAX_RARE_DOC_FREQ = 16
_SKETCH_DEVIATIONS = 4.5


def _alias_as_other(*names: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in names]


def pair_with_bucket_centres(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each member with its bucket's centre: the member with the most shared buckets, likely the original."""
    centre = F.max_by(
        F.struct(*_alias_as_other(*_MEMBER_COLUMNS)), F.struct("centrality", "node")
    ).alias("centre")
    centres = members.groupBy("bucket").agg(centre).select("bucket", "centre.*")
    return (
        joined_with(members, centres, "bucket")
        .filter("node != other_node")
        .filter(_passes_sketch_filter(config))
    )


def find_cross_cluster_pairs(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find all potentially similar pairs in each bucket that are not yet in the same cluster."""
    mixed_buckets = (
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("root", F.struct("count", "root")).alias("main_root"),
            F.sum("count").alias("size"),
            F.count("*").alias("n_classes"),
        )
        .filter("n_classes > 1")
    )
    members = materialize(joined_with(members, mixed_buckets, "bucket"))
    is_large = F.col("size") > _MAX_RARE_DOC_FREQ
    shingled = _shingle_and_colocate(members.filter(is_large), texts, config)
    rare_groups = _group_rare_shingles(shingled)

    large = members.filter(is_large).join(
        _compute_similarity_bounds(shingled, rare_groups, config), "node"
    )
    loosest_bounds = large.groupBy("bucket").agg(
        F.max("offer").alias("other_offer"),
        F.min("need").alias("other_need"),
        F.min("oddity").alias("other_oddity"),
    )
    large = (
        joined_with(large, loosest_bounds, "bucket")
        .filter(_within_bounds(config))
        .select(large.columns)
    )
    small = members.filter(~is_large).withColumns(
        dict.fromkeys(_BOUND_COLUMNS, F.lit(0.0))
    )
    candidates = materialize(large.unionByName(small))
    return _pair_minority_members(candidates, config).union(
        _find_rare_shingle_pairs(shingled, rare_groups, config)
    )


def _shingle_and_colocate(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per node with its ``shingles`` and ``weights``, colocating similar texts.

    Nodes are grouped by the dominant cluster of their largest bucket. Each group is salted into chunks of about one
    tile, and each chunk is stored contiguously.
    """
    group_key = F.max_by("main_root", F.struct("size", "bucket")).alias("kin")
    nodes = members.groupBy(*_MEMBER_COLUMNS, "root").agg(group_key)
    partition_key = F.xxhash64(
        "kin", F.pmod(F.xxhash64("node"), F.ceil(F.col("count") / TILE_NODES))
    )
    schema = f"{nodes.drop('kin').schema.toNullable().toDDL()}, shingles array<bigint>, weights array<bigint>"
    return materialize(
        joined_with(nodes, nodes.groupBy("kin").count(), "kin")
        .select(*_MEMBER_COLUMNS, "root", partition_key.alias("lot"))
        .join(texts, "node")
        .repartition("lot")
        .sortWithinPartitions("lot")
        .drop("lot")
        .mapInArrow(partial(extract_shingles, config), schema)
    )


def _group_rare_shingles(shingled: DataFrame) -> DataFrame:
    """Count rare shingles (``n_rare``), grouped by the nodes that contain them and their weights (``holders``).

    Shingles common to near duplicates are aggregated map-side and never exploded to one row per text. Most others
    come from edits unique to one text; these are shuffled as packed messages and reduced to counts. Only shingles
    shared by a few texts therefore need a second lookup.
    """
    node_shingles = shingled.select("node", "root", "shingles", "weights")
    n_receivers = (
        1
        + (node_shingles.agg(F.sum(F.size("shingles"))).first()[0] or 0)
        // SHINGLES_AT_ONCE
    )
    messages = node_shingles.mapInArrow(
        partial(emit_shingle_counts, _MAX_RARE_DOC_FREQ, n_receivers), MESSAGE_SCHEMA
    )
    counts = materialize(
        apply_per_bucket(messages, count_singleton_shingles, _SHINGLE_COUNT_SCHEMA)
    )
    posting_cols = ("node", "root", "weight")
    postings = counts.filter("shingle IS NOT NULL")
    singletons = (
        counts.filter("shingle IS NULL")
        .groupBy(*posting_cols)
        .agg(F.sum("n_rare").alias("n_rare"))
    )
    rare = (
        postings.groupBy("shingle")
        .agg(F.sum("n_holders").alias("n_holders"))
        .filter(F.col("n_holders") <= _MAX_RARE_DOC_FREQ)
    )
    shared = (
        joined_with(postings, rare.select("shingle"), "shingle", "semi")
        .groupBy("shingle")
        .agg(F.sort_array(F.collect_set(F.struct(*posting_cols))).alias("holders"))
        .groupBy("holders")
        .agg(F.count("*").alias("n_rare"))
    )
    return materialize(
        shared.union(singletons.select(F.array(F.struct(*posting_cols)), "n_rare"))
    )


def _find_rare_shingle_pairs(
    shingled: DataFrame, rare_groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find cross-cluster pairs that share a rare shingle."""
    other_nodes = F.filter("holders", lambda posting: posting["root"] > F.col("root"))[
        "node"
    ]
    return (
        rare_groups.select("holders", F.inline("holders"))
        .select("node", F.explode(other_nodes).alias("other_node"))
        .distinct()
        .join(shingled.select(*_MEMBER_COLUMNS), "node")
        .join(shingled.select(*_alias_as_other(*_MEMBER_COLUMNS)), "other_node")
        .filter(_passes_sketch_filter(config))
        .select(*_PAIR_COLUMNS)
    )


def _compute_similarity_bounds(
    shingled: DataFrame, rare_groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute per-node terms for two upper bounds on the similarity of texts x and y that share no rare shingle.

    Let a text have n distinct shingles, c of them common, and e repetitions. The first bound is
    (c_x + e_x + e_y) / (n_x + n_y - c_x), which is tight without repetitions. It reaches the threshold t if
    offer_x >= need_y, where ``need`` = t n - e and ``offer`` = (1 + t) c - need. The second bound is
    1 / (1 + oddity_x + oddity_y), where ``oddity`` is the ratio of rare to common shingle weight. It is tight when one
    shingle dominates.
    """
    rare_totals = (
        rare_groups.select(F.inline("holders"), "n_rare")
        .groupBy("node")
        .agg(
            F.sum("n_rare").alias("n_rare"),
            F.expr("sum(n_rare * weight) AS rare_weight"),
        )
    )
    threshold = config.lower_limit
    n_shingles = F.col("n_shingles")
    rare_weight = F.zeroifnull("rare_weight")
    required = threshold * n_shingles - (F.col("weight") - n_shingles)
    available = (1 + threshold) * (n_shingles - F.zeroifnull("n_rare")) - required
    rare_ratio = F.coalesce(
        F.try_divide(rare_weight, F.col("weight") - rare_weight), F.lit(math.inf)
    )
    return (
        shingled.selectExpr(
            "node",
            "size(weights) AS n_shingles",
            "aggregate(weights, 0L, (a, b) -> a + b) AS weight",
        )
        .join(rare_totals, "node", "left")
        .select(
            "node",
            available.alias("offer"),
            required.alias("need"),
            rare_ratio.alias("oddity"),
        )
    )


def _within_bounds(config: SimilarityConfig) -> Column:
    """Return false if the upper bounds rule out a pair, assuming it shares no rare shingle."""
    passes_weight_bound = (
        config.lower_limit * (1 + F.col("oddity") + F.col("other_oddity")) <= 1
    )
    return F.expr("offer >= other_need AND other_offer >= need") & passes_weight_bound


def _pair_minority_members(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair members outside their bucket's largest cluster with possible matches, emitting each pair in one bucket."""
    n_salts = F.ceil(F.col("size") / TILE_NODES)
    columns = (*_MEMBER_COLUMNS, "buckets", "root", *_BOUND_COLUMNS)
    minority_members = members.filter("root != main_root").select(
        "bucket",
        "main_root",
        *_alias_as_other(*columns),
        F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("salt"),
    )
    return (
        members.select(
            "bucket", *columns, F.pmod(F.xxhash64("node"), n_salts).alias("salt")
        )
        .join(minority_members, ["bucket", "salt"])
        .filter("root = main_root OR root < other_root")
        .filter(_within_bounds(config) & _passes_sketch_filter(config))
        .filter("bucket = array_min(array_intersect(buckets, other_buckets))")
        .select(*_PAIR_COLUMNS)
    )


def _passes_sketch_filter(config: SimilarityConfig) -> Column:
    """Return false if a pair's sketches differ in too many registers for the texts to plausibly be similar."""
    n_words = math.ceil(config.n_registers / 64)
    bits = [
        F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])
        for i in range(SKETCH_BITS * n_words)
    ]
    mismatches = sum(
        F.bit_count(reduce(lambda a, b: a.bitwiseOR(b), bits[word::n_words]))
        for word in range(n_words)
    )
    expected = config.n_registers * (1 - config.threshold)
    return mismatches <= expected + _SKETCH_DEVIATIONS * math.sqrt(
        expected * config.threshold
    )
