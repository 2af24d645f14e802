"""Near-duplicate clustering with ProbMinHash: signatures, LSH banding, exact verification and connected components.

Texts are lowercased and split on ASCII whitespace. Two texts share an edge if the probability Jaccard similarity of
their count-weighted word shingles meets the threshold; a cluster is a connected component of the resulting graph.

Buckets are neither expanded into all pairs nor capped. Exact duplicates are first collapsed into one node. Each bucket
member is then verified against the bucket's most central member, which resolves a group of near-duplicates in linear
time. That leaves members of the same bucket that are still in different clusters. In a large bucket, two of these
become a candidate pair only if they share a rare shingle or if exact bounds show that frequent shingles alone could
make them similar. False negatives therefore come only from the signatures, at a rate of about 1 in 15,000 for a pair
right at the default threshold.

A text shorter than the shingle size is a single shingle, and all texts without words, including nulls, form one
cluster. Repeated rows are treated as exact duplicates. IDs only label the clusters, so they may be null or non-unique.
Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.candidate_pairs import (
    TILE_NODES,
    find_cross_cluster_pairs,
    pair_with_bucket_centres,
)
from metricwatch.llm.components import joined_with, find_connected_components
from metricwatch.llm.corpus import document_key, or_empty, row_struct
from metricwatch.llm.similarity import (
    SimilarityConfig,
    compute_text_signatures,
    verify_cells,
)
from metricwatch.sources.storage import materialize


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's smallest ID) and ``class_size`` (its row count) for each row.

    Other columns are ignored.
    """
    return _assign_clusters(docs, config).select(
        "key.doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest ID, with all its columns unchanged."""
    representatives = (
        _assign_clusters(docs, config)
        .filter(F.col("key") == F.col("first"))
        .groupBy("key")
        .count()
    )
    rows = docs.select(row_struct(), document_key().alias("key")).join(
        materialize(representatives).hint("shuffle_hash"), "key"
    )
    # dropDuplicates sorts its input, so apply it only to keys that occur more than once.
    return (
        rows.filter("count = 1")
        .union(rows.filter("count > 1").dropDuplicates(["key"]))
        .select("row.*")
    )


def _assign_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each input row's ``key``, the key of its cluster's representative (``first``) and ``class_size``."""
    texts = docs.select(
        document_key().alias("key"), F.make_valid_utf8(or_empty("text")).alias("text")
    )
    schema = f"key {dict(texts.dtypes)['key']}, digest binary, buckets array<bigint>, sketch array<bigint>"
    signatures = materialize(
        texts.mapInArrow(partial(compute_text_signatures, config), schema)
    )
    nodes = materialize(
        signatures.groupBy("digest")
        .agg(
            _min_key("key"),
            F.count("*").alias("copies"),
            *(F.first(c).alias(c) for c in ("buckets", "sketch")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    nodes_with_roots = _with_roots(
        nodes.select("digest", "key", "copies", "node"),
        _connect_similar_nodes(nodes, texts, config),
    )
    clusters = nodes_with_roots.groupBy("root").agg(
        _min_key("key").alias("first"), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = joined_with(
        nodes_with_roots.select("digest", "root"), clusters, "root"
    )
    return (
        signatures.select("key", "digest")
        .join(clusters_by_digest, "digest")
        .select("key", "first", "class_size")
    )


def _min_key(key: str) -> Column:
    """Aggregate to the smallest document key, ordering null IDs last."""
    return F.min(F.struct(F.col(f"{key}.doc_id").isNull(), key))[key].alias(key)


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _connect_similar_nodes(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the component root of every non-root node in the similarity graph."""
    bucket_entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_sizes = (
        bucket_entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    bucket_entries = materialize(joined_with(bucket_entries, bucket_sizes, "bucket"))

    # Salt each node's largest bucket into tiles of bounded size, so that near-duplicates are co-located in few tiles.
    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("home.size") / TILE_NODES))
    candidates = materialize(
        bucket_entries.groupBy("node")
        .agg(
            F.sum("size").alias("centrality"),
            F.array_max(F.collect_list(F.struct("size", "bucket"))).alias("home"),
            F.collect_list("bucket").alias("buckets"),
        )
        .select(
            "node",
            "centrality",
            "buckets",
            F.xxhash64("home.bucket", salt).alias("tile"),
        )
        .join(nodes.select("node", "key", "sketch"), "node")
    )
    candidate_keys = candidates.select("key", "node").hint("shuffle_hash")
    texts = materialize(texts.join(candidate_keys, "key").select("node", "text"))
    members = candidates.drop("key").withColumn("bucket", F.explode("buckets"))

    roots = find_connected_components(
        _verify_pairs(pair_with_bucket_centres(members, config), texts, config)
    )
    cross_cluster_pairs = find_cross_cluster_pairs(
        _with_roots(members, roots), texts, config
    )
    return find_connected_components(
        roots.union(_verify_pairs(cross_cluster_pairs, texts, config))
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs that meet the similarity threshold.

    All pairs between two tiles are grouped into a cell, so each text is shuffled once per cell that needs it.
    """
    cell = F.xxhash64(F.least("tile", "other_tile"), F.greatest("tile", "other_tile"))
    ordered_pair = F.struct(
        F.least("node", "other_node").alias("lesser"),
        F.greatest("node", "other_node").alias("greater"),
    )
    partners = F.filter("pairs", lambda pair: pair["greater"] == F.col("node"))[
        "lesser"
    ]
    return (
        pairs.groupBy(cell.alias("cell"))
        .agg(F.collect_set(ordered_pair).alias("pairs"))
        .withColumn("node", F.explode(F.array_union("pairs.lesser", "pairs.greater")))
        .select("cell", "node", partners.alias("partners"))
        .join(texts, "node")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(partial(verify_cells, config), "node bigint, partner bigint")
    )
