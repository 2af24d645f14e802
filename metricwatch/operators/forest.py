"""Distributed training and scoring for any number of isolation forests at once.

Each row is assigned to a model by ``model_id``, so global, per-workload and per-week models share
one code path. Training shuffles a few hundred rows per tree, regardless of input size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from metricwatch.operators.quantiles import OverlappingGroups
from metricwatch.operators.training_data import (
    SEED,
    fit_scalers,
    pack_scaler_agg,
    scaled_feature_exprs,
)
from metricwatch.operators.trees import (
    NODE_COLUMNS,
    as_matrix,
    grow_tree,
    pack_forest,
    score_matrix,
)
from metricwatch.sources.storage import (
    broadcast_if_small,
    materialize,
    materialize_summary,
)
from metricwatch.sources.tables import SCHEMAS
from metricwatch.vocabulary import MODEL_FEATURES

SAMPLE_SIZE = 256
MIN_FITTED_ROWS = 2
# A packed node takes about 250 bytes, so this caps a broadcast at roughly 50 MB.
BROADCAST_NODE_LIMIT = 200_000
ROWS_PER_SHARD = 200_000


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters. ``contamination`` is the fraction of training rows to flag as anomalies."""

    n_estimators: int = 100
    contamination: float = 0.148
    max_features: float = 1.0
    seed: int = SEED

    def __post_init__(self):
        if self.n_estimators < 1:
            raise ValueError("n_estimators must be at least 1")
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must be in (0, 0.5]")
        if not 0 < self.max_features <= 1:
            raise ValueError("max_features must be in (0, 1]")
        if self.seed < 0:
            raise ValueError("seed must not be negative")


DEFAULT_SETTINGS = ForestSettings()
PRODUCTION_SETTINGS = ForestSettings(n_estimators=150, contamination=0.08)


@dataclass(frozen=True)
class Forests:
    """Fitted models, stored as two tables keyed by ``model_id``.

    ``heads`` has one metadata row per model, with its ``scaler`` and ``sample_size``; ``nodes`` has
    the trees. ``features`` lists every column used by any model. Models are ``nested`` if they share
    a scaler and each model's trees are a prefix of the largest model's.
    """

    heads: DataFrame
    nodes: DataFrame
    features: tuple[str, ...] = MODEL_FEATURES
    nested: bool = False

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` using each row's ``model_id``; higher is more anomalous.

        The score is null if the model doesn't exist or one of its features is non-finite. Models
        are broadcast if small enough, and otherwise cogrouped with shards of their rows. Streaming
        input always uses a broadcast: it is scored by a few selected model versions, whose size
        depends on their tree counts rather than on data volume.
        """
        if rows.isStreaming:
            return self._score_in_place(rows, self._shipped(self.nodes.toArrow()))
        return (
            self._score_in_shards(rows)
            if self._broadcast is None
            else self._score_in_place(rows, self._broadcast)
        )

    def score_with_each(
        self, rows: DataFrame, *columns: str, ids: tuple[Column, Column] | None = None
    ) -> DataFrame:
        """Score all rows with every model, returning ``columns``, ``model_id`` and a non-null ``anomaly_score``.

        ``ids`` restricts each row to an inclusive range of model IDs. Each feature batch is sent to
        Python once for all models, and only the scores are exploded.
        """
        min_id, max_id = ids or (
            F.lit(int(bound))
            for bound in (np.iinfo(np.int64).min, np.iinfo(np.int64).max)
        )
        if self._broadcast is None:
            exploded_ids = F.explode(
                self.heads.agg(F.collect_list("model_id")).scalar()
            )
            pairs = rows.withColumn("model_id", exploded_ids).filter(
                F.col("model_id").between(min_id, max_id)
            )
            scored = self.score(
                pairs.select(*columns, *self.features, "model_id")
            ).drop(*self.features)
            return scored.filter(F.isnotnull("anomaly_score"))
        broadcast_models = self._broadcast
        score_all_rows = ids is None

        @F.arrow_udf("array<struct<model_id:bigint,anomaly_score:double>>")
        def isolation_scores(
            min_ids: pa.Array, max_ids: pa.Array, *values: pa.Array
        ) -> pa.Array:
            matrix = as_matrix(values)
            model_ids = np.array(list(broadcast_models.value), np.int64)
            totals_cache = {}
            scores = np.full((len(matrix), len(model_ids)), np.nan)
            for model_idx, (model_id, forest) in enumerate(
                broadcast_models.value.items()
            ):
                row_mask = (min_ids.to_numpy() <= model_id) & (
                    model_id <= max_ids.to_numpy()
                )
                scores[row_mask, model_idx] = score_matrix(
                    forest, matrix[row_mask], totals_cache if score_all_rows else None
                )
            row_idx, model_idx = np.nonzero(~np.isnan(scores))
            pairs = pa.StructArray.from_arrays(
                [model_ids[model_idx], scores[row_idx, model_idx]],
                ["model_id", "anomaly_score"],
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(row_idx, np.arange(len(matrix) + 1)), pairs
            )

        scores = isolation_scores.asNondeterministic()(min_id, max_id, *self.features)
        return rows.select(*columns, scores.alias("_scores")).select(
            *columns, F.inline("_scores")
        )

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        nodes = self.nodes.limit(BROADCAST_NODE_LIMIT + 1).toArrow()
        return None if nodes.num_rows > BROADCAST_NODE_LIMIT else self._shipped(nodes)

    def _shipped(self, nodes: pa.Table) -> Broadcast:
        nodes = nodes.sort_by("model_id")
        model_ids = nodes["model_id"].to_numpy()

        def get_model_nodes(model_id: int) -> pa.Table:
            return nodes[
                np.searchsorted(model_ids, model_id, "left") : np.searchsorted(
                    model_ids, model_id, "right"
                )
            ]

        model_metadata = self.heads.select(
            "model_id", "scaler", "sample_size"
        ).collect()
        packed, prefix_forest = {}, None
        for model_id, scaler, sample_size in sorted(
            model_metadata, key=lambda row: len(get_model_nodes(row.model_id))
        ):
            if not len(get_model_nodes(model_id)):
                raise LookupError(f"model {model_id} has no trees")
            packed[model_id] = pack_forest(
                get_model_nodes(model_id),
                scaler,
                sample_size,
                self.features,
                prefix_forest,
            )
            prefix_forest = packed[model_id] if self.nested else None
        return self.nodes.sparkSession.sparkContext.broadcast(packed)

    def _score_in_place(
        self, rows: DataFrame, broadcast_models: Broadcast
    ) -> DataFrame:
        @F.arrow_udf("double")
        def isolation_score(model_id: pa.Array, *columns: pa.Array) -> pa.Array:
            matrix = as_matrix(columns)
            model_ids = model_id.to_numpy()
            scores = np.full(len(matrix), np.nan)
            for current_id in broadcast_models.value.keys() & set(
                np.unique(model_ids).tolist()
            ):
                row_mask = model_ids == current_id
                scores[row_mask] = score_matrix(
                    broadcast_models.value[current_id], matrix[row_mask]
                )
            return pa.array(scores, mask=np.isnan(scores))

        # Mark the UDF nondeterministic so the optimizer doesn't copy it into filters and score rows twice.
        return rows.withColumn(
            "anomaly_score",
            isolation_score.asNondeterministic()("model_id", *self.features),
        )

    def _score_in_shards(self, rows: DataFrame) -> DataFrame:
        features = self.features

        def score_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
            scores = np.full(shard.num_rows, np.nan)
            if shard.num_rows and model.num_rows:
                metadata = model["head"].drop_null()[0].as_py()
                forest = pack_forest(
                    model, metadata["scaler"], metadata["sample_size"], features
                )
                scores = score_matrix(forest, as_matrix(shard.select(features).columns))
            return shard.drop_columns("_shard").append_column(
                "anomaly_score", pa.array(scores, mask=np.isnan(scores))
            )

        shard_counts = broadcast_if_small(
            rows.groupBy("model_id").agg(
                F.ceil(F.count("*") / ROWS_PER_SHARD).alias("_shards")
            )
        )
        sharded = rows.join(shard_counts, "model_id").select(
            *rows.columns, F.pmod(F.xxhash64(*rows.columns), "_shards").alias("_shard")
        )
        root_metadata = F.when(
            F.col("node_no") == 0, F.struct("scaler", "sample_size")
        ).alias("head")
        shard_ids = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1)).alias(
            "_shard"
        )
        models = self.nodes.join(
            self.heads.select("model_id", "scaler", "sample_size"), "model_id"
        )
        model_replicas = models.join(shard_counts, "model_id").select(
            *self.nodes.columns, root_metadata, shard_ids
        )
        schema = StructType(
            [*rows.schema.fields, StructField("anomaly_score", DoubleType())]
        )
        cogrouped = sharded.groupBy("model_id", "_shard").cogroup(
            model_replicas.groupBy("model_id", "_shard")
        )
        return cogrouped.applyInArrow(score_shard, schema.toNullable())


def join_model_metadata(
    rows: DataFrame, model_metadata: DataFrame, *columns: str
) -> DataFrame:
    """Left-join ``columns`` from the materialized model metadata on ``model_id``; they are null for unknown models."""
    if len(model_metadata.take(2)) > 1:
        return rows.join(
            broadcast_if_small(model_metadata).select("model_id", *columns),
            "model_id",
            "left",
        )
    single_model = F.col("_head")
    metadata_columns = {
        name: F.when(single_model["model_id"] == F.col("model_id"), single_model[name])
        for name in columns
    }
    metadata_subquery = model_metadata.select(F.struct("model_id", *columns)).scalar()
    return (
        rows.withColumn("_head", metadata_subquery)
        .withColumns(metadata_columns)
        .drop("_head")
    )


def _deterministic_uniform(salt: str, seed: int, *key_columns: str) -> Column:
    """Return a hash-based uniform value in (0, 1) that is reproducible across task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"{salt} {seed}"), *key_columns), 12)
        + 0.5
    ) / 2.0**52


def _sampling_probability() -> Column:
    return F.least(
        (SAMPLE_SIZE + 10 * math.sqrt(SAMPLE_SIZE)) / F.col("n_fitted"), F.lit(1.0)
    )


def _first_candidate_tree(seed: int) -> Column:
    return F.zeroifnull(
        F.floor(
            F.log(_deterministic_uniform("first tree", seed, "row_id"))
            / F.log1p(-_sampling_probability())
        )
    )


def sample_tree_candidates(
    rows: DataFrame,
    model_metadata: DataFrame,
    features: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    """Draw an independent Bernoulli sample of candidate rows for each tree.

    A tree gets 416 candidates on average; the probability of fewer than the required 256 is below 1e-15.
    Each row's first tree is drawn directly from a geometric distribution, so a single hash filters out
    nearly all rows of a large input, and only the remaining rows are sampled for later trees.
    """
    seed = settings.seed
    last_tree = settings.n_estimators - 1
    first_tree = F.col("first_tree")
    tree_no = F.col("tree_no")
    return (
        join_model_metadata(rows, model_metadata, "scaler", "n_fitted")
        .filter(F.isnotnull("n_fitted"))
        .withColumns(
            {
                "chance": _sampling_probability(),
                "first_tree": _first_candidate_tree(seed),
            }
        )
        .filter(first_tree <= last_tree)
        .selectExpr(
            "model_id",
            "row_id",
            "chance",
            "first_tree",
            *scaled_feature_exprs(features),
        )
        .withColumn("tree_no", F.explode(F.sequence(first_tree, F.lit(last_tree))))
        .filter(
            (tree_no == first_tree)
            | (
                _deterministic_uniform("later tree", seed, "row_id", "tree_no")
                < F.col("chance")
            )
        )
        .select(
            "model_id",
            "tree_no",
            _deterministic_uniform("draw", seed, "row_id", "tree_no").alias("lot"),
            *features,
        )
    )


def fit_forests(
    rows: DataFrame,
    features: Sequence[str],
    settings: ForestSettings = DEFAULT_SETTINGS,
    overlap: OverlappingGroups | None = None,
) -> Forests:
    """Fit a scaler and a forest for each ``model_id`` with at least two rows.

    Rows must have a ``row_id`` and finite features. Each tree samples its rows without replacement
    and depends only on the seed, its tree number and the set of rows, not on row order, other
    models or the number of trees. With ``overlap``, each row must list the model with the fewest
    rows first.
    """
    features, seed, max_features = tuple(features), settings.seed, settings.max_features

    def fit_tree(key: tuple[pa.Scalar, ...], candidates: pa.Table) -> pa.Table:
        model_id, tree_no = (part.as_py() for part in key)
        sample_indices = np.argsort(candidates["lot"].to_numpy())[:SAMPLE_SIZE]
        sample = as_matrix(candidates.select(features).columns)[sample_indices]
        nodes = grow_tree(sample, max_features, np.random.default_rng([seed, tree_no]))
        key_columns = {
            "model_id": [model_id] * len(nodes),
            "tree_no": [tree_no] * len(nodes),
        }
        return pa.table({**key_columns, **dict(zip(NODE_COLUMNS, zip(*nodes)))})

    rows = rows.select(overlap.by if overlap else "model_id", "row_id", *features)
    model_metadata = materialize_summary(
        fit_scalers(rows, features, ["model_id"], overlap=overlap)
        .groupBy("model_id")
        .agg(pack_scaler_agg().alias("scaler"), F.max("n").alias("n_fitted"))
        .filter(F.col("n_fitted") >= MIN_FITTED_ROWS)
        .withColumn("sample_size", F.least("n_fitted", F.lit(SAMPLE_SIZE)))
    )
    if overlap:
        # Filter before exploding: a row not sampled for its smallest model is not sampled for any larger one.
        with_smallest_model = join_model_metadata(
            rows.withColumn("model_id", F.get(overlap.members, 0)),
            model_metadata,
            "n_fitted",
        )
        rows = overlap.unfold(
            with_smallest_model.filter(
                _first_candidate_tree(seed) < settings.n_estimators
            ).drop("n_fitted")
        )
    candidates_by_tree = sample_tree_candidates(
        rows, model_metadata, features, settings
    ).groupBy("model_id", "tree_no")
    return Forests(
        model_metadata,
        materialize(candidates_by_tree.applyInArrow(fit_tree, SCHEMAS["model_nodes"])),
        features,
    )


def with_model_id(rows: DataFrame, model_id: int) -> DataFrame:
    """Assign all rows to one model."""
    return rows.withColumn("model_id", F.lit(model_id).cast("bigint"))
