"""Training run selection and model version promotion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.functions.numbers import finite_or_null, parse_decimal, parse_int
from metricwatch.operators.ordering import add_row_numbers
from metricwatch.vocabulary import PRODUCTION

FINISHED = "FINISHED"


def has_alias(alias: str) -> Column:
    """Check whether a version's ``aliases`` contain an exact match for ``alias``."""
    return F.array_contains("aliases", alias)


def update_aliases(alias: str, condition: Column) -> Column:
    """Return the sorted ``aliases``, adding ``alias`` if ``condition`` is true and removing it if false; null does neither."""
    updated = F.when(condition, F.array_append("aliases", alias)).when(
        ~condition, F.array_remove("aliases", alias)
    )
    return F.sort_array(F.array_distinct(F.coalesce(updated, "aliases")))


def run_rank(tiebreaker: str) -> Column:
    """Return a run's ranking key (higher is better): F1, then precision, then the lowest ``tiebreaker``."""
    return F.struct("f1_score", "precision", F.bitwise_not(tiebreaker))


def select_best_runs(runs: DataFrame) -> DataFrame:
    """Select the finished run with the highest finite F1 per model name, with its main parameters and metrics."""
    metric_names = ("f1_score", "precision", "recall", "roc_auc")
    candidates = (
        runs.filter(F.col("status") == FINISHED)
        .withColumns(
            {
                name: finite_or_null(F.try_element_at("metrics", F.lit(name)))
                for name in metric_names
            }
        )
        .withColumns(
            {
                name: F.try_element_at("params", F.lit(name))
                for name in ("n_estimators", "contamination")
            }
        )
        .filter(F.isnotnull("f1_score"))
    )
    best_run = F.max_by(
        F.struct("training_id", "n_estimators", "contamination", *metric_names),
        run_rank("training_id"),
    )
    return (
        candidates.groupBy("model_name")
        .agg(best_run.alias("best"), F.count("*").alias("n_candidates"))
        .select(
            "model_name",
            "best.training_id",
            "n_candidates",
            parse_int(F.col("best.n_estimators")).alias("n_estimators"),
            parse_decimal(F.col("best.contamination")).alias("contamination"),
            *[f"best.{name}" for name in metric_names],
        )
    )


def has_model() -> Column:
    """Check whether a version has a loadable model; versions registered from only a run log do not."""
    return (F.size("scaler") > 0).eqNullSafe(True)


def filter_promotable_runs(
    runs: DataFrame, versions: DataFrame, served: DataFrame
) -> DataFrame:
    """Keep the runs eligible for promotion to 'prod'. Model names in ``served`` require a loadable model."""
    loadable_runs = runs.join(
        versions.filter(has_model()), ["model_name", "training_id"], "left_semi"
    )
    unserved_runs = runs.join(served, "model_name", "left_anti")
    return unserved_runs.unionByName(
        loadable_runs.join(served, "model_name", "left_semi")
    )


def merge_runs(
    versions: DataFrame, runs: DataFrame, promotable_runs: DataFrame
) -> DataFrame:
    """Add unregistered finished runs as versions and move 'prod' to the best of ``promotable_runs`` per model name.

    New versions continue the existing numbering in ``ended_at`` order. ``action`` records each row's merge outcome.
    """
    unregistered_runs = runs.filter(F.col("status") == FINISHED).join(
        versions, "training_id", "left_anti"
    )
    numbered_runs = add_row_numbers(
        unregistered_runs.select("model_name", "training_id", "ended_at"),
        ["model_name", F.col("ended_at").asc_nulls_last(), "training_id"],
        "place",
    )
    version_offsets = (
        numbered_runs.groupBy("model_name")
        .agg(F.min("place").alias("first_place"))
        .join(
            versions.groupBy("model_name").agg(F.max("version").alias("highest")),
            "model_name",
            "left",
        )
    )
    new_versions = numbered_runs.join(version_offsets, "model_name").select(
        "model_name",
        (F.zeroifnull("highest") + F.col("place") - F.col("first_place") + 1).alias(
            "version"
        ),
        "training_id",
        F.col("ended_at").alias("created_at"),
        F.array().cast("array<string>").alias("aliases"),
        F.lit(True).alias("is_new"),
    )
    merged = versions.unionByName(new_versions, allowMissingColumns=True)
    best_versions = (
        merged.join(
            select_best_runs(promotable_runs),
            ["model_name", "training_id"],
            "left_semi",
        )
        .groupBy("model_name")
        .agg(F.max("version").alias("winner"))
    )
    is_promoted = F.col("version") == F.col("winner")
    alias_changed = is_promoted != has_alias(PRODUCTION)
    action = (
        F.when(F.col("is_new"), "inserted")
        .when(alias_changed, "updated")
        .otherwise("unchanged")
    )
    return (
        merged.join(best_versions, "model_name", "left")
        .withColumns(
            {"action": action, "aliases": update_aliases(PRODUCTION, is_promoted)}
        )
        .select(*versions.columns, "action")
    )


def resolve_selectors(versions: DataFrame, nodes: DataFrame) -> DataFrame:
    """Resolve 'latest' and 'prod' to versions for each model name. 'prod' never falls back to the latest version."""
    version = F.struct(
        "version",
        "model_id",
        "sample_size",
        "threshold",
        F.col("scaler.feature").alias("features"),
    )
    selectors = F.create_map(
        F.lit("latest"),
        F.max(version),
        F.lit(PRODUCTION),
        F.max(F.when(has_alias(PRODUCTION), version)),
    )
    tree_counts = nodes.groupBy("model_id").agg(
        F.count_distinct("tree_no").alias("n_trees")
    )
    return (
        versions.groupBy("model_name")
        .agg(selectors.alias("selectors"))
        .select("model_name", F.explode_outer("selectors").alias("selector", "chosen"))
        .select("model_name", "selector", "chosen.*")
        .join(tree_counts, "model_id", "left")
        .select(
            "model_name",
            "selector",
            "model_id",
            "version",
            "sample_size",
            "threshold",
            "features",
            "n_trees",
        )
    )
