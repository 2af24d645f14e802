"""Model registry jobs: best-run selection, promotion, version resolution and export."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.operators.versions import (
    has_alias,
    has_model,
    merge_runs,
    select_best_runs,
    filter_promotable_runs,
    resolve_selectors,
)
from metricwatch.registry import Registry
from metricwatch.sources.artifacts import load_models, save_models
from metricwatch.sources.storage import materialize, resolve_output_dir
from metricwatch.sources.tables import read_table
from metricwatch.vocabulary import MODEL_NAME, PRODUCTION

__all__ = [
    "best_runs",
    "register_and_promote",
    "promote_version",
    "registry_resolve",
    "model_export_reload",
]

log = logging.getLogger(__name__)


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's best logged training run by F1, breaking ties by precision."""
    return select_best_runs(read_table(spark, data_dir, "training_runs"))


def register_and_promote(
    spark: SparkSession, data_dir: str, *, registry: str | None = None
) -> DataFrame:
    """Merge finished training runs into the registry and point each model's 'prod' alias at its best version.

    Runs are read from both the data directory and the registry's run log. Models trained into this
    registry are also served from it, so only their loadable versions are eligible for 'prod'.
    Changes are published atomically. Nothing is written if there are no changes, such as on a rerun.
    """
    model_registry = Registry(spark, resolve_output_dir(spark, registry), data_dir)
    versions = model_registry.versions()
    registry_runs = model_registry.logged_runs()
    runs = registry_runs.unionByName(
        read_table(spark, data_dir, "training_runs").join(
            registry_runs, "training_id", "left_anti"
        )
    )
    merged_df = materialize(
        merge_runs(
            versions, runs, filter_promotable_runs(runs, versions, served=registry_runs)
        )
    )
    changed_df = merged_df.filter(F.col("action") != "unchanged")
    n_changed, n_unloadable = changed_df.agg(
        F.count("*"), F.count_if(has_alias(PRODUCTION) & ~has_model())
    ).first()
    if n_unloadable:
        log.warning(
            "'prod' of %d models moves to a run without a saved model, which no job can load",
            n_unloadable,
        )
    if n_changed:
        model_registry.publish(merged_df.drop("action"))
    return merged_df.select("model_name", "version", "training_id", "aliases", "action")


def promote_version(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str,
    version: int,
    model_name: str = MODEL_NAME,
    alias: str = PRODUCTION,
) -> DataFrame:
    """Point an alias at the given version, for promotion or rollback, and return the model's versions."""
    model_registry = Registry(spark, registry, data_dir)
    model_registry.set_alias(model_name, version, alias)
    return (
        model_registry.versions()
        .filter(F.col("model_name") == model_name)
        .select("model_name", "version", "aliases")
    )


def registry_resolve(
    spark: SparkSession, data_dir: str, *, registry: str | None = None
) -> DataFrame:
    """Resolve each model's latest and production versions to the metadata a scoring job needs."""
    model_registry = Registry(spark, registry, data_dir)
    return resolve_selectors(model_registry.versions(), model_registry.nodes())


def model_export_reload(
    spark: SparkSession,
    data_dir: str,
    *,
    registry: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export each registered model as a self-contained artifact, reload it and return its tree nodes."""
    export_dir = f"{resolve_output_dir(spark, output)}/exported_models"
    model_registry = Registry(spark, registry, data_dir)
    save_models(model_registry.versions(), model_registry.nodes(), export_dir)
    metadata, nodes = load_models(spark, export_dir)
    scaler_entry = F.get("scaler", F.col("feature_no").cast("int"))
    return nodes.join(metadata, "model_id").select(
        "model_name",
        "version",
        "tree_no",
        "node_no",
        *[scaler_entry[name].alias(name) for name in ("feature", "center", "scale")],
        "split",
        "left_no",
        "right_no",
        "n_rows",
        "depth",
        "sample_size",
        "threshold",
    )
