"""Tests for model registry versions, aliases and artifacts."""

import pytest

from metricwatch.plans import models, train
from metricwatch.registry import Registry
from metricwatch.sources.artifacts import IncompleteArtifact, load_models, save_models
from metricwatch.vocabulary import MODEL_NAME
from tests.support import assert_same_rows, column


def test_load_resolves_version_selectors(spark, awkward_dir):
    registry = Registry(spark, base=awkward_dir)
    versions = [
        registry.load(MODEL_NAME, selector).entry.version
        for selector in ("latest", "prod", "preprod", "1")
    ]
    assert versions == [3, 1, 3, 1]
    with pytest.raises(LookupError, match="no version 'prod'"):
        registry.load("lite", "prod")


def test_promotion_and_rollback_update_only_prod_alias(spark, awkward_dir, tmp_path):
    def promote(version):
        versions_df = models.promote_version(
            spark, awkward_dir, registry=str(tmp_path), version=version
        )
        return column(versions_df, "aliases", "version")

    assert promote(3) == [["stable"], ["preprod", "prod"]]
    assert promote(1) == [["prod", "stable"], ["preprod"]]
    with pytest.raises(LookupError):
        promote(2)


def test_register_and_promote_is_idempotent(spark, awkward_dir, tmp_path):
    first_df = models.register_and_promote(spark, awkward_dir, registry=str(tmp_path))
    files_before = set(tmp_path.rglob("*"))
    second_df = models.register_and_promote(spark, awkward_dir, registry=str(tmp_path))
    assert set(column(second_df, "action")) == {"unchanged"}
    assert set(tmp_path.rglob("*")) == files_before
    assert_same_rows(second_df.drop("action"), first_df.drop("action"))
    with pytest.raises(LookupError, match="without a model"):
        Registry(spark, str(tmp_path), awkward_dir).load("new")


@pytest.mark.parametrize("part", ["head", "nodes"])
def test_load_rejects_incomplete_artifact(spark, awkward_dir, tmp_path, part):
    registry = Registry(spark, base=awkward_dir)
    models_dir = tmp_path / "models"
    save_models(registry.versions(), registry.nodes(), str(models_dir))
    next((models_dir / f"model_id=7/part={part}").glob("*.parquet")).rename(
        tmp_path / "mislaid.parquet"
    )
    with pytest.raises(IncompleteArtifact, match="model 7"):
        load_models(spark, str(models_dir))
    assert column(load_models(spark, str(models_dir), model_id=3)[0], "model_name") == [
        "lite"
    ]


def test_merging_runs_after_sweep_keeps_prod_model_loadable(
    spark, awkward_dir, tmp_path
):
    sweep_df = train.sweep_and_promote(spark, awkward_dir, registry=str(tmp_path))
    merged_df = models.register_and_promote(spark, awkward_dir, registry=str(tmp_path))
    assert "inserted" in column(
        merged_df.filter(f"model_name = '{MODEL_NAME}'"), "action"
    )
    prod_model = Registry(spark, str(tmp_path), awkward_dir).load(MODEL_NAME, "prod")
    assert prod_model.entry.version in (
        1,
        3,
        *column(sweep_df.filter("promoted"), "version"),
    )
