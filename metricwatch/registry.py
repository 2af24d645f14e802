"""File-based model registry and training run log on shared storage.

A registry directory contains ``models/`` (one artifact per version), ``versions/`` and the run log.
Every change publishes a full snapshot of the versions table as a new revision with a single rename,
so readers see each alias on exactly one version and never see a version before its artifact exists.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from metricwatch.functions.times import to_epoch_micros, timestamp_literal
from metricwatch.operators.forest import Forests, with_model_id
from metricwatch.operators.versions import FINISHED, has_alias, update_aliases
from metricwatch.sources.artifacts import load_models, save_models
from metricwatch.sources.sinks import publish, read_table_or_empty
from metricwatch.sources.storage import Location, materialize_summary
from metricwatch.sources.tables import SCHEMAS, table_path
from metricwatch.vocabulary import MODEL_NAME, PRODUCTION

LATEST = "latest"

_REVISION_PREFIX = "revision-"


@dataclass(frozen=True)
class Model:
    """A registered model version, loaded for scoring."""

    entry: Row
    forests: Forests

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``detected``; both are null where a required feature isn't finite."""
        scored_df = self.forests.score(with_model_id(df, self.entry.model_id)).drop(
            "model_id"
        )
        return scored_df.withColumn(
            "detected", F.col("anomaly_score") > self.entry.threshold
        )


@dataclass(frozen=True)
class ModelSchedule:
    """Model versions with their effective start times. Each one scores ticks until the next one starts."""

    starts: tuple[int, ...]
    models: tuple[Model, ...]

    def score(self, df: DataFrame) -> DataFrame:
        """Score rows of ``tick``, ``pod`` and features with the model version active at each tick.

        Returns ``tick``, ``pod``, ``anomaly_score``, ``detected`` and ``model_version``.
        """
        unique_forests = {
            model.entry.model_id: model.forests for model in self.models
        }.values()
        forests = Forests(
            reduce(DataFrame.unionByName, [forest.heads for forest in unique_forests]),
            reduce(DataFrame.unionByName, [forest.nodes for forest in unique_forests]),
            tuple(
                dict.fromkeys(
                    name for forest in unique_forests for name in forest.features
                )
            ),
        )
        cutover_times = F.lit(list(self.starts[1:])).cast("array<bigint>")
        model_index = F.size(
            F.filter(cutover_times, lambda start: start <= F.unix_micros("tick"))
        )

        def get_model_field(name: str, data_type: str) -> Column:
            return F.lit([model.entry[name] for model in self.models])[
                F.col("turn")
            ].cast(data_type)

        scored_df = forests.score(
            df.withColumn("turn", model_index).withColumn(
                "model_id", get_model_field("model_id", "bigint")
            )
        )
        return scored_df.select(
            "tick",
            "pod",
            "anomaly_score",
            (F.col("anomaly_score") > get_model_field("threshold", "double")).alias(
                "detected"
            ),
            get_model_field("version", "bigint").alias("model_version"),
        )


class Registry:
    """Tracks versions and aliases of named models. Supports a single writer and multiple readers.

    Until its first change, the registry reads the ``model_versions`` and ``model_nodes`` tables from
    the ``base`` data directory, which is never modified. Without ``registry_dir`` it is read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry_dir: str | None = None,
        base: str | None = None,
    ):
        self._spark = spark
        self._folder = registry_dir
        self._base = base

    def versions(self) -> DataFrame:
        """Return the current snapshot of the versions table."""
        if revision := self._revision():
            path = f"{self._path('versions')}/{_REVISION_PREFIX}{revision}"
            return read_table_or_empty(self._spark, path, SCHEMAS["model_versions"])
        return self._inherited("model_versions")

    def nodes(self) -> DataFrame:
        """Return the tree nodes of all model versions."""
        base_nodes = self._inherited("model_nodes")
        return (
            base_nodes.unionByName(load_models(self._spark, self._path("models"))[1])
            if self._folder
            else base_nodes
        )

    def resolve(self, name: str, selector: str = LATEST) -> DataFrame:
        """Return the row of the highest version matching ``selector``: 'latest', a version number or an alias."""
        versions = self.versions().filter(F.col("model_name") == name)
        if selector != LATEST:
            versions = versions.filter(
                F.col("version") == int(selector)
                if selector.isdigit()
                else has_alias(selector)
            )
        matched_df = materialize_summary(
            versions.orderBy(F.desc("version"), F.desc("model_id")).limit(1)
        )
        if matched_df.isEmpty():
            raise LookupError(f"model {name!r} has no version {selector!r}")
        return matched_df

    def load(self, name: str, selector: str = LATEST) -> Model:
        """Load a version with its scaler and threshold."""
        metadata = self.resolve(name, selector)
        entry = metadata.first()
        if not entry.scaler:
            raise LookupError(
                f"version {entry.version} of {name!r} was registered without a model"
            )
        if (
            self._folder
            and Location(
                self._spark, f"{self._path('models')}/model_id={entry.model_id}"
            ).exists()
        ):
            _, nodes = load_models(self._spark, self._path("models"), entry.model_id)
        else:
            nodes = self._inherited("model_nodes").filter(
                F.col("model_id") == entry.model_id
            )
        return Model(
            entry,
            Forests(metadata, nodes, tuple(item.feature for item in entry.scaler)),
        )

    def terms(self, name: str, selector: str) -> list[tuple[int, int]]:
        """Return a selector's version schedule as chronological (start in epoch microseconds, version) pairs.

        The first entry is the registry's current state. The rest are promotions from the base
        ``model_promotions`` table that take effect after the registry's last change. If timestamps
        tie, the highest ``promotion_id`` takes precedence.
        """
        revision = self._revision()
        changed_at = (
            revision
            and Location(
                self._spark, f"{self._path('versions')}/{_REVISION_PREFIX}{revision}"
            ).changed_at()
        )
        promotions = (
            self._inherited("model_promotions")
            .filter(
                (F.col("alias") == selector)
                & (F.col("promoted_at") > timestamp_literal(changed_at))
            )
            .join(self.versions().filter(F.col("model_name") == name), "model_id")
            .groupBy(F.unix_micros("promoted_at"))
            .agg(F.max_by("version", "promotion_id"))
        )
        return [
            (0, self.resolve(name, selector).first().version),
            *sorted(map(tuple, promotions.collect())),
        ]

    def load_succession(
        self, name: str, schedule: list[tuple[int, int]]
    ) -> ModelSchedule:
        """Load the models for a version schedule returned by ``terms``."""
        start_times, versions = zip(*schedule)
        models = {version: self.load(name, str(version)) for version in set(versions)}
        return ModelSchedule(
            start_times, tuple(models[version] for version in versions)
        )

    def register(
        self, name: str, forests: Forests, promoted_id: int | None = None
    ) -> int:
        """Save models as the next versions of ``name`` and return the previous highest version.

        Model IDs must start at 1 and the metadata must include ``training_id``. The model identified
        by ``promoted_id`` becomes the production version in the same revision.
        """
        versions = self.versions()
        matches_name = F.col("model_name") == name
        max_values = versions.agg(
            F.max("model_id"), F.max(F.when(matches_name, F.col("version")))
        ).first()
        last_id, last_version = (value or 0 for value in max_values)
        metadata = forests.heads.withColumns(
            {
                "model_id": F.col("model_id") + last_id,
                "model_name": F.lit(name),
                "version": F.col("model_id") + last_version,
                "created_at": F.current_timestamp(),
                "aliases": F.array().cast("array<string>"),
            }
        )
        save_models(
            metadata,
            forests.nodes.withColumn("model_id", F.col("model_id") + last_id),
            self._path("models"),
        )
        versions = versions.unionByName(metadata.select(*versions.columns))
        self.publish(
            versions
            if promoted_id is None
            else _with_alias(versions, name, last_version + promoted_id, PRODUCTION)
        )
        return last_version

    def set_alias(self, name: str, version: int, alias: str = PRODUCTION) -> None:
        """Point an alias at an existing version, e.g. for a promotion or rollback."""
        self.resolve(name, str(version))
        self.publish(_with_alias(self.versions(), name, version, alias))

    def publish(self, versions: DataFrame) -> None:
        """Publish ``versions`` as the next revision of the versions table."""
        publish(
            versions,
            self._path("versions"),
            f"{_REVISION_PREFIX}{self._revision() + 1}",
        )

    def logged_runs(self) -> DataFrame:
        """Return the training runs logged in this registry."""
        return read_table_or_empty(
            self._spark,
            table_path(self._path(), "training_runs"),
            SCHEMAS["training_runs"],
        )

    def log_runs(self, runs: DataFrame, name: str, started_at: datetime) -> None:
        """Append finished runs, given as (training_id, params, metrics), to the run log."""
        runs.select(
            "training_id",
            F.lit(name).alias("model_name"),
            F.lit(FINISHED).alias("status"),
            timestamp_literal(to_epoch_micros(started_at)).alias("started_at"),
            F.current_timestamp().alias("ended_at"),
            "params",
            "metrics",
        ).write.mode("append").parquet(table_path(self._path(), "training_runs"))

    def _path(self, name: str = "") -> str:
        if not self._folder:
            raise ValueError("this registry has no folder of its own")
        return f"{self._folder}/{name}"

    def _revision(self) -> int:
        names = (
            Location(self._spark, self._path("versions")).names()
            if self._folder
            else []
        )
        return max(
            (
                int(name.removeprefix(_REVISION_PREFIX))
                for name in names
                if name.startswith(_REVISION_PREFIX)
            ),
            default=0,
        )

    def _inherited(self, table: str) -> DataFrame:
        return read_table_or_empty(
            self._spark, table_path(self._base or self._path(), table), SCHEMAS[table]
        )


@dataclass(frozen=True)
class ModelSelector:
    """Selects a job's model by name, version ('latest', a number or an alias) and registry directory."""

    model_name: str = MODEL_NAME
    version: str = LATEST
    registry: str | None = None

    def load(self, spark: SparkSession, data_dir: str) -> Model:
        """Load the model version this selector currently resolves to."""
        return Registry(spark, self.registry, data_dir).load(
            self.model_name, self.version
        )


LATEST_MODEL = ModelSelector()
PRODUCTION_MODEL = ModelSelector(version=PRODUCTION)


def _with_alias(versions: DataFrame, name: str, version: int, alias: str) -> DataFrame:
    is_target_version = F.when(F.col("model_name") == name, F.col("version") == version)
    return versions.withColumn("aliases", update_aliases(alias, is_target_version))
