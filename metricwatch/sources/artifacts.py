"""Self-contained model artifacts, stored as ``model_id=<id>/part=head`` and ``model_id=<id>/part=nodes``.

The ``head`` partition holds the model metadata: the scaler (which defines the ordered feature list),
the threshold and the expected node count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metricwatch.sources.sinks import read_table_or_empty, replace_partitions
from metricwatch.sources.storage import create_empty_df
from metricwatch.sources.tables import SCALER_TYPE, SCHEMAS

MODEL_METADATA_SCHEMA = (
    f"model_id bigint, model_name string, version bigint, scaler {SCALER_TYPE}, sample_size bigint, "
    "contamination double, threshold double, n_nodes bigint"
)


class IncompleteArtifact(ValueError):
    """Raised when a saved model is missing its metadata or some of its nodes."""


def save_models(metadata: DataFrame, nodes: DataFrame, path: str) -> None:
    """Write each model to its own directory in a single job. Missing metadata columns are written as null."""
    node_counts = nodes.groupBy("model_id").agg(F.count("*").alias("n_nodes"))
    empty_df = create_empty_df(metadata.sparkSession, MODEL_METADATA_SCHEMA)
    metadata = empty_df.unionByName(
        metadata.join(node_counts, "model_id"), allowMissingColumns=True
    ).select(*empty_df.columns)
    metadata = metadata.withColumn("part", F.lit("head"))
    nodes = nodes.withColumn("part", F.lit("nodes"))
    replace_partitions(
        metadata.unionByName(nodes, allowMissingColumns=True),
        path,
        "model_id",
        "part",
        writers=1,
    )


def load_models(
    spark: SparkSession, path: str, model_id: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load the metadata and nodes of one or all saved models. Raise ``IncompleteArtifact`` if any is incomplete."""

    def read_part(part: str, schema: str) -> DataFrame:
        df = read_table_or_empty(
            spark, path, StructType.fromDDL(schema).add("part", "string")
        )
        model_filter = (
            F.lit(True) if model_id is None else F.col("model_id") == model_id
        )
        return df.filter((F.col("part") == part) & model_filter).drop("part")

    metadata = read_part("head", MODEL_METADATA_SCHEMA)
    nodes = read_part("nodes", SCHEMAS["model_nodes"])
    is_complete = (
        (F.col("n_nodes") == F.col("count"))
        & (F.size("scaler") > 0)
        & F.isnotnull("sample_size")
    )
    invalid_model = (
        metadata.join(nodes.groupBy("model_id").count(), "model_id", "full")
        .filter(~is_complete.eqNullSafe(True))
        .first()
    )
    if invalid_model:
        raise IncompleteArtifact(
            f"model {invalid_model['model_id']} in {path} is incomplete: "
            f"its head announces {invalid_model['n_nodes']} nodes and {invalid_model['count'] or 0} are there"
        )
    return metadata.drop("n_nodes"), nodes
