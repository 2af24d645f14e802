"""From raw documents to token ids: quality rules, line dedup, near dedup, decontamination and SentencePiece.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All but the last return the columns of ``documents`` and pass through any extra columns, regardless
of name. The last returns ``doc_id``, ``ids``, ``n_tokens`` and ``round_trips``.

Each stage can also run standalone. Null or empty texts fail the quality rules, are treated as empty by line dedup and
as duplicates of each other by near dedup, pass decontamination, and produce no token ids. Duplicate rows are retained
until near dedup. Nulls in other columns have no effect, except that a row with a null id ranks last in its duplicate
cluster. Texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.corpus import read_corpus, row_struct
from metricwatch.llm.decontamination import remove_contaminated_documents
from metricwatch.llm.lines import drop_boilerplate_lines
from metricwatch.llm.near_duplicates import drop_near_duplicates
from metricwatch.llm.piece_model import PieceModel
from metricwatch.llm.pieces import encode_documents
from metricwatch.llm.quality import filter_by_policy
from metricwatch.session import build_session
from metricwatch.sources.storage import resolve_output_dir
from metricwatch.sources.tables import table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy."""
    return filter_by_policy(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents. Documents left empty are retained."""
    cleaned = drop_boilerplate_lines(docs.select("doc_id", "text", row_struct()))
    row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("long"))
    )
    return cleaned.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages cover at least 5% of the text."""
    return remove_contaminated_documents(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document and check that it decodes back to the original text."""
    return encode_documents(docs, PieceModel.load())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("sentencepiece", tokenize),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``. Each writes a new Parquet table under ``output`` for the next to read."""
    output_dir = resolve_output_dir(spark, output)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(table_path(output_dir, name))
        docs = spark.read.schema(result.schema).parquet(table_path(output_dir, name))
    return docs


def main() -> None:
    """Run the pipeline from the command line or with spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the table of each stage")
    args = parser.parse_args()
    run_pipeline(build_session(), args.data_dir, args.output).agg(
        F.count("*"), F.sum("n_tokens")
    ).show()


if __name__ == "__main__":
    main()
