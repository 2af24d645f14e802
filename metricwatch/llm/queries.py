"""Jobs that run the text operators on the tables in a data directory, using production settings.

Each job returns one compact audit row per input, with a digest instead of the cleaned text, so runs can be compared
without moving the corpus. Call the operators directly to get the text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm import chat, quality
from metricwatch.llm.corpus import evaluate_once, read_corpus
from metricwatch.llm.decontamination import find_contamination
from metricwatch.llm.lines import drop_boilerplate_lines
from metricwatch.llm.near_duplicates import cluster_near_duplicates
from metricwatch.llm.piece_model import PieceModel
from metricwatch.llm.pieces import encode_documents
from metricwatch.llm.suffix_array import remove_repeated_bytes
from metricwatch.llm.warc import archive_pages, read_archived_pages
from metricwatch.sources.storage import resolve_output_dir
from metricwatch.sources.tables import table_path


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents and return per-document removal stats."""
    cleaned = drop_boilerplate_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def quality_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the quality ledger for all documents and return it with the standard policy applied."""
    ledger = quality.compute_quality_metrics(read_corpus(spark, data_dir, "documents"))
    path = table_path(resolve_output_dir(spark, output), "quality_ledger")
    ledger.write.parquet(path)
    evaluated = quality.apply_policy(spark.read.schema(ledger.schema).parquet(path))
    evaluated = evaluated.withColumn("base_failed", ~quality.BASE_POLICY.keeps())
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that appear in an earlier document and return per-document removal stats."""
    return remove_repeated_bytes(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    return encode_documents(
        read_corpus(spark, data_dir, "documents"), PieceModel.load(model_path)
    )


def page_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append all pages to a directory of WARC archives, then read back the record metadata."""
    archive_dir = resolve_output_dir(spark, output)
    archive_pages(read_corpus(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir).drop("html")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark, with a digest of the matched item ids."""
    contamination = find_contamination(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def audit_chat_examples(conversations: DataFrame) -> DataFrame:
    """Expand conversations into training examples, then reconstruct each conversation to build its audit row.

    Turns are parsed from the last example, and target text is collected from all examples. A digest needs its whole
    input at once, so unlike the expansion, this holds an entire conversation in one task.
    """
    examples = chat.expand_replies(conversations, keep_unanswered=True)
    # Only multi-part conversations need another shuffle; the rest are reconstructed in their existing partitions.
    parts = _parse_example_parts(examples.filter("in_parts"))
    merged_parts = parts.groupBy("conv_id").agg(
        *(
            _concat_in_order("part", F.col(name)).alias(name)
            for name in ("text", "trained")
        ),
        *(F.sum(name).alias(name) for name in ("n_examples", "example_chars")),
    )
    reconstructed = (
        _parse_example_parts(examples.filter("NOT in_parts"))
        .drop("part")
        .unionByName(merged_parts)
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return reconstructed.select(
        "*", evaluate_once(chat.parse_turns(F.col("text"))).alias("turns")
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "n_examples",
        "example_chars",
    )


def _parse_example_parts(examples: DataFrame) -> DataFrame:
    return examples.groupBy("conv_id", "part").agg(
        F.max_by("text", "example").alias("text"),
        _concat_in_order("example", chat.extract_target_text()).alias("trained"),
        F.count_if(F.col("part") == F.col("example.last_part")).alias("n_examples"),
        F.sum(F.length("text")).alias("example_chars"),
    )


def _concat_in_order(order_col: str, text: Column) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text.alias("text"))))["text"],
        "",
    )
