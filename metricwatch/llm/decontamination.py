"""Detect benchmark contamination in training texts and remove the matching spans or documents.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
Every ``window`` consecutive words of a benchmark item form an n-gram; a shorter item forms a single n-gram. The
n-grams are broadcast and joined by hash with each document's sliding windows, and hits are verified word for word.

Null and empty texts have no words and never match. Duplicate items count once; an item with a null ID produces hits
but is not listed. Every document row gets its own result, including duplicates and rows with a null ID. An empty
benchmark produces no hits. The ``remove_`` functions pass other columns through, regardless of their names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricwatch.llm.corpus import (
    document_key,
    fold_case,
    evaluate_once,
    or_empty,
    index_range,
    row_struct,
)
from metricwatch.sources.storage import broadcast_if_small, materialize

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_SPANS_TYPE = "array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if hits cover at least one word and at least ``percent`` percent of its words.

    An n-gram index estimated to exceed ``broadcast_bytes`` uses a shuffle join instead, with the same result.
    """

    window: int = 13
    percent: int = 5
    broadcast_bytes: int = 64 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, the matched ``item_ids``, ``contaminated`` and ``spans`` for each document.

    Spans are maximal runs of matched words, given as zero-based, half-open ranges of word indices.
    """
    hits = _aggregate_hits_by_document(docs, benchmark, rule)
    word_counts = docs.select(
        document_key().alias("key"),
        F.regexp_count(or_empty("text"), F.lit(_WORD_PATTERN)).alias("n_words"),
    )
    return word_counts.join(hits, "key", "left").select(
        "key.doc_id",
        F.col("n_words").cast("long"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
        F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("spans"),
    )


def remove_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the uncontaminated documents, unchanged."""
    contaminated_keys = broadcast_if_small(
        _aggregate_hits_by_document(docs, benchmark, rule)
        .filter("contaminated")
        .select("key")
    )
    return (
        docs.select(row_struct(), document_key().alias("key"))
        .join(contaminated_keys, "key", "anti")
        .select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return all documents, with each matched word and its trailing separators removed from ``text``."""
    spans = broadcast_if_small(
        _aggregate_hits_by_document(docs, benchmark, rule).select("key", "spans")
    )
    text = F.col("row.text")
    text_with_hits = F.when(F.col("spans").isNotNull(), text)
    clean_segments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.size("pieces")),
        lambda start, end: F.array_join(
            F.transform(index_range(end - start), lambda i: F.col("pieces")[start + i]),
            "",
        ),
    )
    cleaned_text = F.concat(
        F.regexp_extract(text_with_hits, f"^[{_SEPARATORS}]*", 0),
        F.array_join(clean_segments, ""),
    )
    return (
        docs.select(row_struct(), document_key().alias("key"))
        .join(spans, "key", "left")
        .select(
            "*",
            evaluate_once(
                F.regexp_extract_all(
                    text_with_hits, F.lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0
                )
            ).alias("pieces"),
        )
        .select(
            F.col("row").withField("text", F.coalesce(cleaned_text, text)).alias("row")
        )
        .select("row.*")
    )


def _aggregate_hits_by_document(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return one row per document with a hit. Only hits are shuffled, and each group covers a single document."""
    span = F.struct("start", (F.col("start") + F.col("width")).alias("end"))
    return (
        _find_verified_hits(docs, _build_ngram_index(benchmark, rule.window), rule)
        .groupBy("key", "n_words")
        .agg(
            F.collect_set(span).alias("windows"),
            F.collect_set("item_ids").alias("item_ids"),
        )
        .select(
            "*", evaluate_once(_covered_word_indices(F.col("windows"))).alias("covered")
        )
        .withColumns(
            {
                "spans": _indices_to_spans(F.col("covered")),
                "n_hit": F.size("covered").cast("long"),
            }
        )
        .select(
            "key",
            "n_hit",
            "spans",
            F.sort_array(F.array_distinct(F.flatten("item_ids"))).alias("item_ids"),
            (
                100 * F.col("n_hit") >= rule.percent * F.col("n_words").cast("long")
            ).alias("contaminated"),
        )
    )


def _extract_words() -> Column:
    return evaluate_once(
        F.regexp_extract_all(fold_case(or_empty("text")), F.lit(_WORD_PATTERN), 0)
    ).alias("words")


def _slice_ngram() -> Column:
    return F.slice("words", F.col("start") + 1, F.col("width"))


def _build_ngram_index(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct n-gram with its hash and the IDs of the benchmark items that contain it."""
    return materialize(
        benchmark.select("item_id", _extract_words())
        .filter(F.size("words") > 0)
        .withColumn("width", F.least(F.size("words"), F.lit(window_size)))
        .select(
            "*",
            F.explode(index_range(F.size("words") - F.col("width") + 1)).alias("start"),
        )
        .groupBy(_slice_ngram().alias("ngram"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn("hash", F.xxhash64("ngram"))
    )


def _explode_windows(docs: DataFrame, widths: list[int]) -> DataFrame:
    return (
        docs.select(document_key().alias("key"), _extract_words())
        .select("*", F.explode(F.lit(widths).cast("array<int>")).alias("width"))
        .select(
            "*",
            F.explode(index_range(F.size("words") - F.col("width") + 1)).alias("start"),
        )
        .select(
            "key",
            "start",
            "width",
            F.size("words").alias("n_words"),
            _slice_ngram().alias("window"),
        )
        .withColumn("hash", F.xxhash64("window"))
    )


def _find_verified_hits(
    docs: DataFrame, ngrams: DataFrame, rule: ContaminationRule
) -> DataFrame:
    row_bytes = F.octet_length(F.array_join("ngram", "")) + 16 * (
        F.size("ngram") + F.size("item_ids") + 4
    )
    total_bytes, widths = ngrams.agg(
        F.coalesce(F.sum(row_bytes), F.lit(0)), F.collect_set(F.size("ngram"))
    ).first()
    docs = docs.select("doc_id", "text")
    if total_bytes <= rule.broadcast_bytes:
        ngrams = F.broadcast(ngrams)
    else:
        # Prefilter with a semi-join on hashes alone, so word arrays are shuffled only for candidate documents.
        ngrams = ngrams.hint("merge")
        candidate_keys = (
            _explode_windows(docs, widths)
            .join(ngrams, "hash", "semi")
            .select("key")
            .distinct()
        )
        docs = docs.withColumn("key", document_key()).join(
            candidate_keys, "key", "semi"
        )
    # An equality predicate would become part of the join key, and every window would be copied for the lookup.
    is_exact_match = F.array_contains(F.array("ngram"), F.col("window"))
    return _explode_windows(docs, widths).join(ngrams, "hash").filter(is_exact_match)


def _covered_word_indices(windows: Column) -> Column:
    indices = F.transform(
        windows, lambda window: F.sequence(window["start"], window["end"] - 1)
    )
    return F.sort_array(F.array_distinct(F.flatten(indices)))


def _indices_to_spans(indices: Column) -> Column:
    """Merge ascending indices into half-open spans of consecutive values."""
    first_indices = F.filter(
        indices, lambda index, i: ~F.get(indices, i - 1).eqNullSafe(index - 1)
    )
    last_indices = F.filter(
        indices, lambda index, i: ~F.get(indices, i + 1).eqNullSafe(index + 1)
    )
    return F.zip_with(
        first_indices,
        last_indices,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
