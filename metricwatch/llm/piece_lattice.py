"""Segment words into pieces with DataFrames: explode substrings, join the piece table, group by word, run Viterbi.

For a unigram model, the best path is the one with the highest total score. A BPE model's scores are merge ranks, which
cannot be meaningfully summed. However, a sequence of pieces is the BPE segmentation if and only if no merge would cross
the boundary between any two adjacent pieces. For BPE, all edges therefore score 0 and transitions across an invalid
boundary are disallowed, which leaves exactly one path.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricwatch.llm.corpus import evaluate_once, index_range
from metricwatch.llm.piece_model import PIECE_TABLE_SCHEMA, PieceModel

_PATH_TYPE = "struct<score:double,ids:array<int>,last_parts:array<int>>"


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return ``word_id`` and the piece ``ids`` for each normalized, non-empty ``word``. ``word_id`` must be unique.

    The piece table is broadcast; its size depends only on the model. Input already partitioned by ``word_id`` is not
    reshuffled. Time and memory are quadratic in word length.
    """
    rows = model.piece_rows()
    schema = StructType.fromDDL(PIECE_TABLE_SCHEMA)
    pieces = words.sparkSession.createDataFrame(
        pa.table(list(zip(*rows)), schema=to_arrow_schema(schema)), schema
    )
    max_piece_length = max(len(row[0]) for row in rows)
    width = F.col("end") - F.col("start")
    score = F.coalesce("score", F.lit(model.unknown_score)).alias("score")
    edge = F.struct("end", "start", "id", score, "rank", "first_parts", "last_parts")
    return (
        words.select(
            "word_id",
            "word",
            F.explode(F.sequence(F.lit(1), F.length("word"))).alias("end"),
        )
        .withColumn(
            "start",
            F.explode(
                F.sequence(
                    F.greatest(F.col("end") - max_piece_length, F.lit(0)),
                    F.col("end") - 1,
                )
            ),
        )
        .withColumn("piece", F.substr("word", F.col("start") + 1, width))
        .join(F.broadcast(pieces), "piece", "left")
        .where(F.col("id").isNotNull() | (width == 1))
        .groupBy("word_id", "word")
        .agg(F.sort_array(F.collect_list(edge)).alias("edges"))
        .select(
            "*", evaluate_once(_find_single_char_edges(F.col("edges"))).alias("lasts")
        )
        .select(
            "word_id",
            "word",
            evaluate_once(_group_edges_by_end(F.col("edges"), F.col("lasts"))).alias(
                "lattice"
            ),
        )
        .select(
            "word_id", _viterbi(F.col("word"), F.col("lattice"), model).alias("ids")
        )
    )


def _find_single_char_edges(edges: Column) -> Column:
    """Return the indices of single-character edges. Each sorts last among the edges with the same end position."""
    return F.filter(
        index_range(F.size(edges)), lambda i: edges[i]["end"] - edges[i]["start"] == 1
    )


def _group_edges_by_end(edges: Column, last_indices: Column) -> Column:
    """Group edges by end position, longest first within each group."""

    def slice_group(last_index: Column, position: Column) -> Column:
        first_index = F.coalesce(F.get(last_indices, position - 1) + 1, F.lit(0))
        return F.transform(F.sequence(first_index, last_index), lambda i: edges[i])

    return F.transform(last_indices, slice_group)


def _viterbi(word: Column, lattice: Column, model: PieceModel) -> Column:
    """Compute the best lattice path for every prefix and return the piece IDs for the whole word."""

    def append_best_path(paths: Column, incoming_edges: Column) -> Column:
        def relax(best_path: Column, edge: Column) -> Column:
            prefix_path = paths[edge["start"]]
            score = prefix_path["score"] + edge["score"]
            is_better = best_path.isNull() | (score > best_path["score"])
            # Every prefix has a path, so the single-character edge must be valid if all longer edges were disallowed.
            skip_boundary_check = prefix_path["last_parts"].isNull() | (
                edge["end"] - edge["start"] == 1
            )
            ids = F.concat(prefix_path["ids"], _edge_ids(word, edge, model))
            path = F.struct(
                score.alias("score"),
                ids.alias("ids"),
                edge["last_parts"].alias("last_parts"),
            )
            is_allowed = skip_boundary_check | _is_valid_bpe_boundary(
                lattice, prefix_path["last_parts"], edge["first_parts"], edge["start"]
            )
            return F.when(is_better & is_allowed, path).otherwise(best_path)

        return F.concat(
            paths,
            F.array(F.aggregate(incoming_edges, F.lit(None).cast(_PATH_TYPE), relax)),
        )

    initial_paths = F.array(F.struct(F.lit(0.0), F.array(), F.lit(None))).cast(
        f"array<{_PATH_TYPE}>"
    )
    return F.aggregate(
        lattice,
        initial_paths,
        append_best_path,
        lambda paths: F.element_at(paths, -1)["ids"],
    )


def _is_valid_bpe_boundary(
    lattice: Column, left_parts: Column, right_parts: Column, boundary: Column
) -> Column:
    """Return whether two adjacent BPE pieces are both fully merged before any merge crosses their boundary.

    The parts on either side of the boundary grow in merge-rank order, with ties going to the left. The state packs
    the left part's step count in its high byte and the right part's in its low byte, and is -1 once a merge crosses.
    """

    def advance(state: Column, _step: Column) -> Column:
        left = left_parts[F.shiftright(state, 8)]
        right = right_parts[state.bitwiseAND(255)]
        left_max_rank = F.shiftright(left, 8)
        right_max_rank = F.shiftright(right, 8)
        has_crossing_merge = F.exists(
            lattice[boundary + right.bitwiseAND(255) - 1],
            lambda edge: (edge["start"] == boundary - left.bitwiseAND(255))
            & (edge["rank"] < left_max_rank)
            & (edge["rank"] <= right_max_rank),
        )
        return (
            F.when((state < 0) | has_crossing_merge, -1)
            .when(left_max_rank <= right_max_rank, state + 256)
            .otherwise(state + 1)
        )

    steps = F.array_repeat(F.lit(0), F.size(left_parts) + F.size(right_parts) - 1)
    return F.aggregate(steps, F.lit(0), advance) >= 0


def _edge_ids(word: Column, edge: Column, model: PieceModel) -> Column:
    """Return the edge's piece ID, falling back to byte IDs or the unknown ID for an out-of-vocabulary character."""
    fallback = F.array(F.lit(model.unknown_id))
    if model.byte_ids:
        hex_bytes = F.regexp_extract_all(
            F.hex(F.substr(word, edge["end"], F.lit(1))), F.lit(".."), 0
        )
        fallback = F.transform(
            hex_bytes,
            lambda byte: F.lit(model.byte_ids)[F.conv(byte, 16, 10).cast("int")],
        )
    return F.when(edge["id"].isNull(), fallback).otherwise(F.array(edge["id"]))
