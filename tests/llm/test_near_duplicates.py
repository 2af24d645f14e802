"""Tests for ProbMinHash, connected components and near-duplicate clustering."""

import math
import random
from collections import Counter
from itertools import combinations
from unittest.mock import Mock

import pyarrow as pa
import pytest

from metricwatch.llm import candidate_pairs
from metricwatch.llm.arrays import Stream
from metricwatch.llm.components import joined_with, find_connected_components
from metricwatch.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from metricwatch.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
)
from metricwatch.llm.similarity import (
    SimilarityConfig,
    extract_shingles,
    compute_text_signatures,
    verify_cells,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_documents_df,
    sort_rows,
    random_text,
    collect_tuples,
)
from tests.support import make_df

WEIGHTED_PAIRS = [
    (random_text(1, 100), random_text(1, 90)),
    ("a " * 60 + random_text(2, 30), "a " * 25 + random_text(2, 40)),
    ("a b " * 30 + "c " * 9, "a b " * 5 + "c " * 30),
    ("one two", "one two"),
    (random_text(3, 20), random_text(4, 20)),
]


def weighted_shingles(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y).items()
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in pair_counts)
        for (xi, yi), n in pair_counts
        if xi and yi
    )


def make_shingles(*texts: str) -> Shingles:
    return Shingles.of(Stream.of_words(pa.array(texts)), 5)


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("pair", WEIGHTED_PAIRS, ids=range(len(WEIGHTED_PAIRS)))
def test_exact_and_estimated_similarity_match_reference(pair):
    expected = reference_probability_jaccard(*map(weighted_shingles, pair))
    shingles = make_shingles(*pair)
    signature_a, signature_b = compute_signatures(shingles, 8192)
    assert probability_jaccard(
        shingles.of_text(0), shingles.of_text(1)
    ) == pytest.approx(expected)
    assert (signature_a == signature_b).mean() == pytest.approx(expected, abs=0.02)


def test_signature_is_independent_of_other_texts_in_batch():
    expected = compute_signatures(make_shingles(random_text(1, 30)), 192)[0]
    assert (
        compute_signatures(
            make_shingles(random_text(2, 20_000), random_text(1, 30), ""), 192
        )[1]
        == expected
    ).all()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (7, 7),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 24)] + [
        (node, 100) for node in (*range(101, 150), 200)
    ]
    assert (
        collect_tuples(
            find_connected_components(make_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_clusters_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "Two words", "two  WORDS", "other words"]
    texts += [
        apply_random_edits(random_text(1, 150), rng.randint(0, 5), rng)
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(random_text(2, 100), 1 + n % 2, rng) for n in range(25)
    ] + [random_text(3, 40)] * 30
    variant = apply_random_edits(random_text(1, 150), 5, rng)
    texts += [variant, apply_random_edits(variant, 1, rng)]
    texts += [
        apply_random_edits("a b " * 20 + random_text(4, 90), n % 5, rng)
        for n in range(40)
    ]
    texts += [
        "la " * 200 + "di " * 12 * (n % 4) + random_text(100 + n, 2 * n)
        for n in range(40)
    ]
    texts += [text for pair in WEIGHTED_PAIRS for text in pair] + [
        random_text(9, 30_000),
        random_text(9, 27_000),
    ]
    texts += [
        " ".join(random_text(10, 400).split()[start : start + 120])
        for start in range(0, 100, 9)
    ]
    rows = list(zip(rng.sample(range(-10, 1000), len(texts)), texts))

    shingles = {doc_id: weighted_shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        is_candidate = clusters[a] is not clusters[b] and not shingles[
            a
        ].keys().isdisjoint(shingles[b].keys())
        if (
            is_candidate
            and reference_probability_jaccard(shingles[a], shingles[b]) > 0.8 - 1e-9
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    expected = sort_rows(
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    )
    assert (
        collect_tuples(cluster_near_duplicates(make_documents_df(spark, rows)))
        == expected
    )


def test_only_shared_rare_shingles_are_joined_back(spark, monkeypatch):
    join_output_counts = []

    def join_spy(*args):
        joined_df = joined_with(*args)
        join_output_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(candidate_pairs, "joined_with", join_spy)
    rows = [
        (n, n, [0, 100 + n, 200 + n, 300 + n, 1 if n < 2 else 2], [1, 1, 1, 2, 3])
        for n in range(40)
    ]
    shingles_df = make_df(
        spark,
        rows,
        "node bigint, root bigint, shingles array<bigint>, weights array<bigint>",
    )
    rare_groups = candidate_pairs._group_rare_shingles(shingles_df).collect()
    singleton_groups = [
        ([(n, n, weight)], n_rare)
        for n in range(40)
        for weight, n_rare in ((1, 2), (2, 1))
    ]
    assert sorted(map(tuple, rare_groups)) == sorted(
        [*singleton_groups, ([(0, 0, 3), (1, 1, 3)], 1)]
    )
    assert join_output_counts == [2]


def test_common_shingles_of_near_duplicates_are_not_emitted_per_document(
    spark, monkeypatch
):
    join_input_counts = []

    def join_spy(df, summary_df, key, *how):
        if key == "shingle":
            join_input_counts.append(df.count())
        return joined_with(df, summary_df, key, *how)

    monkeypatch.setattr(candidate_pairs, "joined_with", join_spy)
    duplicate_rows = [(n, f"{random_text(1, 200)} ending{n}") for n in range(300)]
    singleton_rows = [
        (n, f"{random_text(1, 200)} {random_text(n, 60)}") for n in range(300, 305)
    ]
    expected = [(n, 0, 300) for n, _ in duplicate_rows] + [
        (n, n, 1) for n, _ in singleton_rows
    ]
    assert (
        collect_tuples(
            cluster_near_duplicates(
                make_documents_df(spark, duplicate_rows + singleton_rows)
            )
        )
        == expected
    )
    n_common = len(weighted_shingles(random_text(1, 200)))
    n_tiles = math.ceil(len(expected) / candidate_pairs.TILE_NODES)
    assert n_common <= sum(join_input_counts) <= n_tiles * n_common


def test_shingle_rarity_uses_document_frequency_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(candidate_pairs, "SHINGLES_AT_ONCE", 50)
    postings = {
        1: range(12, 28),
        2: range(12, 29),
        3: [*range(17), 39],
        4: range(16),
        5: range(17),
        6: range(40),
    }
    postings |= {7: [0, 39], 8: [39]}
    shingles_by_node = [
        [shingle for shingle in postings if n in postings[shingle]] for n in range(40)
    ]
    rows = [
        (n, n // 2, shingles, [n + shingle for shingle in shingles])
        for n, shingles in enumerate(shingles_by_node)
    ]
    schema = "node bigint, root bigint, shingles array<bigint>, weights array<bigint>"
    shingles_df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)
    rare_groups = candidate_pairs._group_rare_shingles(shingles_df).collect()
    expected = [
        ([(n, n // 2, n + shingle) for n in postings[shingle]], 1)
        for shingle in (4, 7, 1, 8)
    ]
    assert sorted(map(tuple, rare_groups)) == expected


@pytest.mark.parametrize(
    "task", [compute_text_signatures, extract_shingles, verify_cells]
)
def test_task_releases_unused_memory_on_completion(task, monkeypatch):
    pool = Mock()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: pool)
    batch = pa.RecordBatch.from_pylist(
        [{"key": 1, "cell": 1, "node": 1, "partners": [], "text": random_text(1, 30)}]
    )
    assert len(list(task(SimilarityConfig(), iter([batch])))) == 1
    pool.release_unused.assert_called_once()


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    at_threshold = (random_text(5, 104), random_text(5, 84))
    below_threshold = (random_text(6, 104), random_text(6, 83))
    rows = [
        (3, random_text(1, 50)),
        (3, random_text(1, 50)),
        (None, random_text(1, 50)),
        (3, random_text(2, 50)),
        (None, random_text(3, 50)),
    ]
    rows += [*zip((11, 10), at_threshold), *zip((20, 21), below_threshold)]
    expected = [rows[n] for n in (0, 3, 4, 6, 7, 8)]
    assert collect_tuples(
        drop_near_duplicates(make_documents_df(spark, rows))
    ) == sort_rows((*row, *CONFLICTING_COLUMNS) for row in expected)


def test_empty_input_produces_no_clusters(spark):
    assert collect_tuples(cluster_near_duplicates(make_documents_df(spark, []))) == []
