"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallywatch.llm import near_dedup
from tallywatch.llm.arrays import splitmix64
from tallywatch.llm.components import find_connected_components
from tallywatch.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallywatch.llm.shingles import SimilarityConfig, compute_min_max_signatures
from tallywatch.llm.tasks import per_group
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_doc_id,
    documents,
    frame,
    generate_words,
    split_words,
)


def build_shingle_set(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def components_of(num_nodes: int, edges: list[tuple[int, int]]) -> list[int]:
    component_ids = list(range(num_nodes))
    for a, b in edges:
        min_label, max_label = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_label if label == max_label else label for label in component_ids
        ]
    return component_ids


def find_similar_pairs(shingles: list[set]) -> list[tuple[int, int]]:
    pairs = combinations(range(len(shingles)), 2)
    return [
        (a, b)
        for a, b in pairs
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]


def apply_random_edits(rng, words: list[str], num_edits: int) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"edit{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def test_min_max_hash_is_unbiased_with_lower_variance_than_minhash():
    trials = 4000
    hashes = splitmix64(np.arange(trials * 6)).reshape(trials, 6)
    overlapping_sets = hashes[:, :4], hashes[:, 2:]
    left, right = (
        compute_min_max_signatures(sets.ravel(), np.arange(trials) * 4, 8)
        for sets in overlapping_sets
    )
    estimates = (left == right).mean(axis=0)
    assert left.shape == (16, trials)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.var() < 0.9 * (1 / 3) * (2 / 3) / 16


def test_connected_components_of_chains_stars_and_cycles(spark, chance):
    chain = chance.sample(range(24), 24)
    edges = [
        *pairwise(chain),
        *((40, leaf) for leaf in range(30, 50)),
        (50, 51),
        (51, 52),
        (52, 50),
        (53, 53),
    ]
    components_df = find_connected_components(
        frame(spark, edges * 2, pa.schema({"a": pa.int64(), "b": pa.int64()}))
    )
    expected = {
        node: component_id
        for node, component_id in enumerate(components_of(54, edges))
        if component_id < node
    }
    assert sorted(components_df.collect()) == sorted(expected.items())


def test_clusters_equal_brute_force(large_spark, chance):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e f",
        "a b c d e",
        "p q r s t",
        "p q r s",
        "É x",
        "é x",
    ]
    for _ in range(6):
        original = generate_words(chance, 80)
        texts += [
            " ".join(apply_random_edits(chance, original, chance.randrange(7)))
            for _ in range(12)
        ]
    chance.shuffle(texts)
    shingles = [build_shingle_set(text, 2) for text in texts]
    expected = components_of(len(texts), find_similar_pairs(shingles))

    actual = index_by_doc_id(
        find_near_duplicates(
            documents(large_spark, texts), SimilarityConfig(shingle_words=2)
        )
    )
    assert [actual[n] for n in range(len(texts))] == [
        (n, len(shingles[n]), c, n == c) for n, c in enumerate(expected)
    ]


def test_finds_pairs_across_blocks_when_pivot_is_dissimilar(spark, chance):
    boilerplate = generate_words(chance, 60)
    bodies = [boilerplate + generate_words(chance, 15) for _ in range(12)]
    texts = [
        " ".join([*body, f"signature{copy}"]) for copy in range(2) for body in bodies
    ]
    config = SimilarityConfig(shingle_words=1, bands=2, rows_per_band=1)
    buckets = [
        set(row) for row in config.sketch(pa.array(texts))["buckets"].to_pylist()
    ]
    edges = [
        (a, b)
        for a, b in find_similar_pairs([build_shingle_set(text, 1) for text in texts])
        if buckets[a] & buckets[b]
    ]
    assert (
        sum(buckets[a] & buckets[b] <= set().union(*buckets[:a]) for a, b in edges) > 3
    )

    actual = index_by_doc_id(
        find_near_duplicates(documents(spark, texts), config, block_bytes=8192)
    )
    assert [actual[doc_id].component_id for doc_id in range(24)] == components_of(
        24, edges
    )


def test_prunes_skewed_boilerplate_bucket_without_losing_matches(
    large_spark, monkeypatch
):
    def make_text(doc_id: int, num_unique_words: int) -> str:
        return " ".join(
            [
                *(f"notice{n}" for n in range(100)),
                *(f"own{doc_id}x{n}" for n in range(num_unique_words)),
            ]
        )

    # Shared boilerplate makes up 83% of some texts and 71% of the others; the last eight are truncated copies.
    texts = [make_text(doc_id, 20 + 20 * (doc_id % 2)) for doc_id in range(300)]
    texts += [make_text(doc_id, 14 + 14 * (doc_id % 2)) for doc_id in range(100, 108)]
    config = SimilarityConfig(shingle_words=1, bands=2, rows_per_band=1)
    buckets = [
        set(row) for row in config.sketch(pa.array(texts))["buckets"].to_pylist()
    ]
    edges = [
        (a, b)
        for a, b in find_similar_pairs([build_shingle_set(text, 1) for text in texts])
        if buckets[a] & buckets[b]
    ]
    assert len(edges) > 4

    row_counts = []

    def per_group_spy(df, *args):
        row_counts.append(df.count())
        return per_group(df, *args)

    monkeypatch.setattr(near_dedup, "per_group", per_group_spy)
    actual = index_by_doc_id(
        find_near_duplicates(documents(large_spark, texts), config, block_bytes=16_384)
    )
    assert [
        actual[doc_id].component_id for doc_id in range(len(texts))
    ] == components_of(len(texts), edges)
    assert sum(row_counts) < 4 * len(
        texts
    ), "pairing all blocks would read each text some fifty times"


def test_connect_clusters_transitive_and_exact_duplicates_within_block():
    texts = ["a b c d e", "a b c d e f", "a b c d e f g", "x y z", "x y z", None, None]
    component_ids = SimilarityConfig(shingle_words=1).connect(
        pa.array(texts), np.array([9, 8, 7, 5, 6, 1, 2])
    )
    assert component_ids.tolist() == [7, 7, 7, 5, 5, 1, 2]


def test_deduplication_preserves_retained_rows_and_compares_full_text(spark):
    head, tail = (" ".join(f"{prefix}{i}" for i in range(30_000)) for prefix in "ht")
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "a b"),
        (2, "A  b"),
        (3, None),
        (4, None),
        (5, head),
        (6, f"{head} {tail}"),
    ]
    docs_df = frame(spark, rows).select(
        lit("mine").alias("kept"), "*", lit(0).alias("component_id")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated_df.collect()) == [
        (n, "mine") for n in (0, 1, 1, 3, 4, 5, 6)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(frame(spark, [])).collect() == []
