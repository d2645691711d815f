import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from cabinetry.llm import near_duplicates
from cabinetry.llm.words import mix64
from cabinetry.sources.snapshots import RELEASE_SHUFFLES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def expected_duplicate_clusters(rows, threshold=0.8):
    min_id_by_text = {}
    for doc_id, text in sorted(rows):
        min_id_by_text.setdefault(text or "", doc_id)

    shingle_counts = {}
    inverted_index = defaultdict(list)
    for text, text_id in min_id_by_text.items():
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingle_counts[text_id] = Counter(tuple(words[i : i + 5]) for i in starts)
        for shingle in shingle_counts[text_id]:
            inverted_index[shingle].append(text_id)

    total_weights = Counter()
    intersections = Counter()
    for shingle, ids in inverted_index.items():
        idf = 2 - math.log(len(ids)) / math.log(max(len(min_id_by_text), 2))
        weights = {i: (1 + math.log(shingle_counts[i][shingle])) * idf for i in ids}
        total_weights.update(weights)
        for a, b in itertools.combinations(ids, 2):
            intersections[a, b] += min(weights[a], weights[b])

    clusters = {text_id: text_id for text_id in shingle_counts}
    for (a, b), overlap in intersections.items():
        if (
            overlap / (total_weights[a] + total_weights[b] - overlap) >= threshold
            and clusters[a] != clusters[b]
        ):
            low, high = sorted([clusters[a], clusters[b]])
            clusters = {i: low if c == high else c for i, c in clusters.items()}
    for doc_id, text in rows:
        cluster_id = clusters[min_id_by_text[text or ""]]
        yield doc_id, cluster_id, min_id_by_text[text or ""], doc_id == cluster_id


def test_sample_clusters_match_brute_force(spark, sample):
    expected = list(
        expected_duplicate_clusters(
            [(doc.doc_id, doc.text) for doc in sample["documents"]]
        )
    )
    assert any(cluster_id != text_id for _, cluster_id, text_id, _ in expected)
    assert_rows_equal(
        near_duplicates.near_duplicate_classes(spark, sample.dir), expected
    )


def test_clusters_match_brute_force_with_split_buckets_and_edge_case_texts(spark):
    base = generate_prose(1, 200)
    chain = [generate_prose(2, 200)]
    variants = [edited(base, seed % 9, seed) for seed in range(70)]
    edited_variants = [
        edited(text, 1, 1000 + seed) for seed, text in enumerate(variants)
    ]
    for seed in range(12):
        chain.append(edited(chain[-1], 2, 2000 + seed))
    texts = [
        *variants,
        *edited_variants,
        *chain,
        *EDGE_CASE_TEXTS,
        edited(EDGE_CASE_TEXTS[-1], 50, 3),
        "WORD!",
    ]
    rows = [(1000 - 7 * i, text) for i, text in enumerate(texts)]

    clusters_df = near_duplicates.find_near_duplicates(
        documents(spark, rows), shard_bytes=100_000, block_shingles=3000
    )
    assert_rows_equal(clusters_df, expected_duplicate_clusters(rows))


@pytest.mark.parametrize("factor", [1, 1.25, 3])
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(factor):
    rng = np.random.default_rng(1)
    weights_a = rng.uniform(0.5, 4, 30).astype(np.float32)
    weights_b = (weights_a * factor * rng.choice([1, 1, 0.4], 30)).astype(np.float32)
    elements = np.tile(mix64(np.arange(30)), 2)

    signatures = near_duplicates.compute_weighted_minhash(
        elements, np.r_[weights_a, weights_b], [0, 30], 4000
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity, abs=0.03
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_prose(1, 300)
    other_text = generate_prose(2, 300)
    rows = [
        (5, text),
        (5, text),
        (7, edited(text, 1, 1)),
        (9, other_text),
        (None, other_text),
        (11, None),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "kept", "class_id", "text_key", "shard"
    )
    original_setting = spark.conf.get(RELEASE_SHUFFLES)

    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "kept"),
        [(i, "clash") for i in (5, 9, None, 11)],
    )
    assert spark.conf.get(RELEASE_SHUFFLES) == original_setting


def test_texts_with_same_doc_id_share_a_cluster(spark):
    text = generate_prose(1, 300)
    other_text = generate_prose(2, 300)
    rows = [
        (3, text),
        (5, edited(text, 1, 1)),
        (5, other_text),
        (8, other_text),
        (9, generate_prose(3, 300)),
    ]
    clusters_df = near_duplicates.find_near_duplicates(documents(spark, rows))
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id"),
        [(3, 3), (5, 3), (5, 3), (8, 3), (9, 9)],
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates.find_near_duplicates(documents(spark, [])).collect() == []
