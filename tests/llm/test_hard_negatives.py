import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast
from pyspark.sql.functions import col

from cabinetry.llm import hard_negatives
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows_equal

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def expected_hard_negatives(rows, anchor_stride=100):
    valid_rows = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or None in vector:
            continue
        if all(abs(x) < 1e7 for x in vector):
            row = (label, [math.floor(256 * x) for x in vector])
            valid_rows[vec_id] = min(valid_rows.get(vec_id, row), row)

    for anchor, (label, vector) in valid_rows.items():
        if anchor % anchor_stride:
            continue
        scores = {
            i: sum(a * b for a, b in zip(vector, candidate))
            for i, (_, candidate) in valid_rows.items()
        }
        ranked_ids = sorted(valid_rows, key=lambda i: (-scores[i], i))
        negative_candidates = [i for i in ranked_ids if valid_rows[i][0] != label]
        for positive in [
            i for i in ranked_ids if valid_rows[i][0] == label and i != anchor
        ][:5]:
            score = scores[positive]
            negatives = [
                i
                for i in negative_candidates
                if 30 * score <= 100 * scores[i] <= 90 * score
            ]
            for rank, negative in enumerate(negatives[:10], 1):
                yield anchor, positive, rank, negative, score, scores[negative]


def generate_clustered_embeddings(n_rows, noise_std, seed=0):
    """Generate vectors around 12 random centroids, with labels independent of the clusters."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(12, 8))[rng.integers(12, size=n_rows)]
    vectors += noise_std * rng.normal(size=vectors.shape)
    return [
        (i, vector.tolist(), int(rng.integers(3))) for i, vector in enumerate(vectors)
    ]


def test_triplets_match_brute_force_on_sample(spark, sample):
    embeddings_df = spark.read.parquet(f"{sample.dir}/embeddings.parquet")
    expected = list(expected_hard_negatives(sample["embeddings"]))
    assert expected
    assert_rows_equal(hard_negatives.mine_hard_negatives(embeddings_df), expected)


def test_multiple_blocks_clusters_and_lists_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_CLUSTER", 4)
    monkeypatch.setattr(hard_negatives, "LIST_COMPONENTS", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "400")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = generate_clustered_embeddings(4000, 0.2) + [
        (i, [1.0] * 8, i % 2) for i in range(4000, 6000)
    ]

    triplets_df = hard_negatives.mine_hard_negatives(
        session.createDataFrame(rows, EMBEDDINGS_SCHEMA),
        col("vec_id") % 40 == 0,
        block_components=4000,
    )
    assert_rows_equal(triplets_df, expected_hard_negatives(rows, 40))


def test_cleans_up_broadcasts_and_intermediate_files(spark, monkeypatch, tmp_path):
    destroy_calls = []
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda broadcast: destroy_calls.append(original_destroy(broadcast)),
    )
    monkeypatch.setattr(
        hard_negatives, "scratch_dir", lambda session, name: str(tmp_path)
    )
    rows = generate_clustered_embeddings(300, 0.5)

    triplets_df = hard_negatives.mine_hard_negatives(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )

    assert len(destroy_calls) == 2 and [path.name for path in tmp_path.iterdir()] == [
        "triplets"
    ]
    assert_rows_equal(triplets_df, expected_hard_negatives(rows))


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    rng = np.random.default_rng(1)
    rows = [(i, (rng.integers(-2, 3, 3) / 256).tolist(), i % 4) for i in range(-40, 60)]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [1.0],
        [0.5] * 5,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e30],
    ]
    edge_cases += [[4e6 + 1 / 256, 3e6], [3e6, 1e6 + 3 / 256], [1e6, 2e6 + 1 / 256]]
    rows += [(100 + 5 * i, vector, i % 2) for i, vector in enumerate(edge_cases)]
    rows += [
        (None, [1.0], 1),
        (300, [1.0], None),
        (305, [1.0], 9),
        *rows[:7],
        (0, [9.0], 7),
    ]
    embeddings_df = add_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "score", "row", "vector"
    )

    triplets_df = hard_negatives.mine_hard_negatives(
        embeddings_df, col("vec_id") % 5 == 0
    )
    assert_rows_equal(triplets_df, expected_hard_negatives(rows, 5))


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0)], [(0, [], 0), (1, [], 0)]]
)
def test_too_few_rows_return_no_triplets(spark, rows):
    triplets_df = hard_negatives.mine_hard_negatives(
        spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    assert triplets_df.collect() == [] and len(triplets_df.columns) == 6


def test_search_on_clustered_vectors_terminates_early_with_exact_top_k():
    ids, vectors, labels = zip(*generate_clustered_embeddings(20_000, 0.05))
    columns = {
        "vec_id": ids,
        "label": labels,
        "vector": np.floor(256 * np.array(vectors)).tolist(),
    }
    candidates = hard_negatives.to_vectors(pa.table(columns), 8)
    anchors = candidates.take(np.arange(0, 20_000, 50))
    score_bounds = np.full((400, 1), hard_negatives.NO_SCORE), np.full((400, 1), 2**60)
    clusters = hard_negatives.cluster_anchors(anchors, 8)

    searcher = hard_negatives.TopKSearcher(
        hard_negatives.TopKQuery(anchors, clusters, *score_bounds, False, 10)
    )
    searcher.walk(candidates)

    scores = anchors.components @ candidates.components.T
    scores[anchors.labels[:, None] == candidates.labels] = -np.inf
    assert (
        searcher.ids[:, 0] == np.argsort(-scores, axis=1, kind="stable")[:, :10]
    ).all()
    assert searcher.n_scored < 0.25 * scores.size
