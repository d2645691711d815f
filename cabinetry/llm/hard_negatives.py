"""Mine hard negatives: rows with a different label that score close to an anchor's positives.

Scores are integer inner products, and the top-k search is exact. It follows MAXIMUS (Abuzaid et
al., "To Index or Not to Index", 2019). Anchors are clustered by direction. If every anchor in a
cluster is within angle r of the centroid, and a candidate is at angle a from it, each anchor's
score is bounded by its norm times ``|candidate| * cos(max(a - r, 0))``. Candidates are sorted by
this upper bound once per cluster. Each anchor scans the sorted list and terminates early once the
bound shows that no remaining candidate can enter its top k.

Anchors are processed in blocks of bounded size. Each block is broadcast, each task scans its own
partition of candidates, and only the per-task top k are shuffled. Pruning is less effective on
poorly clustered vectors; in the worst case every candidate is scored, with the same result.
"""

import argparse
import math
from collections.abc import Iterator
from contextlib import ExitStack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
)

from cabinetry.sources.snapshots import scratch_dir, shuffles_released
from cabinetry.sources.staging import StagedTable

QUANTISATION = 256
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 10
# Allowed score range for a negative, as percentages of its positive's score.
WINDOW_PERCENT = (30, 90)

# Approximate number of vector components per anchor block and per candidate list.
BLOCK_COMPONENTS = 2**21
LIST_COMPONENTS = 2**22
ANCHORS_PER_CLUSTER = 64
CLUSTERING_PASSES = 8
# Scan batches start small, while the top-k thresholds are still low, and double up to a limit.
FIRST_STEP, LONGEST_STEP = 128, 4096

# Scores fit in int64 for squared norms below the first limit, and are exact in float64 below the
# second. The margin compensates for rounding error in the angles, which is largest near zero.
MAX_SQUARED_LENGTH = 2.0**62
EXACT_IN_DOUBLES = 2.0**52
BOUND_MARGIN = 1e-6
NO_SCORE = np.iinfo(np.int64).min

HITS = "anchor_no int, slot int, vec_id bigint, score bigint"
TRIPLETS = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, "
    "negative_score bigint"
)


class Vectors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    components: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> "Vectors":
        return Vectors(*(column[rows] for column in self))


class AnchorCluster(NamedTuple):
    """Block-local indices of anchors within angle ``radius`` of the unit vector ``centre``."""

    members: np.ndarray
    centre: np.ndarray
    radius: float


class TopKQuery(NamedTuple):
    """A batch of top-``k`` queries, one per anchor and *slot*, each with its own score range."""

    anchors: Vectors
    clusters: list[AnchorCluster]
    lowest: np.ndarray
    highest: np.ndarray
    same_label: bool
    k: int


def quantise_embeddings(embeddings: DataFrame, scale: int = QUANTISATION) -> DataFrame:
    """Return valid, deduplicated (vec_id, label, vector) rows quantised as ``floor(scale * x)``."""
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    # A null component makes this null, and an infinite or NaN component fails the limit check.
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    row = struct(col("label").cast("long"), transform(scaled, lambda x: floor(x)))
    return (
        embeddings.filter(col("vec_id").isNotNull() & col("label").isNotNull())
        .filter(squared_norm < MAX_SQUARED_LENGTH)
        .select(col("vec_id").cast("long"), row.alias("row"))
        .groupBy("vec_id")
        .agg(
            F.min("row")
            .cast("struct<label: bigint, vector: array<bigint>>")
            .alias("row")
        )
        .select("vec_id", "row.*")
    )


def to_vectors(rows: pa.Table, dimensions: int) -> Vectors:
    """Convert `quantise_embeddings` rows to NumPy arrays, zero-padding short vectors."""
    vectors = rows["vector"].combine_chunks()
    sizes = pc.list_value_length(vectors).to_numpy()
    components = np.zeros((len(rows), dimensions), np.int64)
    components[np.arange(dimensions) < sizes[:, None]] = vectors.flatten().to_numpy()
    norms = np.linalg.norm(components, axis=1)
    if norms.max(initial=0) ** 2 < EXACT_IN_DOUBLES:
        components = components.astype(np.float64)
    return Vectors(
        rows["vec_id"].to_numpy(), rows["label"].to_numpy(), components, norms
    )


def inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact scores, using fast float64 matmul unless either side's norms are too large."""
    if anchors.dtype != candidates.dtype:
        anchors = anchors.astype(np.int64)
        candidates = candidates.astype(np.int64)
    return (anchors @ candidates.T).astype(np.int64, copy=False)


def _normalise_vectors(vectors: Vectors) -> np.ndarray:
    return vectors.components / np.maximum(vectors.lengths, 1)[:, None]


def cluster_anchors(anchors: Vectors, anchors_per_cluster: int) -> list[AnchorCluster]:
    """Cluster anchors by direction with spherical k-means.

    Clusters far above the target size, such as those made of duplicate vectors, are split.
    """
    directions = _normalise_vectors(anchors)
    centroids = directions[::anchors_per_cluster].copy()
    chunks = np.array_split(directions, math.ceil(len(directions) / LONGEST_STEP))
    for _ in range(CLUSTERING_PASSES):
        nearest = np.concatenate(
            [(chunk @ centroids.T).argmax(axis=1) for chunk in chunks]
        )
        centroids[:] = 0
        np.add.at(centroids, nearest, directions)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)

    clusters = []
    order = np.argsort(nearest, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1):
        centroid = centroids[nearest[group[0]]]
        for members in np.array_split(
            group, math.ceil(len(group) / (4 * anchors_per_cluster))
        ):
            radius = np.arccos(np.clip(directions[members] @ centroid, -1, 1)).max()
            clusters.append(AnchorCluster(members, centroid, radius))
    return clusters


class TopKSearcher:
    """Track the running top ``k`` candidates for each query slot, breaking ties by smallest id."""

    def __init__(self, query: TopKQuery):
        self.search, self.n_scored = query, 0
        self.scores = np.full((*query.lowest.shape, query.k), NO_SCORE)
        self.ids = np.zeros(self.scores.shape, np.int64)

    def walk(self, candidates: Vectors) -> None:
        """Scan the candidates for each cluster by descending upper bound, terminating early."""
        directions = _normalise_vectors(candidates)
        anchors = self.search.anchors
        for members, centroid, radius in self.search.clusters:
            angles = np.arccos(np.clip(directions @ centroid, -1, 1))
            bounds = candidates.lengths * (
                np.cos(np.maximum(angles - radius, 0)) + BOUND_MARGIN
            )
            scan_order = np.argsort(-bounds)

            start, batch_size = 0, FIRST_STEP
            while start < len(scan_order):
                max_scores = anchors.lengths[members] * bounds[scan_order[start]]
                members = members[max_scores >= self._floors(members).min(axis=1)]
                if not len(members):
                    break
                self._score(
                    members, candidates.take(scan_order[start : start + batch_size])
                )
                start = start + batch_size
                batch_size = min(2 * batch_size, LONGEST_STEP)

    def hits(self) -> pa.RecordBatch:
        anchor, slot, _ = hit_idx = np.nonzero(self.scores != NO_SCORE)
        keys = {"anchor_no": anchor.astype(np.int32), "slot": slot.astype(np.int32)}
        return pa.record_batch(
            {**keys, "vec_id": self.ids[hit_idx], "score": self.scores[hit_idx]}
        )

    def _floors(self, members: np.ndarray) -> np.ndarray:
        """Return the minimum score a candidate needs to enter each slot's top k."""
        return np.maximum(self.search.lowest[members], self.scores[members, :, -1])

    def _score(self, members: np.ndarray, candidates: Vectors) -> None:
        query = self.search
        cutoffs = self._floors(members)
        scores = inner_products(
            query.anchors.components[members], candidates.components
        )
        self.n_scored += scores.size

        rows, columns = np.nonzero(scores >= cutoffs.min(axis=1, keepdims=True))
        anchors = members[rows]
        ids = candidates.ids[columns]
        scores = scores[rows, columns]
        is_same_label = query.anchors.labels[anchors] == candidates.labels[columns]
        is_eligible = (is_same_label == query.same_label) & (
            query.anchors.ids[anchors] != ids
        )
        in_range = (scores[:, None] >= cutoffs[rows]) & (
            scores[:, None] <= query.highest[anchors]
        )
        hits, slots = np.nonzero(in_range & is_eligible[:, None])
        self._keep_best(
            anchors[hits] * cutoffs.shape[1] + slots, ids[hits], scores[hits]
        )

    def _keep_best(
        self, slot_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge new hits into the top k; ``slot_idx`` holds flattened (anchor, slot) indices."""
        k, updated = self.search.k, np.unique(slot_idx)
        best_ids = self.ids.reshape(-1, k)
        best_scores = self.scores.reshape(-1, k)
        slot_idx = np.r_[np.repeat(updated, k), slot_idx]
        ids = np.r_[best_ids[updated].ravel(), ids]
        scores = np.r_[best_scores[updated].ravel(), scores]

        # Sort descending with bitwise NOT, because negation would overflow at NO_SCORE.
        order = np.lexsort((ids, ~scores, slot_idx))
        top_k_idx = order[
            np.searchsorted(slot_idx[order], updated)[:, None] + np.arange(k)
        ]
        best_ids[updated], best_scores[updated] = ids[top_k_idx], scores[top_k_idx]


def find_top_k_hits(
    candidates: DataFrame, query: TopKQuery, exit_stack: ExitStack
) -> DataFrame:
    """Return the global top ``k`` candidates per slot, as `HITS` rows with a 1-based ``rank``.

    The broadcast query is destroyed when ``exit_stack`` closes, so consume the result before then.
    """
    dimensions = query.anchors.components.shape[1]
    broadcast_query = candidates.sparkSession.sparkContext.broadcast(query)
    exit_stack.callback(broadcast_query.destroy)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = TopKSearcher(broadcast_query.value)
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) * dimensions >= LIST_COMPONENTS:
                searcher.walk(to_vectors(pa.Table.from_batches(buffer), dimensions))
                buffer = []
        if buffer:
            searcher.walk(to_vectors(pa.Table.from_batches(buffer), dimensions))
        yield searcher.hits()

    rank_window = Window.partitionBy("anchor_no", "slot").orderBy(
        desc("score"), "vec_id"
    )
    return (
        candidates.mapInArrow(search_partition, HITS)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= query.k)
    )


def _percent_of(scores: np.ndarray, percent: int) -> np.ndarray:
    """Compute ``floor(scores * percent / 100)`` without intermediate int64 overflow."""
    quotient, remainder = np.divmod(scores, 100)
    return quotient * percent + remainder * percent // 100


def _mine_block_triplets(
    candidates: DataFrame,
    anchors: Vectors,
    n_positives: int,
    n_negatives: int,
    window_percent: tuple[int, int],
    exit_stack: ExitStack,
) -> DataFrame:
    """Find a block's positives, then search for negatives in ranges derived from their scores."""
    clusters = cluster_anchors(anchors, ANCHORS_PER_CLUSTER)
    n_anchors = len(anchors.ids)
    full_range = np.full((n_anchors, 1), NO_SCORE), np.full((n_anchors, 1), ~NO_SCORE)
    query = TopKQuery(anchors, clusters, *full_range, same_label=True, k=n_positives)
    hits = find_top_k_hits(candidates, query, exit_stack).toArrow()
    anchor_no, rank, scores = (
        hits[name].to_numpy() for name in ("anchor_no", "rank", "score")
    )

    # Disable slots with no positive or an empty range by giving them an unreachable lower bound.
    min_scores = np.full((n_anchors, n_positives), ~NO_SCORE)
    max_scores = np.full(min_scores.shape, NO_SCORE)
    min_scores[anchor_no, rank - 1] = -_percent_of(-scores, window_percent[0])
    max_scores[anchor_no, rank - 1] = _percent_of(scores, window_percent[1])
    min_scores[min_scores > max_scores] = ~NO_SCORE
    query = TopKQuery(
        anchors, clusters, min_scores, max_scores, same_label=False, k=n_negatives
    )
    negatives = find_top_k_hits(candidates, query, exit_stack)

    positives = {
        "anchor_no": anchor_no,
        "slot": rank - 1,
        "anchor_id": anchors.ids[anchor_no],
        "positive_id": hits["vec_id"],
        "positive_score": scores,
    }
    positives = candidates.sparkSession.createDataFrame(pa.table(positives))
    return negatives.join(positives, ["anchor_no", "slot"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column | None = None,
    n_positives: int = POSITIVES,
    n_negatives: int = NEGATIVES,
    window_percent: tuple[int, int] = WINDOW_PERCENT,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Build scored training triplets from (vec_id, embedding, label) rows.

    ``is_anchor`` is a predicate on vec_id and label; by default every hundredth id is an anchor.
    An anchor's positives are the top ``n_positives`` other rows with the same label. Each positive
    is paired with the top ``n_negatives`` rows with a different label that score within
    ``window_percent`` of the positive's score, ranked from 1. Ties are broken by smallest id, and
    a positive that scores below zero gets no negatives.

    Rows are dropped if the id, label, vector or any component is null, if a component is not
    finite, or if the norm is large enough for a score to overflow int64. Vectors may differ in
    dimension or be empty, and are zero-padded. Rows are deduplicated by id, keeping the smallest
    (label, vector). Other columns are ignored, and empty input produces empty output.
    """
    if (
        min(n_positives, n_negatives) < 1
        or not 0 <= window_percent[0] <= window_percent[1] <= 100
    ):
        raise ValueError(
            "Ask for at least one of each kind, and for a window within 0 to 100"
        )
    spark = embeddings.sparkSession
    work_dir = scratch_dir(spark, "hard_negatives")
    is_anchor = col("vec_id") % ANCHOR_EVERY == 0 if is_anchor is None else is_anchor

    with shuffles_released(spark):
        vectors = StagedTable(quantise_embeddings(embeddings), f"{work_dir}/vectors")
    n_anchors, dimensions = vectors.rows.agg(
        count_if(is_anchor), F.max(size("vector"))
    ).first()
    if not n_anchors:
        vectors.drop()
        return spark.createDataFrame([], TRIPLETS)
    # Stage the anchors separately to avoid a full scan of the vectors to load each block.
    all_anchors = StagedTable(vectors.rows.filter(is_anchor), f"{work_dir}/anchors")

    # Account for each anchor's result buffers, which dominate memory for low-dimensional vectors.
    n_blocks = math.ceil(
        n_anchors * max(dimensions, n_positives * n_negatives) / block_components
    )
    settings = n_positives, n_negatives, window_percent
    for block in range(n_blocks):
        in_block = pmod(xxhash64("vec_id"), lit(n_blocks)) == block
        anchors = all_anchors.rows.filter(in_block).toArrow().sort_by("vec_id")
        if len(anchors):
            with shuffles_released(spark), ExitStack() as exit_stack:
                anchors = to_vectors(anchors, dimensions)
                triplets = _mine_block_triplets(
                    vectors.rows, anchors, *settings, exit_stack
                )
                triplets.write.parquet(f"{work_dir}/triplets/block={block}")
    vectors.drop()
    all_anchors.drop()
    return spark.read.schema(TRIPLETS).parquet(f"{work_dir}/triplets").drop("block")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Mine hard negatives from labelled embeddings."
    )
    parser.add_argument("input_dir", help="folder that holds embeddings.parquet")
    parser.add_argument("output_dir", help="new folder for the triplets")
    parser.add_argument("--anchor-every", type=int, default=ANCHOR_EVERY)
    parser.add_argument("--positives", type=int, default=POSITIVES)
    parser.add_argument("--negatives", type=int, default=NEGATIVES)
    parser.add_argument("--window-percent", type=int, nargs=2, default=WINDOW_PERCENT)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("mine_hard_negatives").getOrCreate()
    embeddings = spark.read.parquet(f"{args.input_dir}/embeddings.parquet")
    is_anchor = col("vec_id") % args.anchor_every == 0
    settings = args.positives, args.negatives, tuple(args.window_percent)
    mine_hard_negatives(embeddings, is_anchor, *settings).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
