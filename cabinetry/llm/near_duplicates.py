"""Cluster exact and near-duplicate documents using weighted MinHash and LSH.

Each text is a TF-IDF vector over its shingles (word 5-grams, ignoring case and punctuation).
A shingle that occurs ``tf`` times in the text, and in ``df`` of the ``n`` distinct texts, has weight

    (1 + ln tf) * (2 - ln df / ln n)

The second factor is the inverse document frequency, scaled to the range [1, 2]. Without scaling,
the content shared by thousands of near duplicates would have negligible weight compared with the
few edits in each, so the largest clusters would go undetected.

Two texts are connected by an edge if their weighted Jaccard similarity (the sum of element-wise
minimum weights over the sum of maximums) meets the threshold. Improved consistent weighted sampling
(Ioffe, 2010) produces samples that collide with exactly that probability. Bands of samples are
hashed into LSH buckets, candidates in the same bucket are compared exactly, and the connected
components of the resulting graph are the duplicate clusters, identified by ``class_id``.
"""

import argparse
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cabinetry.llm.words import (
    iter_chunk_slices,
    hash_words,
    mix64,
    concat_ranges,
    span_hashes,
)
from cabinetry.operators.directory_graphs import connected_components
from cabinetry.sources.snapshots import scratch_dir, shuffles_released

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8

# The band count is chosen so a pair at the threshold is missed with at most MISS_PROBABILITY.
SAMPLES_PER_BAND = 5
MISS_PROBABILITY = 1e-4

# Target shard size for TF-IDF weighting. The number of reducers equals the number of shards.
SHARD_BYTES = 8 * 2**20
# Target block size, in shingles, for comparing buckets. Each text counts as at least MIN_TEXT_LOAD.
BLOCK_SHINGLES = 250_000
MIN_TEXT_LOAD = 100

# Rows exchanged between shards and reducers (``counter``): packed 32-bit fingerprints and counts.
SHINGLE_COUNTS_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("counter", pa.int64()),
        ("fingerprints", pa.binary()),
        ("counts", pa.binary()),
    ]
)
VECTORS_SCHEMA = pa.schema(
    [
        ("text_key", pa.binary()),
        ("shingles", pa.binary()),
        ("weights", pa.binary()),
        ("shared_weight", pa.float64()),
        ("private_weight", pa.float64()),
    ]
)


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of values as binary, which Spark transfers far more cheaply than arrays."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of values and the row offsets into it."""
    offsets = (
        np.r_[0, np.cumsum(pc.binary_length(column).to_numpy())]
        // np.dtype(dtype).itemsize
    )
    return (
        np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype),
        offsets,
    )


def _count_shingles(
    shard: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their term frequencies and the per-text offsets."""
    words, word_offsets = _unpack(shard["words"], np.uint32)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, 1)
    starts = concat_ranges(word_offsets[:-1], n_shingles)
    shingles = span_hashes(
        words,
        starts,
        starts + np.repeat(np.minimum(n_words, shingle_words), n_shingles),
    )

    offsets = np.r_[0, np.cumsum(n_shingles)]
    for start, end in itertools.pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.r_[True, shingles[1:] != shingles[:-1]]
    is_first[offsets[:-1]] = True
    first_idx = np.flatnonzero(is_first)
    return (
        shingles[first_idx],
        np.diff(first_idx, append=len(shingles)),
        np.searchsorted(first_idx, offsets),
    )


def _build_count_keys(shingles: np.ndarray, n_reducers: int) -> np.ndarray:
    """Build keys with a shingle's reducer id in the high 32 bits and its fingerprint in the low 32."""
    shift = np.uint64(32)
    return (shingles >> shift) % np.uint64(n_reducers) << shift | shingles & np.uint64(
        2**32 - 1
    )


def build_tfidf_vectors(
    texts: DataFrame, n_texts: int, n_shards: int, threshold: float, shingle_words: int
) -> DataFrame:
    """Build a TF-IDF vector for each distinct (text_key, text) that could have a near duplicate.

    Each shard pre-aggregates its document frequencies and sends one row to each reducer. Reducers
    return totals only for shingles that occur in multiple texts. A hot shingle therefore costs one
    entry per shard. Reducers identify shingles by 32-bit fingerprints; regardless of corpus size,
    about one shingle in 3,000 collides with another and gets a slightly lower weight.

    Shingles unique to one text can never be in an intersection, so only their total weight is kept
    (``private_weight``). Texts with too much unique weight to meet the threshold are pruned.
    """

    def hash_distinct_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"]):
                keys = batch["text_key"][rows].to_pylist()
                unseen = {key: row for row, key in enumerate(keys) if key not in seen}
                seen.update(unseen)
                chunk = batch[rows].take(pa.array(unseen.values(), pa.int64()))
                words = hash_words(chunk["text"])
                packed = _pack(words.hashes.astype(np.uint32), words.offsets)
                hashed = pa.record_batch(
                    {"text_key": chunk["text_key"], "words": packed}
                )
                yield hashed.filter(pa.array(np.diff(words.offsets) > 0))

    def count_shard_frequencies(shard: pa.Table) -> pa.Table:
        shingles, _, _ = _count_shingles(shard, shingle_words)
        keys, counts = np.unique(
            _build_count_keys(shingles, n_shards), return_counts=True
        )
        reducer_ids, first_idx = np.unique(keys >> np.uint64(32), return_index=True)
        columns = [
            np.full(len(reducer_ids), shard["shard"][0].as_py()),
            reducer_ids.astype(np.int64),
            _pack(keys.astype(np.uint32), np.r_[first_idx, len(keys)]),
            _pack(counts.astype(np.float32), np.r_[first_idx, len(keys)]),
        ]
        return pa.table(columns, schema=SHINGLE_COUNTS_SCHEMA)

    def merge_shard_frequencies(partials: pa.Table) -> pa.Table:
        fingerprints, offsets = _unpack(partials["fingerprints"], np.uint32)
        counts, _ = _unpack(partials["counts"], np.float32)
        _, inverse = np.unique(fingerprints, return_inverse=True)
        totals = np.bincount(inverse, counts).astype(np.float32)[inverse]
        shared_idx = np.flatnonzero(totals > 1)
        offsets = np.searchsorted(shared_idx, offsets)
        packed = [
            _pack(fingerprints[shared_idx], offsets),
            _pack(totals[shared_idx], offsets),
        ]
        table = pa.table(
            [partials["shard"], partials["counter"], *packed],
            schema=SHINGLE_COUNTS_SCHEMA,
        )
        return table.filter(pa.array(np.diff(offsets) > 0))

    def compute_tfidf(shard: pa.Table, doc_freqs: pa.Table) -> pa.Table:
        if not len(doc_freqs):
            return VECTORS_SCHEMA.empty_table()
        doc_freqs = doc_freqs.sort_by("counter")
        fingerprints, offsets = _unpack(doc_freqs["fingerprints"], np.uint32)
        reducer_ids = np.repeat(
            doc_freqs["counter"].to_numpy(), np.diff(offsets)
        ).astype(np.uint64)
        shared_keys = reducer_ids << np.uint64(32) | fingerprints
        totals, _ = _unpack(doc_freqs["counts"], np.float32)

        shingles, tf, offsets = _count_shingles(shard, shingle_words)
        keys = pa.array(_build_count_keys(shingles, n_shards))
        key_idx = pc.index_in(keys, value_set=pa.array(shared_keys)).fill_null(-1)
        df = np.r_[totals, np.float32(1)][key_idx.to_numpy()]
        idf = 2 - np.log(df) / np.float32(math.log(max(n_texts, 2)))
        weights = (1 + np.log(tf.astype(np.float32))) * idf.clip(min=1)

        is_shared = df > 1
        total_weight = np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
        shared_weight = np.add.reduceat(
            weights * is_shared, offsets[:-1], dtype=np.float64
        )
        offsets = np.searchsorted(np.flatnonzero(is_shared), offsets)
        packed = [
            _pack(shingles[is_shared], offsets),
            _pack(weights[is_shared], offsets),
        ]
        vectors = pa.table(
            [shard["text_key"], *packed, shared_weight, total_weight - shared_weight],
            schema=VECTORS_SCHEMA,
        )
        return vectors.filter(
            pa.array(shared_weight >= threshold * total_weight - 1e-9)
        )

    shards = (
        texts.select("text_key", "text")
        .mapInArrow(hash_distinct_texts, "text_key binary, words binary")
        .withColumn("shard", pmod(xxhash64("text_key"), lit(n_shards)))
        .repartition("shard")
        .dropDuplicates(["shard", "text_key"])
        .groupBy("shard")
    )
    doc_freqs = (
        shards.applyInArrow(
            count_shard_frequencies, from_arrow_schema(SHINGLE_COUNTS_SCHEMA)
        )
        .groupBy("counter")
        .applyInArrow(merge_shard_frequencies, from_arrow_schema(SHINGLE_COUNTS_SCHEMA))
    )
    return shards.cogroup(doc_freqs.groupBy("shard")).applyInArrow(
        compute_tfidf, from_arrow_schema(VECTORS_SCHEMA)
    )


def compute_weighted_minhash(
    elements: np.ndarray, weights: np.ndarray, starts: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a weighted MinHash signature row for each vector, given their offsets in ``starts``.

    Uses improved consistent weighted sampling. Each element seeds its own draws of r and c from
    Gamma(2, 1) and beta from Uniform(0, 1). With t = floor(ln(weight) / r + beta), the element that
    minimizes c / exp(r * (t - beta + 1)) is selected, and the sample is a hash of it and its t.
    """
    log_weights = np.log(weights)
    seeds = mix64(np.arange(1, 5 * n_samples + 1)).reshape(n_samples, 5, 1)
    samples = np.empty((len(starts), n_samples), np.uint32)
    for sample_idx, seed in enumerate(seeds):
        bits = (mix64(elements ^ seed) >> np.uint64(41)).astype(np.int32)
        uniform = (bits.astype(np.float32) + 0.5) / 2**23
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(log_weights / r + beta)
        rank = c * np.exp(-r * (t - beta + 1))

        # Positive floats sort like their bit patterns, so one min finds the lowest rank's sample.
        sample = mix64(elements + t.astype(np.int64).view(np.uint64)) >> np.uint64(32)
        sort_keys = rank.view(np.uint32).astype(np.uint64) << np.uint64(32) | sample
        samples[:, sample_idx] = np.minimum.reduceat(sort_keys, starts).astype(
            np.uint32
        )
    return samples


def with_lsh_buckets(vectors: DataFrame, threshold: float) -> DataFrame:
    """Add a ``buckets`` column with one hash per band of the vector's weighted MinHash signature."""
    band_miss_prob = max(1 - threshold**SAMPLES_PER_BAND, MISS_PROBABILITY)
    n_bands = math.ceil(math.log(MISS_PROBABILITY) / math.log(band_miss_prob))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["shingles"], 2**16):
                chunk = batch[rows]
                shingles, offsets = _unpack(chunk["shingles"], np.uint64)
                weights, _ = _unpack(chunk["weights"], np.float32)

                # Represent all shingles unique to a text with one synthetic element.
                private_weights = np.maximum(chunk["private_weight"].to_numpy(), 1e-9)
                signatures = compute_weighted_minhash(
                    np.insert(
                        shingles, offsets[:-1], mix64(chunk["text_id"].to_numpy())
                    ),
                    np.insert(weights, offsets[:-1], private_weights),
                    offsets[:-1] + np.arange(len(chunk)),
                    n_bands * SAMPLES_PER_BAND,
                )
                band_starts = np.arange(0, signatures.size, SAMPLES_PER_BAND)
                band_hashes = span_hashes(
                    signatures.ravel(), band_starts, band_starts + SAMPLES_PER_BAND
                )
                buckets = band_hashes.view(np.int64).reshape(-1, n_bands) ^ np.arange(
                    n_bands
                )
                yield chunk.append_column(
                    "buckets", pa.array(list(buckets), pa.list_(pa.int64()))
                )

    return vectors.mapInArrow(
        assign_buckets, f"{vectors.schema.toDDL()}, buckets array<bigint>"
    )


def _find_class_merges(
    candidates: list[dict], threshold: float
) -> set[tuple[int, int]]:
    """Compare candidates from different clusters and return the (old, new) cluster ids to merge.

    If p is a text's private weight divided by its shared weight, a pair's similarity is at most
    1 / (1 + p + p'). After sorting by p, each text therefore only needs to be compared with a prefix
    of the list. The text with the lowest p is processed first, then only those outside its cluster.
    """
    candidates = sorted(
        candidates, key=lambda text: text["private_weight"] / text["shared_weight"]
    )
    ratios = np.array(
        [text["private_weight"] / text["shared_weight"] for text in candidates]
    )
    prefix_lengths = np.searchsorted(
        ratios, 1 / threshold - 1 - ratios + 1e-9, side="right"
    )
    total_weights = np.array(
        [text["private_weight"] + text["shared_weight"] for text in candidates]
    )
    offsets = np.cumsum([0, *(len(text["weights"]) // 4 for text in candidates)])
    weights = np.frombuffer(
        b"".join(text["weights"] for text in candidates), np.float32
    )
    shingles = np.frombuffer(
        b"".join(text["shingles"] for text in candidates), np.uint64
    )
    vocabulary, vocab_idx = np.unique(shingles, return_inverse=True)

    initial_ids = np.array([text["class_id"] for text in candidates])
    cluster_ids = initial_ids.copy()
    dense_vector = np.zeros(len(vocabulary), np.float32)

    def merge_with_similar(i: int) -> None:
        prefix_len = prefix_lengths[i]
        if (cluster_ids[:prefix_len] == cluster_ids[i]).all():
            return
        query_slice = slice(offsets[i], offsets[i + 1])
        prefix_slice = slice(offsets[prefix_len])
        dense_vector[vocab_idx[query_slice]] = weights[query_slice]
        min_weights = np.minimum(
            dense_vector[vocab_idx[prefix_slice]], weights[prefix_slice]
        )
        dense_vector[vocab_idx[query_slice]] = 0
        overlap = np.add.reduceat(min_weights, offsets[:prefix_len], dtype=np.float64)
        is_similar = (
            overlap
            >= threshold * (total_weights[:prefix_len] + total_weights[i] - overlap)
            - 1e-9
        )
        ids_to_merge = np.append(cluster_ids[:prefix_len][is_similar], cluster_ids[i])
        cluster_ids[np.isin(cluster_ids, ids_to_merge, kind="sort")] = (
            ids_to_merge.min()
        )

    merge_with_similar(0)
    for unmatched_idx in np.flatnonzero(cluster_ids != cluster_ids[0]):
        merge_with_similar(unmatched_idx)
    return {
        (old, new)
        for old, new in zip(initial_ids.tolist(), cluster_ids.tolist())
        if old != new
    }


def verify_candidate_edges(
    candidates: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Compare (tile, text_id, class_id) candidates by exact weighted Jaccard, grouped by ``tile``.

    Returns only enough (high, low) edges to connect similar texts, rather than all similar pairs.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (
            text
            for batch in batches
            for rows in iter_chunk_slices(batch["shingles"])
            for text in batch[rows].to_pylist()
        )
        edges = (
            {"high": high, "low": low}
            for _, group in itertools.groupby(texts, key=lambda text: text["tile"])
            for high, low in _find_class_merges(list(group), threshold)
        )
        while edge_batch := list(itertools.islice(edges, 10_000)):
            yield pa.RecordBatch.from_pylist(edge_batch)

    return (
        candidates.join(vectors.drop("buckets"), "text_id")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "high bigint, low bigint")
        .distinct()
    )


def find_similarity_components(
    vectors: DataFrame, threshold: float, block_shingles: int, work_dir: str
) -> DataFrame:
    """Map each near-duplicate text id (high) to the smallest id (low) in its connected component.

    Each LSH bucket is split into blocks of bounded size; most fit in one. The first pass compares
    the texts in a block with each other and with the bucket's pivot (``centre``), the text with the
    lowest private-to-shared weight ratio. This finds a large cluster in linear time. The second pass
    compares texts outside the pivot's cluster with every block in the bucket, so no edge is missed.
    """
    spark = vectors.sparkSession
    bucket_members = vectors.select(
        "text_id",
        greatest(ceil("shared_weight"), lit(MIN_TEXT_LOAD)).alias("load"),
        (col("private_weight") / col("shared_weight")).alias("oddness"),
        explode("buckets").alias("bucket"),
    )
    (
        bucket_members.groupBy("bucket")
        .agg(
            count("*").alias("n_texts"),
            ceil(F.sum("load") / block_shingles).alias("n_blocks"),
            F.min(struct("oddness", "text_id"))["text_id"].alias("centre"),
        )
        .where(col("n_texts") > 1)
        .write.parquet(f"{work_dir}/buckets")
    )
    buckets = spark.read.parquet(f"{work_dir}/buckets")

    # The same texts often collide in many bands; key blocks by their members to compare them once.
    blocks = (
        bucket_members.join(buckets, "bucket")
        .groupBy("bucket", "centre", pmod(xxhash64("text_id"), "n_blocks"))
        .agg(collect_list("text_id").alias("texts"))
        .select(sort_array(array_union("texts", array("centre"))).alias("texts"))
        .distinct()
        .select(xxhash64("texts").alias("tile"), explode("texts").alias("text_id"))
        .withColumn("class_id", col("text_id"))
    )
    components = connected_components(
        verify_candidate_edges(blocks, vectors, threshold), f"{work_dir}/blocks"
    )

    split_buckets = buckets.where(col("n_blocks") > 1)
    if split_buckets.isEmpty():
        return components

    labeled_members = (
        bucket_members.join(split_buckets, "bucket")
        .join(components, col("text_id") == col("high"), "left")
        .withColumn("class_id", coalesce("low", "text_id"))
        .drop("high", "low")
        .join(components, col("centre") == col("high"), "left")
        .withColumn("is_outside", col("class_id") != coalesce("low", "centre"))
        .select("bucket", "text_id", "class_id", "load", "is_outside")
    )
    labeled_members.write.parquet(f"{work_dir}/split_buckets")
    labeled_members = spark.read.schema(labeled_members.schema).parquet(
        f"{work_dir}/split_buckets"
    )

    is_outside = col("is_outside")
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    block_fraction = least(col("load") / block_shingles, lit(1.0))
    block_counts = (
        labeled_members.groupBy("bucket")
        .agg(
            ceil(F.sum(when(is_outside, block_fraction))).alias("outer_blocks"),
            ceil(F.sum(when(~is_outside, block_fraction))).alias("inner_blocks"),
        )
        .where(n_outer > 0)
    )
    id_hash = xxhash64("text_id")
    block_id = when(is_outside, pmod(id_hash, n_outer)).otherwise(
        n_outer + pmod(id_hash, n_inner)
    )
    n_paired_blocks = when(is_outside, n_outer + n_inner).otherwise(n_outer)
    block_pairs = (
        labeled_members.join(block_counts.hint("rebalance"), "bucket")
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            xxhash64("bucket", sort_array(array(block_id, "partner"))).alias("tile"),
            "text_id",
            "class_id",
        )
    )
    edges = components.unionByName(
        verify_candidate_edges(block_pairs, vectors, threshold)
    )
    return connected_components(edges, f"{work_dir}/block_pairs")


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = MIN_SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document a ``class_id``: the smallest ``doc_id`` in its duplicate cluster.

    ``first_copy_id`` is the smallest id with identical text, and ``kept`` flags the canonical
    document of each cluster. A text shorter than a shingle is treated as a single shingle. A text
    with no words only matches exact duplicates, and null text is treated as empty. Rows with a null
    ``doc_id`` are dropped, duplicate rows are collapsed, and an id with several texts yields one row
    per text. Texts with the same ``first_copy_id`` are treated as versions of that document and
    share a cluster. Texts are never truncated. Other columns are not read, and empty input returns
    no rows.
    """
    spark = docs.sparkSession
    work_dir = scratch_dir(spark, "near_duplicates")
    keyed_docs = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"),
        unhex(md5(coalesce("text", lit("")))).alias("text_key"),
        "text",
    )

    doc_keys = keyed_docs.select(
        "doc_id", "text_key", octet_length("text").alias("n_bytes")
    ).distinct()
    doc_keys.write.parquet(f"{work_dir}/copies")
    doc_keys = spark.read.schema(doc_keys.schema).parquet(f"{work_dir}/copies")
    distinct_texts = doc_keys.groupBy("text_key").agg(
        F.min("doc_id").alias("text_id"), F.max("n_bytes").alias("n_bytes")
    )
    n_texts, n_bytes = distinct_texts.agg(count("*"), F.sum("n_bytes")).first()
    text_ids = distinct_texts.drop("n_bytes")

    n_shards = (n_bytes or 0) // shard_bytes + 1
    tfidf_vectors = build_tfidf_vectors(
        keyed_docs, n_texts, n_shards, threshold, shingle_words
    )
    vectors = with_lsh_buckets(
        tfidf_vectors.join(text_ids, "text_key").drop("text_key"), threshold
    )

    # These shuffle files are twice the size of the corpus and unneeded once the vectors are written.
    with shuffles_released(spark):
        vectors.write.parquet(f"{work_dir}/vectors")
    vectors = spark.read.schema(vectors.schema).parquet(f"{work_dir}/vectors")

    components = find_similarity_components(
        vectors, threshold, block_shingles, work_dir
    )
    clusters = text_ids.join(components, col("text_id") == col("high"), "left").select(
        "text_key",
        coalesce("low", "text_id").alias("class_id"),
        col("text_id").alias("first_copy_id"),
    )
    return doc_keys.join(clusters.hint("rebalance"), "text_key").select(
        "doc_id",
        "class_id",
        "first_copy_id",
        (col("doc_id") == col("class_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = MIN_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest id in each duplicate cluster, preserving all columns.

    Duplicate rows are collapsed. Rows with a null ``doc_id`` are not clustered and are only
    deduplicated on exact text.
    """
    keep_flags = (
        find_near_duplicates(docs, threshold)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"))
    )
    return (
        docs.join(keep_flags.where(~col("kept")), "doc_id", "left_anti")
        .dropDuplicates(["doc_id", "text"])
        .to(docs.schema)
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the documents in ``input_dir`` and return each one's duplicate cluster assignment."""
    return find_near_duplicates(spark.read.parquet(f"{input_dir}/documents.parquet"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Keep one of each group of near copies."
    )
    parser.add_argument("input_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the documents that stay")
    parser.add_argument("--threshold", type=float, default=MIN_SIMILARITY)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("drop_near_duplicates").getOrCreate()
    docs = spark.read.parquet(f"{args.input_dir}/documents.parquet")
    drop_near_duplicates(docs, args.threshold).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
