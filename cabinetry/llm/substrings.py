"""Remove duplicate passages from a corpus using super-k-mer partitioning.

A *window* is a sequence of twenty words. Shuffling each window separately would move twenty times
the corpus size. Instead, windows are bucketed by their *minimiser*, the smallest hash among their
word 4-grams. Identical windows have the same minimiser and land in the same bucket. Adjacent
windows usually share a minimiser and are shuffled as one string, a *super-k-mer*, which reduces
the shuffle to about three times the corpus size. Each bucket sorts its windows by content, so
hashes determine partitioning but never equality.

A very frequent phrase or text would skew its buckets. Window counts are therefore computed first,
and windows with skewed minimisers are deduplicated with a regular aggregation instead.

A window's *position* is the index of its first word plus its text's ``origin``, which holds the
text hash in the upper 32 bits. This keeps positions distinct across texts that share a ``doc_id``.
"""

import argparse
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    shiftleft,
    shiftright,
    struct,
    trim,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from cabinetry.llm.words import (
    MAX_BITMAP_BITS,
    TokenisedTexts,
    broadcast_bitmap,
    iter_chunk_slices,
    in_bitmap,
    mix64,
    concat_ranges,
    span_hashes,
    split_words,
    windows,
)
from cabinetry.sources.snapshots import scratch_dir, shuffles_released

WINDOW_WORDS = 20
MINIMISER_WORDS = 4

# Bytes of input text per bucket, and per chunk that a task tokenises and packs at a time.
BUCKET_BYTES = 3 * 2**20
CHUNK_BYTES = 3 * 2**20

# Measure skew per slot (a fraction of a bucket), so a hot minimiser diverts few unrelated windows.
SLOTS_PER_BUCKET = 32
BYTES_PER_WORD = 6

# Schema of a shuffle block: the super-k-mers from one chunk for one bucket, with their words in a
# compressed string. A block with null packed_words lists windows already known to be duplicates.
PARCEL = pa.schema(
    [
        ("bucket", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("first_windows", pa.list_(pa.int64())),
        ("window_counts", pa.list_(pa.int32())),
        ("packed_words", pa.binary()),
    ]
)
SPANS = "doc_id bigint, start bigint, end bigint"
CUT_TEXT = pa.struct(
    [("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())]
)


def _compute_minimisers(
    words: TokenisedTexts, starts: np.ndarray, window: int
) -> np.ndarray:
    """Return each window's minimiser, rehashed because minima are not uniformly distributed."""
    vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        words.ids
    ]
    ngram_size = min(MINIMISER_WORDS, window)
    ngram_starts = np.arange(max(len(word_hashes) - ngram_size + 1, 0))
    min_hashes = span_hashes(word_hashes, ngram_starts, ngram_starts + ngram_size)
    n_covered = 1
    while n_covered < window - ngram_size + 1:
        step = min(n_covered, window - ngram_size + 1 - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return mix64(min_hashes[starts])


def _flag_duplicate_windows(
    word_ids: np.ndarray,
    starts: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    window: int,
) -> np.ndarray:
    """Flag windows that also occur at a smaller (doc_id, position) among the given windows.

    An initial sort by hash rules out windows with a unique hash. The remaining candidates are
    sorted by content for an exact comparison.
    """
    hashes = span_hashes(mix64(word_ids + 1), starts, starts + window)
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate = np.zeros(len(starts), bool)
    if len(hash_matches):
        is_duplicate[order[hash_matches]] = is_duplicate[order[hash_matches + 1]] = True
        candidates = np.flatnonzero(is_duplicate)
        candidates = candidates[
            np.lexsort((positions[candidates], doc_ids[candidates]))
        ]
        contents = sliding_window_view(word_ids, window)[starts[candidates]]
        keys = (
            np.ascontiguousarray(contents)
            .view(f"V{window * word_ids.itemsize}")
            .ravel()
        )
        _, first_indices, group_ids = np.unique(
            keys, return_index=True, return_inverse=True
        )
        earliest = candidates[first_indices[group_ids]]
        in_other_doc = doc_ids[candidates] != doc_ids[earliest]
        is_duplicate[candidates] = in_other_doc | (
            positions[candidates] != positions[earliest]
        )
    return is_duplicate


def _find_consecutive_runs(
    positions: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive positions with the same key."""
    is_run_start = np.ones(len(positions), bool)
    is_run_start[1:] = (np.diff(positions) != 1) | (keys[1:] != keys[:-1])
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(positions))


def find_skewed_slots(
    texts: DataFrame, window: int, n_slots: int, max_windows: int
) -> Broadcast:
    """Return a broadcast bitmap of the slots with more than ``max_windows`` windows."""

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for chunk_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                words = split_words(batch["text"][chunk_slice])
                starts, _ = windows(words.offsets, window)
                slots = _compute_minimisers(words, starts, window) % np.uint64(n_slots)
                run_starts, lengths = _find_consecutive_runs(starts, slots)
                counts.append(
                    pa.table({"slot": slots[run_starts].astype(np.int64), "n": lengths})
                )
            by_slot = pa.concat_tables(counts).group_by("slot", use_threads=False)
            yield from by_slot.aggregate([("n", "sum")]).select(
                ["slot", "n_sum"]
            ).to_batches()

    skewed_slots = (
        texts.select("text")
        .mapInArrow(count_windows, "slot bigint, n_sum bigint")
        .groupBy("slot")
        .agg(F.sum("n_sum").alias("windows"))
        .where(col("windows") > max_windows)
    )
    return broadcast_bitmap(skewed_slots, col("slot"), n_slots)


def partition_super_kmers(
    texts: DataFrame, window: int, n_buckets: int, n_slots: int, skewed_slots: Broadcast
) -> DataFrame:
    """Split (doc_id, origin, text) rows into super-k-mers, packed into blocks by chunk and bucket.

    Duplicates within a chunk are detected map-side, so a frequent passage is shuffled only once
    per chunk. Windows in ``skewed_slots`` are handled by `find_skewed_slot_duplicates` instead.
    """

    def pack_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(chunk["text"])
        starts, row_ids = windows(words.offsets, window)
        bucket_keys = _compute_minimisers(words, starts, window)
        not_skewed = ~in_bitmap(bucket_keys % np.uint64(n_slots), skewed_slots)
        starts = starts[not_skewed]
        row_ids = row_ids[not_skewed]
        bucket_keys = bucket_keys[not_skewed]

        doc_ids = chunk["doc_id"].to_numpy()[row_ids]
        positions = (chunk["origin"].to_numpy() - words.offsets[:-1])[row_ids] + starts
        is_duplicate = _flag_duplicate_windows(
            words.ids, starts, doc_ids, positions, window
        )
        bucket_keys[is_duplicate] = mix64(doc_ids[is_duplicate])

        # Odd block IDs hold known duplicates, which pass through their bucket without comparison.
        block_ids = (bucket_keys % np.uint64(n_buckets)).astype(
            np.int64
        ) * 2 + is_duplicate
        run_starts, lengths = _find_consecutive_runs(starts + row_ids, block_ids)
        order = np.argsort(block_ids[run_starts], kind="stable")
        run_starts = run_starts[order]
        lengths = lengths[order]
        unique_block_ids, first_runs = np.unique(
            block_ids[run_starts], return_index=True
        )
        run_offsets = np.r_[first_runs, len(run_starts)].astype(np.int32)

        word_counts = np.where(is_duplicate[run_starts], 0, lengths + window - 1)
        payload = words.vocabulary.take(
            words.ids[concat_ranges(starts[run_starts], word_counts)]
        )
        word_offsets = np.r_[0, np.cumsum(word_counts)][run_offsets]
        word_lists = pa.LargeListArray.from_arrays(word_offsets, payload)
        block_texts = pc.binary_join(word_lists, pa.scalar(" ", payload.type))
        compressor = zstandard.ZstdCompressor(level=1)
        columns = [
            unique_block_ids // 2,
            pa.ListArray.from_arrays(run_offsets, doc_ids[run_starts]),
            pa.ListArray.from_arrays(run_offsets, positions[run_starts]),
            pa.ListArray.from_arrays(run_offsets, lengths.astype(np.int32)),
            [
                None if block_id % 2 else compressor.compress(block_text.as_buffer())
                for block_id, block_text in zip(unique_block_ids, block_texts)
            ],
        ]
        return pa.record_batch(columns, schema=PARCEL)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                yield pack_chunk(batch[chunk_slice])

    return texts.mapInArrow(pack_batches, from_arrow_schema(PARCEL))


def find_skewed_slot_duplicates(
    texts: DataFrame, window: int, n_slots: int, skewed_slots: Broadcast
) -> DataFrame:
    """Return the (doc_id, start, end) spans of duplicate windows in ``skewed_slots``.

    Each chunk detects its local duplicates and emits the text of its remaining windows. Of those,
    all but the first occurrence of each text are duplicates. Partial aggregation finds the first
    occurrence regardless of how many copies there are.
    """

    def extract_windows(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(chunk["text"])
        starts, row_ids = windows(words.offsets, window)
        is_skewed = in_bitmap(
            _compute_minimisers(words, starts, window) % np.uint64(n_slots),
            skewed_slots,
        )
        starts, row_ids = starts[is_skewed], row_ids[is_skewed]
        doc_ids = chunk["doc_id"].to_numpy()[row_ids]
        positions = (chunk["origin"].to_numpy() - words.offsets[:-1])[row_ids] + starts
        is_duplicate = _flag_duplicate_windows(
            words.ids, starts, doc_ids, positions, window
        )

        duplicates = np.flatnonzero(is_duplicate)
        candidates = np.flatnonzero(~is_duplicate)
        run_starts, lengths = _find_consecutive_runs(
            positions[duplicates], row_ids[duplicates]
        )
        span_indices = np.r_[duplicates[run_starts], candidates]
        lengths = np.r_[lengths, np.ones_like(candidates)]
        columns = [
            words.vocabulary.take(words.ids[starts[candidates] + i])
            for i in range(window)
        ]
        ngrams = pc.binary_join_element_wise(
            *columns, pa.scalar(" ", words.vocabulary.type)
        )
        return pa.record_batch(
            {
                "doc_id": doc_ids[span_indices],
                "start": positions[span_indices],
                "end": positions[span_indices] + lengths + window - 1,
                "spelling": pa.concat_arrays(
                    [pa.nulls(len(run_starts), ngrams.type), ngrams]
                ),
            }
        )

    def extract_window_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                yield extract_windows(batch[chunk_slice])

    spark = texts.sparkSession
    schema = f"{SPANS}, spelling string"
    path = scratch_dir(spark, "crowded_windows")
    texts.mapInArrow(extract_window_batches, schema).write.parquet(path)
    spans = spark.read.schema(schema).parquet(path)

    first_occurrences = (
        spans.where(col("spelling").isNotNull())
        .groupBy("spelling")
        .agg(F.min(struct("doc_id", "start")).alias("earliest"))
        .select("earliest.*")
    )
    return spans.drop("spelling").join(
        first_occurrences, ["doc_id", "start"], "left_anti"
    )


def repeated_spans(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the word ranges (doc_id, text_hash, start, end) covered by duplicate windows.

    A window is a duplicate if it also occurs in a document with a smaller ID, or earlier in the
    same document. Ranges may overlap, and ``end`` is exclusive. A bucket needs about sixty times
    ``bucket_bytes`` of memory; larger buckets produce larger shuffle blocks, which compress better.
    """
    base_position = shiftleft(F.hash("text").cast("long"), 32)
    texts = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), base_position.alias("origin"), "text"
    )
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_buckets = n_bytes // bucket_bytes + 1
    n_slots = min(n_buckets * SLOTS_PER_BUCKET, MAX_BITMAP_BITS)
    skewed_slots = find_skewed_slots(
        texts, window, n_slots, max_windows=bucket_bytes // BYTES_PER_WORD
    )

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        run_columns = ("doc_ids", "first_windows", "window_counts")
        known_duplicates = bucket.filter(bucket["packed_words"].is_null())
        candidates = bucket.drop_null()

        doc_ids, positions, lengths = (
            pc.list_flatten(candidates[c]).to_numpy() for c in run_columns
        )
        decompressor = zstandard.ZstdDecompressor()
        block_texts = [
            decompressor.decompress(packed.as_py())
            for packed in candidates["packed_words"]
        ]
        word_ids = split_words(pa.array(block_texts, pa.binary()).view(pa.string())).ids
        word_counts = lengths + window - 1
        starts = concat_ranges(np.cumsum(word_counts) - word_counts, lengths)
        doc_ids = np.repeat(doc_ids, lengths)
        positions = concat_ranges(positions, lengths)

        duplicates = np.flatnonzero(
            _flag_duplicate_windows(word_ids, starts, doc_ids, positions, window)
        )
        run_starts, lengths = _find_consecutive_runs(
            positions[duplicates], doc_ids[duplicates]
        )
        new_runs = (
            doc_ids[duplicates[run_starts]],
            positions[duplicates[run_starts]],
            lengths,
        )
        doc_ids, positions, lengths = (
            np.r_[values, pc.list_flatten(known_duplicates[column]).to_numpy()]
            for values, column in zip(new_runs, run_columns)
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "start": positions,
                "end": positions + lengths + window - 1,
            }
        )

    blocks = partition_super_kmers(texts, window, n_buckets, n_slots, skewed_slots)
    spans = blocks.groupBy("bucket").applyInArrow(find_bucket_duplicates, SPANS)
    if skewed_slots.value.any():
        spans = spans.unionByName(
            find_skewed_slot_duplicates(texts, window, n_slots, skewed_slots)
        )
    return spans.select(
        "doc_id",
        shiftright("start", 32).cast("int").alias("text_hash"),
        col("start").bitwiseAND(2**32 - 1).alias("start"),
        col("end").bitwiseAND(2**32 - 1).alias("end"),
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text``, the text with duplicate passages removed.

    Words are split on ASCII whitespace and compared exactly. A word and its trailing whitespace
    are removed if any window covering the word also occurs earlier. Duplicates are identified on
    the original input, so the first occurrence of a passage is always retained.

    No rows are dropped. Null and empty texts have zero words and are left unchanged, as are texts
    shorter than a window and rows with a null ``doc_id``. Duplicate rows count as one document and
    get the same result; different texts with the same ID are ordered by hash. Texts are never
    truncated, empty input gives empty output, and existing columns with the output names are
    overwritten.
    """
    spans = (
        repeated_spans(docs, window, bucket_bytes)
        .groupBy("doc_id", "text_hash")
        .agg(collect_list(array("start", "end")).alias("n_removed"))
    )
    # Materialise the spans to survive executor loss and free shuffle files before the text join.
    spark = docs.sparkSession
    path = scratch_dir(spark, "repeated_spans")
    with shuffles_released(spark):
        spans.write.parquet(path)
    spans = spark.read.schema(spans.schema).parquet(path)

    def remove_spans(content: bytes | None, ranges: list[list[int]] | None) -> tuple:
        if not content or not ranges:
            return len((content or b"").split()), 0, content
        words = re.findall(rb"\S+\s*", content)
        keep_mask = np.ones(len(words), bool)
        for start, end in ranges:
            keep_mask[start:end] = False
        return (
            len(words),
            int((~keep_mask).sum()),
            b"".join(itertools.compress(words, keep_mask.tolist())),
        )

    @arrow_udf(from_arrow_type(CUT_TEXT))
    def remove_spans_udf(contents: pa.Array, ranges: pa.Array) -> pa.Array:
        parts = [
            pa.array(
                map(
                    remove_spans,
                    contents[chunk_slice].to_pylist(),
                    ranges[chunk_slice].to_pylist(),
                ),
                CUT_TEXT,
            )
            for chunk_slice in iter_chunk_slices(contents)
        ]
        return pa.concat_arrays(parts)

    # The span list reuses the output name n_removed to avoid colliding with other input columns.
    result = remove_spans_udf(col("text").cast("binary"), col("n_removed"))
    join_condition = (docs["doc_id"] == spans["doc_id"]) & (
        F.hash(docs["text"]) == spans["text_hash"]
    )
    return (
        docs.drop("n_removed")
        .join(spans, join_condition, "left")
        .drop(spans["doc_id"], spans["text_hash"])
        .withColumns(
            {
                "n_words": result["n_words"],
                "n_removed": result["n_removed"],
                "kept_text": result["kept"].cast("string"),
            }
        )
    )


def repeated_passage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's word count, removed word count and SHA-256 of the retained words."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")

    single_spaced = trim(regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(single_spaced, lit("")), 256).alias("kept_sha256"),
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Remove repeated passages from documents."
    )
    parser.add_argument("input_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="new folder for the documents with their kept text"
    )
    parser.add_argument("--window", type=int, default=WINDOW_WORDS)
    parser.add_argument("--bucket-bytes", type=int, default=BUCKET_BYTES)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("remove_repeated_passages").getOrCreate()
    docs = spark.read.parquet(f"{args.input_dir}/documents.parquet")
    cleaned = remove_repeated_passages(docs, args.window, args.bucket_bytes)
    cleaned.drop("text").write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
