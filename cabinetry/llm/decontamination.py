"""Detect documents that leak benchmark items, even if passages are reordered or interrupted.

Greedy string tiling (Wise, 1993) covers an item with *tiles*: word sequences that also occur in the
document, matched longest first and without overlap on either side. Tile order does not matter. A
document is contaminated if its tiles cover enough of any item. Case and punctuation are ignored.

Every tile starts with a *seed*, an n-gram of the minimum tile length. Each document is first
reduced to an *excerpt* of the words covered by benchmark seeds, which is empty for most documents.
Only excerpts are shuffled. They are deduplicated, joined to items on shared seeds, and then tiled.
"""

import argparse
import heapq
import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    asc_nulls_first,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from cabinetry.llm.words import (
    MAX_BITMAP_BITS,
    BloomFilter,
    iter_chunk_slices,
    hash_words,
    concat_ranges,
    span_hashes,
    windows,
)
from cabinetry.sources.snapshots import scratch_dir

SHORTEST_TILE = 5
MIN_COVERAGE = 0.5

FIRST_SEARCH_LENGTH = 20
KARP_RABIN_BASE = 1_000_003
KARP_RABIN_PRIME = 2**61 - 1

# The Bloom filter of benchmark seeds is broadcast and capped at 32 MiB. False positives send more
# text to the join but do not affect the result. With ten million seeds, the false positive rate is
# 2 in 100,000.
BITS_PER_SEED = 128

# Sentinel between non-adjacent spans of an excerpt, so that no tile crosses the omitted words.
GAP = 0

HASHES = pa.list_(pa.int64())
HASHED_ITEM = pa.struct([("item_words", HASHES), ("seeds", HASHES)])
EXCERPTS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text_hash", pa.int64()),
        ("words", HASHES),
        ("seeds", HASHES),
        ("starts", pa.list_(pa.int32())),
        ("ends", pa.list_(pa.int32())),
    ]
)
TILES = pa.list_(
    pa.struct([(name, pa.int32()) for name in ("in_item", "in_text", "size")])
)
TILINGS = pa.schema(
    [
        ("excerpt_key", pa.int64()),
        ("item_key", pa.int64()),
        ("coverage", pa.float64()),
        ("tiles", TILES),
    ]
)


def _rolling_hashes(
    words: list[int], marked: bytearray, size: int
) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every run of ``size`` unmarked words."""
    outgoing_factor = pow(KARP_RABIN_BASE, size, KARP_RABIN_PRIME)
    hash_value = run_length = 0
    for position, word in enumerate(words):
        if marked[position]:
            hash_value = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            words[position - size] * outgoing_factor if run_length > size else 0
        )
        hash_value = (
            hash_value * KARP_RABIN_BASE + word - outgoing_term
        ) % KARP_RABIN_PRIME
        if run_length >= size:
            yield position - size + 1, hash_value


def greedy_string_tiling(
    item: list[int], text: list[int], min_length: int
) -> list[tuple]:
    """Return tiles as (item start, text start, size), longest first and leftmost on ties.

    Each pass uses rolling hashes to find and mark matches of at least the search length. The
    search length is then halved, ending with a final pass at ``min_length``.
    """
    item_marked = bytearray(len(item))
    text_marked = bytearray(len(text))

    def is_unmarked_match(i: int, j: int) -> bool:
        in_bounds = 0 <= i < len(item) and 0 <= j < len(text)
        return (
            in_bounds
            and item[i] == text[j]
            and not item_marked[i]
            and not text_marked[j]
        )

    tiles = []
    search_length = max(FIRST_SEARCH_LENGTH, min_length)
    while True:
        starts_by_hash = defaultdict(list)
        for i, hash_value in _rolling_hashes(item, item_marked, search_length):
            starts_by_hash[hash_value].append(i)

        matches = []
        for j, hash_value in _rolling_hashes(text, text_marked, search_length):
            for i in starts_by_hash.get(hash_value, ()):
                if not is_unmarked_match(i - 1, j - 1):
                    size = 0
                    while is_unmarked_match(i + size, j + size):
                        size += 1
                    heapq.heappush(matches, (-size, i, j))

        while matches and -matches[0][0] >= search_length:
            negated_size, i, j = heapq.heappop(matches)
            size = -negated_size
            overlap_mask = bytes(
                map(max, item_marked[i : i + size], text_marked[j : j + size])
            )
            if not any(overlap_mask):
                item_marked[i : i + size] = text_marked[j : j + size] = b"\1" * size
                tiles.append((i, j, size))
                continue
            # This match overlaps an existing tile; requeue its unmarked runs.
            for unmarked_run in overlap_mask.split(b"\1"):
                if len(unmarked_run) >= search_length:
                    heapq.heappush(matches, (-len(unmarked_run), i, j))
                i, j = i + len(unmarked_run) + 1, j + len(unmarked_run) + 1

        if search_length == min_length:
            return tiles
        search_length = max(search_length // 2, min_length)


def hash_benchmark_items(benchmark: DataFrame, min_length: int) -> DataFrame:
    """Return the word and seed hashes of each distinct item that has at least one seed."""

    def hash_chunk(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        starts, row_indices = windows(words.offsets, min_length)
        seeds = span_hashes(words.hashes, starts, starts + min_length)
        seed_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        columns = [
            pa.ListArray.from_arrays(words.offsets, words.hashes.view(np.int64)),
            pa.ListArray.from_arrays(seed_offsets, seeds.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(columns, fields=list(HASHED_ITEM))

    @arrow_udf(from_arrow_type(HASHED_ITEM))
    def hash_item(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [hash_chunk(texts[rows]) for rows in iter_chunk_slices(texts)]
        )

    return (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("hashed", hash_item.asNondeterministic()("text"))
        .select(xxhash64("item_id", "text").alias("item_key"), "item_id", "hashed.*")
        .where(F.size("seeds") > 0)
    )


def select_candidate_seeds(
    items: DataFrame, min_length: int, min_coverage: float
) -> DataFrame:
    """Return the (item_key, seed) pairs used to generate candidate matches.

    A document must contain at least one of an item's selected seeds to reach ``min_coverage``.
    A phrase shared by many items, such as a task instruction, would join all of them to every
    document that contains it. Each item's most frequent seeds are therefore dropped, as long as
    those seeds alone could not reach the coverage threshold.
    """
    seeds = items.select("item_key", posexplode("seeds").alias("position", "seed"))
    seed_frequencies = seeds.groupBy("seed").agg(count("*").alias("spread"))

    def get_max_seed_frequency(word_position: Column) -> Column:
        first_seed = greatest(word_position - min_length + 1, lit(1))
        return array_max(
            F.slice("seeds", first_seed, word_position - first_seed + 1)["spread"]
        )

    n_words = F.size("seeds") + min_length - 1
    max_frequencies = transform(sequence(lit(1), n_words), get_max_seed_frequency)
    required_words = greatest(ceil(n_words * min_coverage - 1e-9), lit(1)).cast("int")
    return (
        seeds.join(seed_frequencies.hint("rebalance"), "seed")
        .groupBy("item_key")
        .agg(
            sort_array(collect_list(struct("position", "seed", "spread"))).alias(
                "seeds"
            )
        )
        .withColumn(
            "limit",
            try_element_at(sort_array(max_frequencies, asc=False), required_words),
        )
        .select("item_key", "limit", inline("seeds"))
        .where(col("spread") <= col("limit"))
        .select("item_key", "seed")
    )


def _get_covered_positions(
    starts: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions covered by seeds at ``starts`` and the gap insertion indices."""
    covered = np.unique(starts[:, None] + np.arange(size))
    return covered, np.flatnonzero(np.diff(covered) > 1) + 1


def extract_excerpts(docs: DataFrame, items: DataFrame, min_length: int) -> DataFrame:
    """Extract each document's words covered by seeds that pass the Bloom filter, with offsets."""
    n_seeds = items.agg(F.sum(F.size("seeds"))).first()[0] or 1
    n_bits = min(1 << (n_seeds * BITS_PER_SEED).bit_length(), MAX_BITMAP_BITS)
    item_seeds = items.select(explode("seeds").alias("seed"))
    seed_filter = BloomFilter(item_seeds, col("seed"), n_seeds, n_bits)

    def iter_chunk_excerpts(chunk: pa.RecordBatch) -> Iterator[tuple]:
        keys = list(zip(chunk["doc_id"].to_pylist(), chunk["text_hash"].to_pylist()))
        words = hash_words(chunk["text"])
        starts, _ = windows(words.offsets, min_length)
        seeds = span_hashes(words.hashes, starts, starts + min_length).view(np.int64)
        hits = seed_filter.find(seeds)

        hit_offsets = np.searchsorted(starts[hits], words.offsets)
        for row in np.flatnonzero(np.diff(hit_offsets)):
            row_hits = hits[hit_offsets[row] : hit_offsets[row + 1]]
            covered, gaps = _get_covered_positions(starts[row_hits], min_length)
            word_hashes, start_offsets, end_offsets = (
                np.insert(values[covered], gaps, GAP).tolist()
                for values in (words.hashes.view(np.int64), words.starts, words.ends)
            )
            yield *keys[row], word_hashes, np.unique(
                seeds[row_hits]
            ), start_offsets, end_offsets

    def find_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"]):
                excerpts = list(iter_chunk_excerpts(batch[rows]))
                yield pa.RecordBatch.from_struct_array(
                    pa.array(excerpts, pa.struct(EXCERPTS))
                )

    return (
        docs.select(
            col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
        )
        .mapInArrow(find_excerpts, from_arrow_schema(EXCERPTS))
        .withColumn("excerpt_key", xxhash64("words"))
    )


def tile_candidates(
    candidates: DataFrame, excerpts: DataFrame, min_length: int
) -> DataFrame:
    """Tile each candidate (excerpt_key, item_key, item_words) against its (excerpt_key, words).

    Each excerpt is sent to its partition once and sorted ahead of its items. Each item is compared
    only with the words covered by its own seeds, so a document that contains an entire benchmark
    is not rescanned for every item.
    """

    def hash_seeds(words: np.ndarray) -> np.ndarray:
        starts = np.arange(len(words) - min_length + 1)
        return span_hashes(words.view(np.uint64), starts, starts + min_length)

    def tile_excerpt(rows: Iterator[tuple]) -> Iterator[tuple]:
        excerpt_key, _, text = next(rows)
        seeds = hash_seeds(text)
        starts, seeds = np.argsort(seeds), np.sort(seeds)
        for _, item_key, item in rows:
            item_seeds = np.unique(hash_seeds(item))
            lower, upper = (
                np.searchsorted(seeds, item_seeds, side) for side in ("left", "right")
            )
            covered, gaps = _get_covered_positions(
                starts[concat_ranges(lower, upper - lower)], min_length
            )
            words, positions = (
                np.insert(values, gaps, GAP).tolist()
                for values in (text[covered], covered)
            )

            tiles = greedy_string_tiling(item.tolist(), words, min_length)
            coverage = sum(size for _, _, size in tiles) / len(item)
            yield excerpt_key, item_key, coverage, [
                (i, positions[j], size) for i, j, size in tiles
            ]

    def tile_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (excerpt_key.as_py(), item_key.as_py(), words.values.to_numpy())
            for batch in batches
            for excerpt_key, item_key, words in zip(*batch.columns)
        )
        tilings = (
            tiling
            for _, group_rows in itertools.groupby(rows, key=lambda row: row[0])
            for tiling in tile_excerpt(group_rows)
        )
        while tiling_batch := list(itertools.islice(tilings, 10_000)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(tiling_batch, pa.struct(TILINGS))
            )

    return (
        candidates.select("excerpt_key", "item_key", col("item_words").alias("words"))
        .unionByName(excerpts.select("excerpt_key", "words"), allowMissingColumns=True)
        .repartition("excerpt_key")
        .sortWithinPartitions("excerpt_key", asc_nulls_first("item_key"))
        .mapInArrow(tile_partition, from_arrow_schema(TILINGS))
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_length: int = SHORTEST_TILE,
) -> DataFrame:
    """Return the (document, item) pairs whose tiles cover at least ``min_coverage`` of the item.

    Each row has ``doc_id``, ``item_id``, ``coverage`` (a fraction of the item's words) and
    ``tiles``, the (start, end) code point offsets of each tile in the document. ``text_hash``
    distinguishes texts that share an id.

    On either side, null texts and texts shorter than ``min_length`` words never match. Duplicate
    items are counted once; duplicate documents are each reported. Text is searched in full
    regardless of length. Null ids are passed through, other columns are ignored, and empty input
    produces empty output.
    """
    spark = docs.sparkSession
    work_dir = scratch_dir(spark, "decontamination")

    items = hash_benchmark_items(benchmark, min_length)
    items.write.parquet(f"{work_dir}/items")
    items = spark.read.schema(items.schema).parquet(f"{work_dir}/items")
    excerpts = extract_excerpts(docs, items, min_length)
    excerpts.write.parquet(f"{work_dir}/excerpts")
    excerpts = spark.read.schema(excerpts.schema).parquet(f"{work_dir}/excerpts")

    unique_excerpts = excerpts.select("excerpt_key", "words", "seeds").dropDuplicates(
        ["excerpt_key"]
    )
    candidates = (
        unique_excerpts.select("excerpt_key", explode("seeds").alias("seed"))
        .join(select_candidate_seeds(items, min_length, min_coverage), "seed")
        .select("excerpt_key", "item_key")
        .distinct()
        .join(items, "item_key")
    )
    matches = (
        tile_candidates(candidates, unique_excerpts, min_length)
        .where(col("coverage") >= min_coverage)
        .join(items, "item_key")
        .select("excerpt_key", "item_id", "coverage", "tiles")
    )

    def get_char_span(tile: Column) -> Column:
        return struct(
            col("starts")[tile["in_text"]].alias("start"),
            col("ends")[tile["in_text"] + tile["size"] - 1].alias("end"),
        )

    spans = sort_array(transform("tiles", get_char_span))
    return excerpts.join(matches.hint("rebalance"), "excerpt_key").select(
        "doc_id", "item_id", "coverage", spans.alias("tiles"), "text_hash"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Drop documents that leak any benchmark item, preserving all columns.

    Each row is evaluated on its own text, even if its ``doc_id`` is duplicated or null.
    """
    contaminated = (
        find_leaks(docs, benchmark, min_coverage)
        .select("doc_id", "text_hash")
        .distinct()
    )

    # Materialize the few ids so Spark knows their size and can join without shuffling the text.
    path = scratch_dir(docs.sparkSession, "leaking_documents")
    contaminated.write.parquet(path)
    contaminated = docs.sparkSession.read.schema(contaminated.schema).parquet(path)
    same_id = docs["doc_id"].eqNullSafe(contaminated["doc_id"])
    same_text = xxhash64(docs["text"]) == contaminated["text_hash"]
    return docs.join(contaminated, same_id & same_text, "left_anti")


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked item count and highest-coverage item.

    Returns one row per input row, evaluated on its own text. Items that share an id count as one.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{input_dir}/benchmark.parquet")

    leaks = (
        find_leaks(docs, benchmark)
        .groupBy(struct("doc_id", "text_hash").alias("document"), "item_id")
        .agg(F.max("coverage").alias("coverage"))
        .groupBy("document")
        .agg(
            count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            min_by("item_id", struct(-col("coverage"), "item_id")).alias("item_id"),
        )
    )
    document_key = struct("doc_id", xxhash64("text").alias("text_hash"))
    return (
        docs.select("doc_id", document_key.alias("document"))
        .join(leaks, "document", "left")
        .withColumn("contaminated", col("n_items").isNotNull())
        .fillna(0, ["n_items", "coverage"])
        .select("doc_id", "contaminated", "n_items", "coverage", "item_id")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Drop documents that leak benchmark items."
    )
    parser.add_argument(
        "input_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the documents that stay")
    parser.add_argument("--min-coverage", type=float, default=MIN_COVERAGE)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("drop_contaminated").getOrCreate()
    docs = spark.read.parquet(f"{args.input_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{args.input_dir}/benchmark.parquet")
    drop_contaminated(docs, benchmark, args.min_coverage).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
