"""Pack documents into fixed-length training sequences, preserving document order.

The documents are concatenated into one stream of token ids. Dynamic programming picks the split
points that minimise total padding plus split penalties. Splitting between documents is free,
between sentences has a small penalty, and inside an overlong sentence has a larger one.

The stream is divided into blocks of about a million tokens, and each block is solved exactly. The
last sequence of a block may be short, which adds about 0.1% padding. Blocks are derived from the
cumulative text size in document id order, and each task processes whole blocks. The result is
therefore deterministic and independent of file layout, core count and number of tasks.
"""

import argparse
import itertools
import math
import os
import string
from collections import deque
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from cabinetry.llm.running_sums import with_exclusive_prefix_sum
from cabinetry.llm.words import iter_chunk_slices, decode, concat_ranges, split_words
from cabinetry.sources.snapshots import scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1

# Target text size per task and per block, and the fixed overhead added to each row's text size.
# The number of tasks is capped because the task boundaries are broadcast.
TASK_BYTES = 80 * 2**20
BLOCK_BYTES = 3 * 2**20
ROW_BYTES = 8
MAX_TASKS = 2**20
# Approximate number of distinct words whose token ids are cached per task.
REMEMBERED_WORDS = 400_000
# The Latin, Greek and Cyrillic letters lie below this code point.
END_OF_ALPHABETS = 0x530

# Matches a sentence-final word: terminal punctuation, then any closing quotes or brackets.
SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*$"""

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, token_bytes binary"
)

# Sort key of the documents in the token stream.
STREAM_KEY = np.dtype([("has_id", "?"), ("doc_id", "i8"), ("text_hash", "i8")])


class SplitPenalties(NamedTuple):
    """Penalties for splitting inside a document, measured in padding tokens."""

    between_sentences: int = 8
    within_sentence: int = 64


class CachedWordEncoder:
    """Word-level encoder that is several times faster than tokenising whole texts.

    Each distinct word is tokenised once. Normalisation and pre-tokenisation dominate the cost, so
    words made of plain letters and trailing punctuation go directly to the tokenizer's model. The
    tokenizer is probed to find which characters qualify and how they are normalised.
    """

    def __init__(self, tokenizer: Tokenizer):
        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        def encode_in_full(text: str) -> list[int]:
            return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

        added_tokens = tokenizer.get_added_tokens_decoder().values()
        reserved = {token.content[0].lower() for token in added_tokens}
        allowed = [
            c for c in map(chr, range(END_OF_ALPHABETS)) if c.lower() not in reserved
        ]
        self.spellings = {ord(c): "".join(pre_tokenize(c)) for c in allowed}
        self.letters = {
            c
            for c in allowed
            if c.isalpha() and pre_tokenize(f"a{c}a") == [f"a{self.spellings[ord(c)]}a"]
        }
        self.marks = "".join(
            c
            for c in allowed
            if c in string.punctuation
            and pre_tokenize(f"a{c}") == ["a", *pre_tokenize(c)]
        )
        self.model = tokenizer.model
        self.encode_in_full = encode_in_full
        self.encode_marks = lru_cache(maxsize=1024)(encode_in_full)
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def encode_word(self, word: str) -> list[int]:
        stripped = word.rstrip(self.marks)
        if not stripped or not self.letters.issuperset(stripped):
            return self.encode_in_full(word)
        tokens = self.model.tokenize(stripped.translate(self.spellings))
        return [token.id for token in tokens] + self.encode_marks(word[len(stripped) :])

    def encode(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return the token ids of each word in a vocabulary of distinct words."""
        vocabulary = vocabulary.cast(pa.binary())
        vocab_indices = (
            pc.index_in(self.words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )

        new_words = vocabulary.filter(pa.array(cache_indices < 0))
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))
        id_chunks = [self.ids]
        for chunk in iter_chunk_slices(new_words, 2**13):
            id_chunks.append(
                pa.array(map(self.encode_word, decode(new_words[chunk])), self.ids.type)
            )

        ids = pa.concat_arrays(id_chunks)
        if len(self.words) < REMEMBERED_WORDS:
            self.words, self.ids = pa.concat_arrays([self.words, new_words]), ids
        return ids.take(cache_indices)


def tokenize(
    texts: pa.Array, encoder: CachedWordEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token stream of the texts and the end offsets of documents and sentences."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    words = split_words(lines.flatten())
    word_tokens = encoder.encode(words.vocabulary).take(words.ids)
    token_offsets = word_tokens.offsets.to_numpy().astype(np.int64)

    doc_word_ends = words.offsets[lines.offsets.to_numpy()[1:]]
    tokens = np.insert(
        word_tokens.flatten().to_numpy(), token_offsets[doc_word_ends], end_id
    )
    doc_ends = token_offsets[doc_word_ends] + np.arange(1, len(texts) + 1)

    # Boundary i precedes word i. A document's last sentence ends only after its end id.
    is_terminal = pc.match_substring_regex(words.vocabulary, SENTENCE_END)
    ends_sentence = np.r_[False, is_terminal.to_numpy(zero_copy_only=False)[words.ids]]
    ends_sentence[words.offsets] = True
    ends_sentence[np.r_[0, doc_word_ends]] = False
    boundaries = np.flatnonzero(ends_sentence)
    return (
        tokens,
        doc_ends,
        token_offsets[boundaries] + np.searchsorted(doc_word_ends, boundaries),
    )


def find_split_candidates(
    doc_ends: np.ndarray,
    sentence_ends: np.ndarray,
    length: int,
    penalties: SplitPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions after 0, in ascending order, and their penalties.

    Sentences longer than 1/16 of a sequence also get an interior candidate every few tokens.
    """
    bounds = np.unique(np.r_[0, doc_ends, sentence_ends])
    sizes = np.diff(bounds)
    step = max(length // 128, 1)
    counts = np.where(sizes > length // 16, (sizes - 1) // step, 0)
    interior = np.repeat(bounds[:-1], counts) + step * concat_ranges(
        np.ones_like(counts), counts
    )

    costs = np.repeat(
        [0, *penalties], [len(doc_ends), len(sentence_ends), len(interior)]
    )
    positions, first_indices = np.unique(
        np.r_[doc_ends, sentence_ends, interior], return_index=True
    )
    return positions, costs[first_indices]


def find_optimal_splits(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the split points, from 0 to the last position, that minimise padding plus penalties.

    The minimum cost of a split at j is ``length - position[j] + penalty[j]`` plus the minimum of
    ``cost[i] + position[i]`` over the splits i at most ``length`` before it. A monotonic queue
    tracks this sliding-window minimum, so the algorithm runs in linear time. Ties are broken in
    favour of the later split.
    """
    predecessors = {}
    queue = deque([(0, 0)])
    for position, penalty in zip(positions, penalties):
        while queue[0][1] < position - length:
            queue.popleft()
        value, predecessors[position] = queue[0]
        value += length + penalty
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position))

    splits = [positions[-1]]
    while splits[-1]:
        splits.append(predecessors[splits[-1]])
    return splits[::-1]


def build_sort_keys(doc_ids: pa.Array, text_hashes: pa.Array) -> np.ndarray:
    """Build sort keys for the stream order: null ids first, then by id and text hash."""
    columns = doc_ids.is_valid(), doc_ids.fill_null(0), text_hashes
    return np.rec.fromarrays([np.asarray(column) for column in columns], STREAM_KEY)


def compute_task_boundaries(
    texts_df: DataFrame, block_bytes: int, task_bytes: int
) -> pa.Table:
    """Return the last row of each non-final task: doc_id, text_hash and ``end`` byte offset.

    Task boundaries are aligned to block boundaries. Only text sizes are shuffled to find them.
    """
    spark = texts_df.sparkSession
    key_cols = ["doc_id", "text_hash"]
    row_size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
    path = scratch_dir(spark, "text_sizes")
    sizes_df = texts_df.groupBy(*key_cols).agg(
        F.max(row_size).alias("size"), F.sum(row_size).alias("all_copies")
    )
    offsets_df = with_exclusive_prefix_sum(
        sizes_df, [], key_cols, col("all_copies"), path
    ).withColumn("end", col("before") + col("all_copies"))

    total_bytes = spark.read.parquet(path).agg(F.sum("all_copies")).first()[0] or 0
    n_tasks = max(
        math.ceil(total_bytes / task_bytes), spark.sparkContext.defaultParallelism
    )
    bytes_per_task = max(math.ceil(total_bytes / min(n_tasks, MAX_TASKS)), 1)
    is_block_end = col("end") % block_bytes < col("size")
    return (
        offsets_df.filter(
            is_block_end & (col("end") >= bytes_per_task) & (col("end") < total_bytes)
        )
        .groupBy(floor(col("end") / bytes_per_task))
        .agg(F.min(struct("end", *key_cols)).alias("border"))
        .select("border.*")
        .toArrow()
        .sort_by("end")
    )


def regroup_into_blocks(
    batches: Iterator[pa.RecordBatch], task_starts: np.ndarray, block_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Group a task's sorted rows into (block id, table) pairs by each row's start byte offset."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        bytes_read = 0
        for batch in batches:
            sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(int)
                + ROW_BYTES
            )
            starts = (
                task_starts[batch["task"].to_numpy()]
                + bytes_read
                + np.cumsum(sizes)
                - sizes
            )
            block_ids, first_rows = np.unique(starts // block_bytes, return_index=True)
            for block_id, start, end in zip(
                block_ids, first_rows, [*first_rows[1:], len(batch)]
            ):
                yield int(block_id), batch[start:end]
            bytes_read += sizes.sum()

    for block_id, slices in itertools.groupby(
        iter_block_slices(), key=lambda item: item[0]
    ):
        yield block_id, pa.Table.from_batches([rows for _, rows in slices])


def _release_unused_memory() -> None:
    """Release unused memory held by the Arrow and C library allocators to the OS.

    Spark rotates through its Python workers and keeps idle ones alive, so every worker that ran a
    packing task would otherwise stay at its peak memory usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT_ID,
    penalties: SplitPenalties = SplitPenalties(),
    task_bytes: int = TASK_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most ``length`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. The output has one row per
    piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``sequence_id`` and ``offset`` within that sequence, and ``token_bytes``, the token ids as
    little-endian 32-bit integers. Sequence ids increase with ``doc_id`` but are not contiguous.
    The output is deterministic for the same documents and ``block_bytes``.

    A null or empty text is encoded as the end id alone. Rows are not deduplicated. Null ids sort
    first, and ties on ``doc_id`` are broken by text hash. The hash also mitigates skew by spreading
    the texts of a frequent or null id over many tasks. Texts are never truncated. Other columns
    are not read, and empty input produces no rows.
    The tokenizer must discard whitespace, as word-level BPE and WordPiece do, or it is rejected.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe_texts = ["One two.\n Three", "One", "two.", "Three"]
    text_ids, *word_ids = (
        tokenizer.encode(text, add_special_tokens=False).ids for text in probe_texts
    )
    if text_ids != sum(word_ids, []):
        raise ValueError(
            f"{tokenizer_path} encodes white space, so words cannot be encoded apart"
        )
    tokenizer_json = tokenizer.to_str()

    texts_df = docs_df.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    boundaries = compute_task_boundaries(texts_df, block_bytes, task_bytes)
    boundary_keys = build_sort_keys(boundaries["doc_id"], boundaries["text_hash"])
    boundaries_bc = docs_df.sparkSession.sparkContext.broadcast(
        (boundary_keys, np.r_[0, boundaries["end"]])
    )

    @arrow_udf("int")
    def assign_task_ids(doc_ids: pa.Array, text_hashes: pa.Array) -> pa.Array:
        task_ids = np.searchsorted(
            boundaries_bc.value[0], build_sort_keys(doc_ids, text_hashes)
        )
        return pa.array(task_ids, pa.int32())

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = CachedWordEncoder(Tokenizer.from_str(tokenizer_json))
        for block_id, block in regroup_into_blocks(
            batches, boundaries_bc.value[1], block_bytes
        ):
            _release_unused_memory()
            block_texts = block["text"].combine_chunks()
            tokens, doc_ends, sentence_ends = tokenize(block_texts, encoder, end_id)
            positions, costs = find_split_candidates(
                doc_ends, sentence_ends, length, penalties
            )
            splits = np.array(
                find_optimal_splits(positions.tolist(), costs.tolist(), length)
            )

            piece_bounds = np.union1d(splits, doc_ends)
            starts = piece_bounds[:-1]
            doc_starts = np.r_[0, doc_ends]
            doc_indices = np.searchsorted(doc_ends, starts, side="right")
            sequence_indices = np.searchsorted(splits, starts, side="right") - 1
            pieces = np.split(tokens.astype("<u4", copy=False), starts[1:])
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].combine_chunks().take(doc_indices),
                    "start": starts - doc_starts[doc_indices],
                    "length": np.diff(piece_bounds),
                    "doc_tokens": np.diff(doc_starts)[doc_indices],
                    "sequence_id": (block_id << 32) + sequence_indices,
                    "offset": starts - splits[sequence_indices],
                    "token_bytes": pa.array(
                        [piece.tobytes() for piece in pieces], pa.binary()
                    ),
                }
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from pack_blocks(batches)
        _release_unused_memory()

    return (
        texts_df.withColumn("task", assign_task_ids("doc_id", "text_hash"))
        .repartitionById(len(boundaries) + 1, "task")
        .sortWithinPartitions("doc_id", "text_hash")
        .mapInArrow(pack_partition, PIECES)
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the sequences and a checksum of its token ids."""
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )

    return pack_documents(docs_df, tokenizer_path).select(
        "doc_id",
        "start",
        "length",
        crc32("token_bytes").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Pack documents into training sequences."
    )
    parser.add_argument("input_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="new folder for the pieces with their token ids"
    )
    parser.add_argument("--tokenizer", required=True, help="JSON file of a tokenizer")
    parser.add_argument("--length", type=int, default=SEQUENCE_LENGTH)
    parser.add_argument("--end-id", type=int, default=END_OF_DOCUMENT_ID)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("pack_documents").getOrCreate()
    docs_df = spark.read.parquet(f"{args.input_dir}/documents.parquet")
    pieces_df = pack_documents(docs_df, args.tokenizer, args.length, args.end_id)
    pieces_df.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
