"""Vectorised tokenisation and hashing utilities for corpus jobs, based on flat arrays.

There are two tokenisers. `split_words` splits on ASCII whitespace without normalising, for jobs
that need exact matches. `hash_words` extracts lowercased sequences of letters and digits, for jobs
that should ignore case and punctuation. Both treat a null text as having no words.
"""

import math
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bitmap_construct_agg, col, explode, shiftright

# The polynomial hash base is odd, so it has an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_BASE_INVERSE = pow(HASH_BASE, -1, 2**64)

# Broadcast bitmaps are limited to 32 MiB. Spark aggregates bitmaps in pages of 2**15 bits.
MAX_BITMAP_BITS = 2**28
PAGE_SHIFT = 15
# Maximum number of bits set per value in a Bloom filter.
MAX_PROBES = 8


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[ids[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


class NormalisedTexts(NamedTuple):
    """Code points: text ``i`` is ``codes[offsets[i] : offsets[i + 1]]``, 0-padded at both ends."""

    codes: np.ndarray
    offsets: np.ndarray


class HashedWords(NamedTuple):
    """Word hashes: text ``i`` is ``hashes[offsets[i] : offsets[i + 1]]``.

    ``starts`` and ``ends`` are code point offsets relative to the text containing the word.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def iter_chunk_slices(values: pa.Array, max_bytes: int = 2**19) -> Iterator[slice]:
    """Slice a string or binary array into chunks of about ``max_bytes``, never splitting a value.

    Intermediate arrays are many times larger than the text, so chunking bounds task memory.
    """
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // max_bytes
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(values)]
    return map(slice, bounds, bounds[1:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the Karp-Rabin hash of each ``values[start:end]``, in constant time per span."""
    powers = np.full(len(values), HASH_BASE, np.uint64).cumprod()
    inverse_powers = np.full(len(values) + 1, HASH_BASE_INVERSE, np.uint64).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(np.multiply(powers, values, out=powers), out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    output_offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - output_offsets, lengths) + np.arange(lengths.sum())


def windows(offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and text index of each ``size``-word sliding window within a text."""
    counts = np.maximum(np.diff(offsets) - size + 1, 0)
    return concat_ranges(offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def split_words(texts: pa.Array) -> TokenisedTexts:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    encoded = word_lists.flatten().dictionary_encode()
    return TokenisedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.r_[0, np.cumsum(counts)]
    )


def decode(texts: pa.Array) -> list[str]:
    """Decode to Python strings, mapping nulls to empty strings and invalid UTF-8 to U+FFFD."""
    contents = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [
        content.decode("utf-8", "replace") if content else "" for content in contents
    ]


def normalise_texts(texts: pa.Array, categories: str = "LMN") -> NormalisedTexts:
    """Convert texts to lowercase code points, using 0 for any outside the Unicode ``categories``.

    The default categories are letters, marks and digits.
    """
    strings = decode(texts)
    joined = "".join(f" {text} " for text in strings)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lookup = np.zeros(codes.max(initial=127) + 1, np.uint32)
    for code in [*range(128), *np.unique(codes[codes > 127]).tolist()]:
        if unicodedata.category(chr(code))[0] in categories:
            lookup[code] = ord(chr(code).lower()[0])
    return NormalisedTexts(
        lookup.take(codes), np.cumsum([0, *(len(text) + 2 for text in strings)])
    )


def find_word_boundaries(normalised: NormalisedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each word in ``normalised.codes``."""
    in_word = normalised.codes != 0
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    return boundaries[0::2], boundaries[1::2]


def hash_words(texts: pa.Array) -> HashedWords:
    """Hash every sequence of letters, marks and digits, ignoring case."""
    normalised = normalise_texts(texts)
    starts, ends = find_word_boundaries(normalised)
    offsets = np.searchsorted(starts, normalised.offsets)
    text_starts = np.repeat(normalised.offsets[:-1] + 1, np.diff(offsets))
    hashes = span_hashes(normalised.codes, starts, ends)
    return HashedWords(hashes, starts - text_starts, ends - text_starts, offsets)


def broadcast_bitmap(rows: DataFrame, bit_index: Column, n_bits: int) -> Broadcast:
    """Broadcast a bitmap of the ``bit_index`` values in ``rows``, which lie in ``[0, n_bits)``.

    Pages are built on the executors, so ``n_bits`` bounds the data collected to the driver
    regardless of the row count.
    """
    if n_bits > MAX_BITMAP_BITS:
        raise ValueError(f"A bitmap of {n_bits} bits is too large to broadcast")
    page_bits = 1 << PAGE_SHIFT
    page_number = shiftright(bit_index, PAGE_SHIFT)
    page_bitmaps = rows.groupBy(page_number).agg(
        bitmap_construct_agg(bit_index % page_bits)
    )

    pages = np.zeros((-(-n_bits // page_bits), page_bits // 8), np.uint8)
    for page, bits in page_bitmaps.collect():
        pages[page] = np.frombuffer(bits, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(pages.ravel())


def in_bitmap(bit_indices: np.ndarray, bitmap: Broadcast) -> np.ndarray:
    """Return a boolean mask of which ``bit_indices`` are set in a `broadcast_bitmap`."""
    bit_indices = bit_indices.astype(np.int64, copy=False)
    return (bitmap.value[bit_indices >> 3] >> (bit_indices & 7) & 1).astype(bool)


class BloomFilter:
    """A broadcast Bloom filter of 64-bit hashes, with false positives but no false negatives.

    ``n_bits`` must be a power of two. Probes use double hashing: a value's lower 32 bits give the
    first bit index and its upper 32 bits give the stride. The number of probes is derived from
    ``n_values``, the expected number of values.
    """

    def __init__(self, rows: DataFrame, value: Column, n_values: int, n_bits: int):
        self.mask = n_bits - 1
        self.n_probes = min(
            max(round(math.log(2) * n_bits / max(n_values, 1)), 1), MAX_PROBES
        )
        first_bit = value.bitwiseAND(self.mask)
        stride = shiftright(value, 32).bitwiseOR(1)
        bits = [
            (first_bit + probe * stride).bitwiseAND(self.mask)
            for probe in range(self.n_probes)
        ]
        set_bits = rows.select(explode(array(*bits)).alias("bit"))
        self.bitmap = broadcast_bitmap(set_bits, col("bit"), n_bits)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the indices of values that may be in the set. Most fail the first probe."""
        indices = np.flatnonzero(in_bitmap(values & self.mask, self.bitmap))
        for probe in range(1, self.n_probes):
            candidates = values[indices]
            bits = (candidates + probe * (candidates >> 32 | 1)) & self.mask
            indices = indices[in_bitmap(bits, self.bitmap)]
        return indices
