import itertools
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cabinetry.llm import words

ALPHABET = "aAbé1İ😀\u0301.\x00\x1c\xa0 \t\n\r\x0b\x0c"
TEXTS_STRATEGY = st.lists(st.none() | st.text(ALPHABET, max_size=20), max_size=8)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_split_words_splits_on_ascii_whitespace(texts):
    tokenized = words.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    tokens = tokenized.vocabulary.take(tokenized.ids).to_pylist()
    actual = [tokens[start:end] for start, end in itertools.pairwise(tokenized.offsets)]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_hash_words_returns_spans_and_case_insensitive_hashes(texts):
    hashed = words.hash_words(pa.array(texts, pa.string()))
    pairs = set()
    for text, (start, end) in zip(texts, itertools.pairwise(hashed.offsets)):
        mask = "".join(
            "x" if unicodedata.category(c)[0] in "LMN" else " " for c in text or ""
        )
        spans = list(zip(hashed.starts[start:end], hashed.ends[start:end]))
        assert spans == [match.span() for match in re.finditer("x+", mask)]
        pairs.update(
            zip(hashed.hashes[start:end], (text[a:b].lower() for a, b in spans))
        )
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=12))
def test_span_hashes_are_equal_iff_spans_are_equal(values):
    spans = np.array(
        list(itertools.combinations(range(len(values) + 1), 2)), int
    ).reshape(-1, 2)
    hashes = words.span_hashes(np.array(values, np.uint32), *spans.T)
    pairs = {
        (span_hash, tuple(values[start:end]))
        for span_hash, (start, end) in zip(hashes, spans)
    }
    assert len(pairs) == len(dict(pairs)) == len({content for _, content in pairs})


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_chunks_cover_all_texts_and_exceed_size_limit_by_at_most_one_text(texts):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in words.iter_chunk_slices(pa.array(texts, pa.string()), 16)
    ]
    assert sum(chunks, []) == texts
    assert all(len("".join(filter(None, chunk[:-1])).encode()) < 16 for chunk in chunks)


def test_invalid_utf8_separates_words():
    # The invalid byte is synthetic, injected for this test.
    texts = pa.array([b"ab\xffab"]).view(pa.string())
    first, second = words.hash_words(texts).hashes
    assert first == second


def test_bitmap_has_exact_membership_and_enforces_max_size(spark):
    n_bits = 100_003
    multiples_of_seven = spark.range(0, 100_003, 7)
    bitmap = words.broadcast_bitmap(
        multiples_of_seven.union(multiples_of_seven), col("id"), n_bits
    )
    values = np.arange(n_bits, dtype=np.uint64)
    assert (words.in_bitmap(values, bitmap) == (values % 7 == 0)).all()

    with pytest.raises(ValueError, match="too large"):
        words.broadcast_bitmap(multiples_of_seven, col("id"), words.MAX_BITMAP_BITS + 1)


def test_loaded_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    # Same load as the largest filter with 10M values; one hash would give 3.7% false positives.
    n_values, n_bits = 10_000, 2**18
    boundary_values = [np.iinfo(np.int64).min, -1, 0, np.iinfo(np.int64).max]
    values = np.r_[boundary_values, words.mix64(np.arange(1, 10**6)).view(np.int64)]
    members = spark.createDataFrame(pa.table({"value": values[:n_values]}))

    matched_indices = words.BloomFilter(members, col("value"), n_values, n_bits).find(
        values
    )
    assert matched_indices[:n_values].tolist() == list(range(n_values))
    assert len(matched_indices) - n_values < len(values) / 10_000
