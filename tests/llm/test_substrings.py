import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit

from cabinetry.llm import substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_substring_dedup(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, len(words), len(removed), [
            w for i, w in enumerate(words) if i not in removed
        ]


def collect_dedup_results(docs, **options):
    rows = substrings.remove_repeated_passages(docs, **options).collect()
    return [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.kept_text))
        for row in rows
    ]


def test_report_matches_brute_force(spark, sample):
    rows = [(doc.doc_id, doc.text) for doc in sample["documents"]]
    expected = [
        (*counts, hashlib.sha256(" ".join(kept_words).encode()).hexdigest())
        for *counts, kept_words in expected_substring_dedup(rows, 20)
    ]
    assert sum(row[2] for row in expected) > 0
    assert_rows_equal(substrings.repeated_passage_report(spark, sample.dir), expected)


@pytest.mark.parametrize(
    "window, bucket_bytes", [(1, 10**6), (3, 20_000), (9, 600), (20, 50_000)]
)
def test_dedup_handles_edge_case_and_repetitive_texts(spark, window, bucket_bytes):
    rng = random.Random(window)
    repetitive_texts = [
        " ".join(rng.choices(["a", "A"], k=rng.randint(0, 90))) for _ in range(60)
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:-1], *repetitive_texts]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    actual = collect_dedup_results(
        documents(spark, rows), window=window, bucket_bytes=bucket_bytes
    )
    assert_rows_equal(actual, expected_substring_dedup(rows, window))


def test_hash_collisions_are_not_flagged_as_duplicates(monkeypatch):
    monkeypatch.setattr(
        substrings, "span_hashes", lambda _, starts, ends: np.zeros(len(starts))
    )
    word_ids = np.array([0, 1, 0, 2, 0, 1], np.int32)
    positions = np.arange(5)
    is_duplicate = substrings._flag_duplicate_windows(
        word_ids, positions, np.zeros(5), positions, window=2
    )
    assert is_duplicate.tolist() == [False, False, False, False, True]


def test_kept_text_preserves_whitespace(spark):
    docs = documents(spark, ["a b c", "x\n\ny a  b\tc z\nend"])
    cleaned = substrings.remove_repeated_passages(docs, window=3).orderBy("doc_id")
    assert [row.kept_text for row in cleaned.collect()] == ["a b c", "x\n\ny z\nend"]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    text = generate_prose(1, 30)
    docs = documents(
        spark, [(1, text), (1, text), (None, text), (2, text), (2, "short")]
    )
    docs = add_conflicting_columns(
        docs, "n_removed", "kept_text", "start", "origin", "text_hash"
    )
    unchanged = (30, 0, text.split())
    expected = [
        (1, *unchanged),
        (1, *unchanged),
        (None, *unchanged),
        (2, 30, 30, []),
        (2, 1, 0, ["short"]),
    ]
    assert_rows_equal(collect_dedup_results(docs), expected)


@pytest.mark.parametrize("bucket_bytes", [10**6, 12])
def test_deduplicates_passage_across_texts_with_same_id(spark, bucket_bytes):
    passage = generate_prose(1, 25)
    prefixes = [generate_prose(10 + i, 3 + i % 2) for i in range(4)]
    docs = documents(spark, [(1, f"{prefix} {passage}") for prefix in prefixes])

    kept_texts = [
        " ".join(row[3])
        for row in collect_dedup_results(docs, bucket_bytes=bucket_bytes)
    ]
    assert sum(passage in text for text in kept_texts) == 1
    assert sorted(text.removesuffix(f" {passage}") for text in kept_texts) == sorted(
        prefixes
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dedup_results(documents(spark, [])) == []


def test_frequent_phrases_and_texts_do_not_skew_buckets(spark):
    phrase = generate_prose(2, 16)
    rows = [
        (i, f"{generate_prose(10 + i, 4)} {phrase} {generate_prose(5000 + i % 7, 4)}")
        for i in range(1500)
    ]
    rows += [(-i, generate_prose(3, 40)) for i in range(1, 800)]
    texts = (
        documents(spark, rows).withColumn("origin", lit(0).cast("long")).repartition(3)
    )
    n_slots = 16 * substrings.SLOTS_PER_BUCKET

    def get_max_bucket_size(max_windows):
        skewed_slots = substrings.find_skewed_slots(texts, 20, n_slots, max_windows)
        super_kmers = substrings.partition_super_kmers(
            texts, 20, 16, n_slots, skewed_slots
        ).dropna()
        window_counts = super_kmers.select(
            "bucket", explode("window_counts").alias("n")
        )
        return max(
            (row[1] for row in window_counts.groupBy("bucket").sum("n").collect()),
            default=0,
        )

    assert get_max_bucket_size(max_windows=10**9) > 3000
    assert get_max_bucket_size(max_windows=500) < 500
    assert_rows_equal(
        collect_dedup_results(texts, bucket_bytes=3000),
        expected_substring_dedup(rows, 20),
    )
