import itertools
import os
import random
import struct
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import asc_nulls_first, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from cabinetry.llm import packing
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def encode_text(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [1]


def in_order(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def get_sequence_lengths(pieces):
    lengths = {}
    for piece in pieces:
        assert piece.length > 0 and piece.offset == lengths.get(piece.sequence_id, 0)
        lengths[piece.sequence_id] = piece.offset + piece.length
    return list(lengths.values())


def unpack_token_ids(pieces):
    return [
        i for piece in pieces for (i,) in struct.iter_unpack("<I", piece.token_bytes)
    ]


def test_packs_all_sample_tokens_in_order_with_low_padding(spark, sample):
    token_ids = {doc.doc_id: encode_text(doc.text) for doc in sample["documents"]}
    pieces = in_order(packing.packed_pieces(spark, sample.dir))

    pieces_by_doc = [
        (i, list(group)) for i, group in itertools.groupby(pieces, lambda p: p.doc_id)
    ]
    assert [doc_id for doc_id, _ in pieces_by_doc] == sorted(token_ids)
    for doc_id, doc_pieces in pieces_by_doc:
        position = 0
        for piece in doc_pieces:
            expected_ids = token_ids[doc_id][position : position + piece.length]
            assert (piece.start, piece.doc_tokens) == (position, len(token_ids[doc_id]))
            assert piece.ids_crc32 == zlib.crc32(
                struct.pack(f"<{piece.length}I", *expected_ids)
            )
            position += piece.length
        assert position == len(token_ids[doc_id])

    lengths = get_sequence_lengths(pieces)
    assert max(lengths) <= 2048
    assert sum(lengths) > 0.985 * 2048 * len(lengths)


@pytest.mark.parametrize("length, block_bytes", [(7, 10**9), (256, 50_000)])
def test_edge_case_rows_round_trip_exactly(spark, length, block_bytes):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a tie"),
        (20, "b tie"),
        (20, "b tie"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows[::-1]), "start", "length", "sequence_id"
    )
    pieces = in_order(
        packing.pack_documents(docs, TOKENIZER_PATH, length, block_bytes=block_bytes)
    )
    sorted_docs = docs.orderBy(asc_nulls_first("doc_id"), xxhash64("text")).collect()
    assert unpack_token_ids(pieces) == [
        i for doc in sorted_docs for i in encode_text(doc.text)
    ]
    assert max(get_sequence_lengths(pieces)) <= length


@pytest.mark.parametrize("doc_id", [7, None])
def test_skewed_doc_id_is_distributed_across_tasks(spark, doc_id):
    texts = [generate_prose(i, 20) for i in range(300)]
    docs = documents(spark, [(doc_id, text) for text in texts])
    packed_df = packing.pack_documents(
        docs, TOKENIZER_PATH, task_bytes=12_000, block_bytes=3000
    )
    pieces = in_order(packed_df.withColumn("task", spark_partition_id()))

    docs_per_task = Counter(piece.task for piece in pieces if piece.start == 0)
    assert (
        docs_per_task.total() == len(texts)
        and max(docs_per_task.values()) < len(texts) / 3
    )
    assert sorted(unpack_token_ids(pieces)) == sorted(
        i for text in texts for i in encode_text(text)
    )


def test_output_is_independent_of_partitioning_batch_size_and_task_size(spark):
    rows = [
        (i // 2 if i % 9 else None, generate_prose(i, 5 + i * i % 90))
        for i in range(400)
    ]
    rows += [rows[50]] * 60 + [(77, generate_prose(1, 4000)), (78, None)]
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    other_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    def pack_and_collect(docs, task_bytes):
        options = {"task_bytes": task_bytes, "block_bytes": 5000}
        return in_order(packing.pack_documents(docs, TOKENIZER_PATH, 128, **options))

    pieces = pack_and_collect(documents(spark, rows), 10**9)
    assert pieces == pack_and_collect(
        documents(other_session, rows[::-1]).repartition(5), 2000
    )
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 20
    assert max(get_sequence_lengths(pieces)) <= 128


def test_word_encoding_fast_path_matches_tokenizer():
    rng = random.Random(0)
    encoder = packing.CachedWordEncoder(TOKENIZER)
    alphabets = [
        [*"aeitsSΣİ'.,<|>1", "<|endoftext|>"],
        [chr(code) for code in range(33, 0x600)],
    ]
    words = [
        "".join(rng.choices(rng.choice(alphabets), k=1 + n % 6)) for n in range(20_000)
    ]
    words += [f"{letter}{letter}." for letter in encoder.letters]

    assert len(encoder.letters) > 900
    assert [encoder.encode_word(word) + [1] for word in words] == [
        encode_text(word) for word in words
    ]


def test_cached_and_uncached_words_encode_identically(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 150)
    encoder = packing.CachedWordEncoder(TOKENIZER)
    for seed in range(6):
        text = generate_prose(seed, 100, "ka lo mi ne")
        assert packing.tokenize(pa.array([text]), encoder, 1)[
            0
        ].tolist() == encode_text(text)


def test_splits_at_sentence_or_document_boundaries(spark):
    texts = [
        " ".join(f"{generate_prose(9 * i + j, 3)}." for j in range(9))
        for i in range(40)
    ]
    pieces = in_order(
        packing.pack_documents(documents(spark, texts), TOKENIZER_PATH, 96)
    )
    assert any(piece.start for piece in pieces)
    for piece in pieces:
        last_token_id = unpack_token_ids([piece])[-1]
        assert last_token_id == 1 or TOKENIZER.id_to_token(last_token_id).endswith(
            ".</w>"
        )


@pytest.mark.parametrize("seed", range(30))
def test_optimal_splits_match_brute_force_minimum_cost(seed):
    rng, length = random.Random(seed), 12
    positions = list(itertools.accumulate(rng.randint(1, 9) for _ in range(11)))
    penalties = dict(zip(positions, rng.choices([0, 2, 15], k=11)))

    def compute_cost(splits):
        sizes = [end - start for start, end in itertools.pairwise(splits)]
        padding = sum(length - size if size <= length else 10**6 for size in sizes)
        return padding + sum(penalties[split] for split in splits[1:])

    candidates = (
        c for n in range(11) for c in itertools.combinations(positions[:-1], n)
    )
    splits = packing.find_optimal_splits(positions, list(penalties.values()), length)
    assert (splits[0], splits[-1]) == (0, positions[-1])
    assert compute_cost(splits) == min(
        compute_cost([0, *candidate, positions[-1]]) for candidate in candidates
    )


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_documents(documents(spark, []), TOKENIZER_PATH).collect() == []


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    byte_level_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="white space"):
        packing.pack_documents(documents(spark, ["text"]), byte_level_path)
