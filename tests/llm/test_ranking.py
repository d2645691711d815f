import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, lit, when

from cabinetry.llm import ranking
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_uppercase_prose(seed):
    return generate_prose(seed, 60).upper().replace(" ", "!! ")


def reference_text_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
    lines = [
        line for line in (text or "").split("\n") if re.search(r"[^ \t\f\r]", line)
    ]

    def compute_match_ratio(values, pattern):
        pattern = pattern.replace(r"\x{FFFD}", "�").replace(r"\s", r"[ \t\f\r]")
        return sum(bool(regex.search(pattern, value)) for value in values) / max(
            len(values), 1
        )

    ratios = [compute_match_ratio(words, pattern) for pattern in ranking.WORD_PATTERNS]
    for size in ranking.REPEAT_NGRAM_SIZES:
        ngrams = list(zip(*(words[start:] for start in range(size))))
        ratios.append((len(ngrams) - len(set(ngrams))) / max(len(words), 1))
    ratios += [compute_match_ratio(lines, pattern) for pattern in ranking.LINE_PATTERNS]
    ratios.append((len(lines) - len(set(lines))) / max(len(lines), 1))
    text_bytes = (text or "").encode()
    ratios += [
        text_bytes.count(byte) / max(len(text_bytes), 1)
        for byte in ranking.COUNTED_CHARACTERS
    ]
    length_features = (
        len(words),
        len("".join(words)) / max(len(words), 1),
        len(words) / max(len(lines), 1),
    )
    return [*map(math.sqrt, ratios), *map(math.log1p, length_features)]


def test_text_features_match_reference_implementation():
    texts = [
        *EDGE_CASE_TEXTS,
        generate_uppercase_prose(1),
        "- a | b\n- a | b\n\nThe end.\r\n",
        "camelCase 1st ###",
    ]
    expected = np.array([reference_text_statistics(text) for text in texts])
    assert ranking.compute_text_features(pa.array(texts))[0] == pytest.approx(expected)


def test_fit_weights_minimizes_pairwise_loss_and_recovers_true_weights():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_preferred = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    differences[~first_preferred] *= -1

    reference_weights = np.zeros(3)
    for _ in range(2000):
        misorder_probs = 1 / (1 + np.exp(differences @ reference_weights))
        reference_weights += (
            misorder_probs @ differences / len(misorder_probs)
            - 1e-4 * reference_weights
        )
    assert ranking.fit_weights(differences, 1e-4) == pytest.approx(
        reference_weights, abs=1e-4
    )
    assert reference_weights == pytest.approx(true_weights, abs=0.1)


def test_classifies_held_out_sample_documents_accurately(spark, sample):
    rows = {
        row.doc_id: row for row in ranking.quality_scores(spark, sample.dir).collect()
    }

    assert sorted(rows) == sorted(doc.doc_id for doc in sample["documents"])
    assert all(
        row.held_out == (zlib.crc32(b"%d" % i) % 3 == 1) for i, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in rows.values()
    )
    for quality in (0, 1):
        class_rows = [
            rows[label.doc_id] for label in sample["labels"] if label.quality == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            > 0.93
        )


def test_held_out_labels_and_unrelated_columns_do_not_affect_scores(spark, tmp_path):
    docs = documents(
        spark,
        [
            generate_uppercase_prose(i) if i % 4 == 0 else generate_prose(i, 60)
            for i in range(60)
        ],
    )
    labels = docs.select("doc_id", (col("doc_id") % 4 > 0).cast("int").alias("quality"))
    flipped_quality = when(ranking.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    relabelled = docs.withColumn("lang", lit("zz")).repartition(5)
    variants = {
        "a": (docs, labels),
        "b": (relabelled, labels.withColumn("quality", flipped_quality)),
    }
    for name, tables in variants.items():
        for table_name, df in zip(("documents", "labels"), tables):
            df.write.parquet(f"{tmp_path}/{name}/{table_name}.parquet")

    a, b = (
        sorted(ranking.quality_scores(spark, f"{tmp_path}/{name}").collect())
        for name in "ab"
    )
    assert a == b and [row.predicted for row in a] == [i % 4 > 0 for i in range(60)]


def test_ranks_from_custom_pairs_and_applies_quantile_threshold(spark):
    noisy_texts = [
        generate_prose(i, 100).replace(" ", " $$ ", 2 * i) for i in range(40)
    ]
    features_df = ranking.with_text_features(documents(spark, noisy_texts))
    pairs = [(i, j) for i in range(40) for j in (i + 3, i + 9)] + [(None, 1), (0, 3)]
    pairs = spark.createDataFrame(pairs, "better_id bigint, worse_id bigint")
    ranker = ranking.fit_ranker(features_df, pairs)

    threshold = ranking.compute_raw_score_quantile(features_df, ranker, 0.75)
    rows = (
        ranking.score_quality(features_df, ranker, threshold)
        .orderBy("doc_id")
        .collect()
    )

    clipped = np.clip([row.statistics for row in rows], ranker.least, ranker.greatest)
    expected = 1 / (1 + np.exp(threshold - clipped @ ranker.weights - ranker.bias))
    assert [row.score for row in rows] == pytest.approx(expected.tolist())
    assert sum(row.predicted for row in rows) == 10 and not any(
        row.predicted for row in rows[13:]
    )


def test_handles_edge_case_rows_ties_and_conflicting_columns(spark):
    texts = [
        (100 + i, generate_uppercase_prose(i) if i < 5 else generate_prose(i, 60))
        for i in range(15)
    ]
    texts += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_prose(7, 60)),
        texts[0],
        (50, generate_prose(1, 600_000)),
    ]
    labels = [(100 + i, int(i >= 5)) for i in range(15)] + [
        (None, 0),
        (0, 1),
        (3, None),
        (100, 1),
    ]
    docs = add_conflicting_columns(
        documents(spark, texts), "score", "statistics", "is_good"
    )

    rows = ranking.classify_quality(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()

    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(texts) and all(0 <= score <= 1 for score in scores.values())
    assert [scores[i] for i in range(3)] == [0, 0, 0] and scores[None] == scores[107]
    assert [scores[100 + i] >= 0.5 for i in range(15)] == [i >= 5 for i in range(15)]


@pytest.mark.parametrize(
    "texts, labels, expected",
    [("", [], []), ("ab", [], [1, 1]), ("ab", [(0, 0)], [0, 0]), ("a", [(0, 1)], [1])],
)
def test_handles_insufficient_training_data(spark, texts, labels, expected):
    docs = documents(spark, list(texts))
    scores = ranking.classify_quality(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert [row.predicted for row in scores.collect()] == expected


def test_cli_trains_on_preferences_and_ranks_unlabelled_documents(spark, tmp_path):
    texts = [
        generate_uppercase_prose(i) if i % 4 == 0 else generate_prose(i, 60)
        for i in range(40)
    ] + [None, ""]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    pairs = [(i, i - i % 4) for i in range(20) if i % 4] + [
        (None, 0),
        (1, 0),
        (1, 40),
        (77, 0),
    ]
    pairs = spark.createDataFrame(pairs, "better_id bigint, worse_id bigint")
    pairs.write.parquet(f"{tmp_path}/pairs")

    options = ["--preferences", f"{tmp_path}/pairs", "--keep-share", "0.75"]
    ranking.main([str(tmp_path), f"{tmp_path}/out", *options])

    rows = spark.read.parquet(f"{tmp_path}/out").orderBy("doc_id").collect()
    assert [row.predicted for row in rows] == [i % 4 > 0 for i in range(40)] + [0, 0]
    tied_rows = ranking.rank_by_preferences(
        documents(spark, texts[:3]), pairs.limit(0), 0.75
    ).collect()
    assert len(tied_rows) == 3 and len({row.score for row in tied_rows}) == 1
    assert ranking.rank_by_preferences(documents(spark, []), pairs, 0.5).collect() == []
