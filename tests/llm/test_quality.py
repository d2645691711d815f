import itertools
import math
import random
import re
from collections import Counter

import numpy as np

from cabinetry.llm import quality
from cabinetry.llm.quality import Condition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_base_statistics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_sample_results_match_reference_statistics_and_labels(spark, sample):
    results = quality.quality_verdicts(spark, sample.dir).collect()
    expected = [
        reference_base_statistics(doc.doc_id, doc.text) for doc in sample["documents"]
    ]
    assert_rows_equal([row[:7] for row in results], expected)

    is_good = {label.doc_id: label.quality == 1 for label in sample["labels"]}
    eval_rows = [
        row for row in results if not row.base_failed and row.doc_id in is_good
    ]
    assert not any(row.kept for row in results if row.base_failed)
    assert np.mean([row.kept == is_good[row.doc_id] for row in eval_rows]) > 0.99


def test_computes_edge_case_statistics_without_python_udfs_or_shuffle(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a", "b ", " ", "\n", "\r\n", "|"], k=i))
        for i in range(150)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts]),
        (None, "a b c a b c"),
        (None, "a b c a b c"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "words", "n_words", "lines", "kept"
    )

    result_df = quality.apply_quality_rules(quality.text_statistics(docs), [])
    stats_df = result_df.drop("n_lines", "n_upper", "n_digits", "kept", "failed_rule")
    assert_rows_equal(stats_df, (reference_base_statistics(*row) for row in rows))
    assert not re.search(
        "Python|Arrow|Exchange", result_df._jdf.queryExecution().toString()
    )


def test_learns_conjunctive_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    rows = np.zeros(
        12_000, [*((name, float) for name in quality.RATIO_FEATURES), ("is_bad", bool)]
    )
    for name in quality.RATIO_FEATURES:
        rows[name] = rng.random(len(rows)).round(2)
    true_labels = (rows["digit_share"] > 0.85) | (rows["words"] <= 0.3) & (
        rows["words_per_line"] > 0.6
    )
    rows["is_bad"] = true_labels ^ (rng.random(len(rows)) < 0.05)

    rules = quality.learn_decision_list(rows[:6000])
    predicted = np.any(
        [quality._matches_rule(rule, rows[6000:]) for rule in rules], axis=0
    )
    assert sorted(map(len, rules)) == [1, 2]
    assert (predicted == true_labels[6000:]).mean() > 0.99


def find_best_condition(rows):
    """Search all features and thresholds and return the first condition with the highest FOIL gain."""
    best_gain = 1e-9
    best_condition = None
    base_rate = rows["is_bad"].mean()
    for feature, op in itertools.product(quality.RATIO_FEATURES, quality.COMPARISONS):
        for low, high in itertools.pairwise(sorted(set(rows[feature].tolist()))):
            threshold = (low + high) / 2
            is_bad = [
                row["is_bad"]
                for row in rows
                if quality.COMPARISONS[op](row[feature], threshold)
            ]
            gain = sum(is_bad) * math.log2(
                max(sum(is_bad), 1) / len(is_bad) / base_rate
            )
            if gain > best_gain:
                best_gain = gain
                best_condition = Condition(feature, op, threshold)
    return best_condition


def test_grow_rule_matches_brute_force_including_ties():
    for rng in map(np.random.default_rng, range(10)):
        rows = np.zeros(
            80, [*((name, float) for name in quality.RATIO_FEATURES), ("is_bad", bool)]
        )
        for name in quality.RATIO_FEATURES:
            rows[name] = rng.integers(5, size=len(rows))
        rows["words"], rows["is_bad"] = rows["digit_share"], rng.random(len(rows)) < 0.3

        expected, remaining = [], rows
        while 0 < remaining["is_bad"].mean() < 1 and (
            condition := find_best_condition(remaining)
        ):
            expected.append(condition)
            remaining = remaining[quality._matches_rule([condition], remaining)]
        assert quality._grow_rule(rows) == expected


def test_duplicate_documents_count_as_one_training_example(spark):
    texts = [(0, generate_prose(0, 60).upper())] * 30 + [
        (i, generate_prose(i, 60)) for i in range(1, 30)
    ]
    labels = spark.createDataFrame([(i, min(i, 1)) for i in range(30)], LABELS_SCHEMA)
    assert (
        quality.fit_quality_rules(
            quality.text_statistics(documents(spark, texts)), labels
        )
        == []
    )


def test_reports_first_matching_rule(spark):
    uppercase_rule = [
        Condition("upper_case_share", ">", 0.5),
        Condition("words", "<=", 99),
    ]
    rules = [uppercase_rule, [Condition("symbols_per_word", ">", 0.1)]]
    noisy_text = generate_prose(1, 60).replace(" ", "# ")
    docs = documents(
        spark, [generate_prose(1, 60), noisy_text, noisy_text.upper(), "TOO SHORT"]
    )
    result_df = quality.apply_quality_rules(quality.text_statistics(docs), rules)
    assert result_df.orderBy("doc_id").select("kept", "failed_rule").collect() == [
        (True, None),
        (False, "symbols_per_word > 0.1"),
        (False, "upper_case_share > 0.5 and words <= 99"),
        (False, None),
    ]


def test_learns_no_rules_without_both_label_classes(spark):
    stats_df = quality.text_statistics(
        documents(spark, [generate_prose(i, 60 + i) for i in range(9)])
    )
    for labels in ([], [(1, None), (None, 1), *((i, 0) for i in range(2, 9))]):
        assert (
            quality.fit_quality_rules(
                stats_df, spark.createDataFrame(labels, LABELS_SCHEMA)
            )
            == []
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert quality.quality_verdicts(spark, str(tmp_path)).collect() == []
