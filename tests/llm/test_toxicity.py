import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, struct

from cabinetry.llm import toxicity
from cabinetry.llm.words import span_hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)

# Synthetic placeholder words for two toxicity categories.
INSULTS = ["grobnik", "grobnish", "snarfle"]
THREATS = ["zwack", "zwacking", "thrumple"]
CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, severe int"


def test_classifies_held_out_sample_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").withColumn(
        "spam", 1 - col("quality")
    )
    is_held_out = col("doc_id") % 4 == 0

    chain = toxicity.fit_classifier_chain(
        docs, labels.filter(~is_held_out), ["spam", "toxic"]
    )
    ground_truth = labels.filter(is_held_out).select(
        "doc_id", struct("spam", "toxic").alias("truth")
    )
    rows = (
        toxicity.score_categories(docs.join(ground_truth, "doc_id"), chain)
        .drop("text")
        .collect()
    )
    assert np.mean([row.toxic for row in rows if row.truth.toxic]) > 0.92
    assert np.mean([row.toxic for row in rows if not row.truth.toxic]) < 0.005
    assert np.mean([row.spam == row.truth.spam for row in rows]) > 0.95


def test_toxicity_scores_cover_every_document(spark, sample):
    rows = toxicity.toxicity_scores(spark, sample.dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc.doc_id for doc in sample["documents"]
    )
    assert 0.05 < np.mean([row.toxic for row in rows]) < 0.2


def test_chain_learns_label_dependencies_and_handles_edge_cases(spark):
    rng, texts, labels = random.Random(0), [], []
    for i in range(500):
        insult = rng.random() < 0.3
        threat = rng.random() < 0.3
        toxic_words = rng.choices(INSULTS, k=2 * insult) + rng.choices(
            THREATS, k=2 * threat
        )
        texts.append(" ".join([generate_prose(i, 40), *toxic_words]))
        labels.append((i, int(insult), int(threat), int(insult and threat)))
    train_labels = [*labels[:400], labels[0], (None, 1, 1, 1)]
    train_labels += [(500, None, 0, None), (501, None, None, None)]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS, (None, texts[0])])
    docs = add_conflicting_columns(docs, "insult", "severe_score", "rank", "targets")

    chain = toxicity.fit_classifier_chain(
        docs, spark.createDataFrame(train_labels, LABELS_SCHEMA), CATEGORIES
    )
    assert (chain.links["severe"].chain_weights > 0).all()
    scored = toxicity.score_categories(docs, chain).select("doc_id", *CATEGORIES)
    predictions = {row.doc_id: tuple(row) for row in scored.collect()}
    assert np.mean([predictions[label[0]] == label for label in labels[400:]]) > 0.97
    assert not any(any(predictions[500 + i][1:]) for i in range(len(EDGE_CASE_TEXTS)))
    assert predictions[None][1:] == labels[0][1:]


def reference_chain_probabilities(chain, text):
    """Compute each category's probability for one text, without vectorization."""
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    stems = [word[:n] for word in words for n in toxicity.STEM_LENGTHS if len(word) > n]
    counts = Counter(words + stems + regex.findall(r"[\p{P}\p{S}]+", text or ""))
    column_by_hash = {h: column for column, h in enumerate(chain.features.tolist())}
    values = {}
    for feature, count in counts.items():
        code_points = np.array([*map(ord, feature)], np.uint32)
        (feature_hash,) = span_hashes(
            code_points, np.array([0]), np.array([len(code_points)])
        ).tolist()
        if feature_hash in column_by_hash:
            values[column_by_hash[feature_hash]] = (1 + math.log(count)) / math.sqrt(
                len(words) / 100 + 0.5
            )

    probabilities = []
    for classifier in chain.links.values():
        logit = classifier.bias + sum(
            classifier.feature_weights[column] * v for column, v in values.items()
        )
        logit += sum(
            weight * p for weight, p in zip(classifier.chain_weights, probabilities)
        )
        probabilities.append(1 / (1 + math.exp(-logit)))
    return probabilities


def test_scores_match_reference_implementation(spark):
    texts = [f"{generate_prose(i, 30)} Grobnish!!! zwacking" for i in range(20)] + [
        None,
        "",
        "é 12",
    ]
    texts.append("grobnish " * 400_000)
    rng, features = (
        np.random.default_rng(0),
        toxicity._hash_features(pa.array(texts[:9]))[0],
    )
    features = np.unique(features)
    classifiers = {
        name: toxicity.CategoryClassifier(
            rng.normal(0, 0.2, len(features)), rng.normal(size=position), -0.5
        )
        for position, name in enumerate(CATEGORIES)
    }
    chain = toxicity.ClassifierChain(features, classifiers)

    scored = toxicity.score_categories(documents(spark, texts), chain).orderBy("doc_id")
    for text, row in zip(
        texts, scored.select([f"{name}_score" for name in CATEGORIES]).collect()
    ):
        assert list(row) == pytest.approx(
            reference_chain_probabilities(chain, text), abs=1e-5
        )


def test_feature_selection_keeps_all_significant_features():
    rows, columns = np.indices((20, 6000)).reshape(2, -1)
    matrix = toxicity.SparseFeatureMatrix(rows, columns, np.ones(len(rows)))
    targets = np.arange(40) < 20
    classifier = toxicity.fit_category_classifier(
        matrix, 6000, np.zeros((40, 0)), targets, np.ones(40)
    )
    assert np.count_nonzero(classifier.feature_weights) == 6000


def test_sampling_respects_limits_and_breaks_ties_deterministically(spark):
    docs = documents(spark, [f"text {i:03d}" for i in range(100)])
    labels = spark.range(100).select(
        col("id").alias("doc_id"), (col("id") % 2).alias("odd")
    )

    def collect_sample(df, *limits):
        return sorted(
            toxicity.sample_training_data(df, labels, ["odd"], *limits).collect()
        )

    assert len(collect_sample(docs, 10, 1000, 10**6)) == 20
    by_rows = collect_sample(docs, 50, 17, 10**6)
    by_bytes = collect_sample(docs.repartition(4), 50, 1000, 17 * 8)
    assert len(by_rows) == 17 and by_rows == by_bytes


def test_out_of_fold_predictions_have_no_label_leakage():
    # Each group of rows shares one label, one feature unique to the group, and one fold.
    groups = np.repeat(np.arange(16), 30)
    targets = groups < 8
    weights = np.ones(len(groups))
    chain_inputs = np.zeros((len(groups), 0))
    matrix = toxicity.SparseFeatureMatrix(np.arange(len(groups)), groups, weights)

    classifier = toxicity.fit_category_classifier(
        matrix, 16, chain_inputs, targets, weights
    )
    folds = groups % 4
    oof_predictions = toxicity.predict_out_of_fold(
        matrix, 16, chain_inputs, targets, weights, folds
    )
    assert (
        toxicity._predict_probabilities(classifier, matrix, chain_inputs)[targets].min()
        > 0.9
    )
    assert np.allclose(oof_predictions[targets], oof_predictions[~targets])


def test_chain_trained_without_labels_flags_nothing(spark):
    docs = documents(spark, ["grobnik", None])
    chain = toxicity.fit_classifier_chain(
        docs, spark.createDataFrame([], LABELS_SCHEMA), CATEGORIES
    )
    rows = toxicity.score_categories(docs, chain).collect()
    assert not any(row.insult or row.severe for row in rows)
    assert toxicity.score_categories(documents(spark, []), chain).collect() == []
