import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, when

from cabinetry.llm import language
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)

SYLLABLES = {
    "aa": "ka lo mi ne ru sa",
    "bb": "sch ö eit ung ber ne",
    "cc": "eau oi ré que lo tre",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_prose(i, 40, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for i in range(40)
    ]
    rows += [
        (None, "aa"),
        ("", "bb"),
        ("12 34", "zz"),
        ("kalo", None),
        rows[0],
        rows[0],
    ]
    return language.fit_language_model(
        spark.createDataFrame(rows, "text string, lang string")
    )


def test_sample_has_high_held_out_accuracy_and_low_rejection_rate(spark, sample):
    true_langs = {doc.doc_id: doc.lang for doc in sample["documents"]}
    rows = language.language_predictions(spark, sample.dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )

    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.02)
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    rows = [
        (i, generate_prose(i, 20, SYLLABLES[lang]), lang)
        for i, lang in enumerate([*SYLLABLES] * 15)
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    relabelled = docs.withColumn(
        "lang", when(~language.is_held_out(), docs.lang).otherwise("zz")
    )
    docs.write.parquet(f"{tmp_path}/a/documents.parquet")
    relabelled.repartition(2).write.parquet(f"{tmp_path}/b/documents.parquet")

    a, b = (language.language_predictions(spark, f"{tmp_path}/{name}") for name in "ab")
    assert sorted(a.collect()) == sorted(b.collect())


def test_handles_edge_case_texts_and_conflicting_columns(spark, model):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, (None, "kalomi nerusa"), (None, "kalomi nerusa")]
    )
    docs = add_conflicting_columns(docs, "lang_pred", "score", "rejected")
    rows = language.identify_languages(docs, model).collect()

    assert (
        model.languages == ["aa", "bb", "cc"] and len(rows) == len(EDGE_CASE_TEXTS) + 2
    )
    for row in rows:
        if regex.search(r"\p{L}", row.text or ""):
            assert row.lang_pred in model.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)


def test_predicts_from_full_text_and_rejects_unknown_language(spark, model):
    mixed_text = f"{generate_prose(1, 2000, SYLLABLES['aa'])} {generate_prose(2, 30_000, SYLLABLES['cc'])}"
    docs = documents(spark, [mixed_text, "совсем другой язык и другие буквы"])
    mixed, unknown = (
        language.identify_languages(docs, model).orderBy("doc_id").collect()
    )
    assert (mixed.lang_pred, mixed.rejected, unknown.rejected) == ("cc", False, True)


def reference_ngram_buckets(text):
    """Yield the hash bucket of each character 1- to 4-gram, padding words with boundary markers."""
    for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()):
        codes = [0, *map(ord, word), 0]
        for ngram in (
            codes[i : i + n] for n in range(1, 5) for i in range(len(codes) - n + 1)
        ):
            hashed = 0
            for code in ngram:
                hashed = (hashed + code + 1) * 0x9E3779B1 % 2**32
            if any(ngram) and hashed >> 32 - language.BUCKET_BITS:
                yield hashed >> 32 - language.BUCKET_BITS


def test_predictions_match_reference_mean_pooling_and_softmax(spark, model):
    texts = [
        generate_prose(i, 1 + i % 4, " ".join(SYLLABLES.values())).title()
        for i in range(40)
    ]
    rows = (
        language.identify_languages(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, rows):
        vectors = model.embeddings[list(reference_ngram_buckets(text))]
        exp_logits = np.exp(vectors.mean(axis=0, dtype=float) @ model.weights)
        has_coverage = vectors.any(axis=1).mean() >= language.MIN_KNOWN_SUBWORD_RATIO
        assert row.lang_pred == model.languages[exp_logits.argmax()]
        assert row.score == pytest.approx(
            has_coverage * exp_logits.max() / exp_logits.sum(), abs=1e-4
        )


def test_tied_scores_resolve_to_first_language(spark, model):
    zero_weight_model = model._replace(weights=np.zeros_like(model.weights))
    row = language.identify_languages(
        documents(spark, ["kalomi"]), zero_weight_model
    ).first()
    assert (row.lang_pred, row.score, row.rejected) == (
        "aa",
        pytest.approx(1 / 3),
        True,
    )


def test_training_uses_full_texts_within_sampling_limits(spark):
    text = generate_prose(1, 3000)
    passages = language.split_passages(pa.array([text]))
    assert sorted(np.concatenate(passages).tolist()) == sorted(
        reference_ngram_buckets(text)
    )

    rows = [(generate_prose(i, 100), "aa") for i in range(50)] + [
        (text, "aa"),
        (text, "bb"),
    ]
    docs = spark.createDataFrame(rows, "text string, lang string")
    sampled = language.sample_training_texts(docs, 100, 30_000, 5).collect()
    sizes = [len(row.text) for row in sampled if row.lang == "aa"]
    assert 15_000 <= sum(sizes) < 16_000 and {
        (row.text, row.lang) for row in sampled
    } < set(rows)
    assert [row.text for row in sampled if row.lang == "bb"] == [text]


def test_calibration_corrects_overconfidence_and_approximates_target_precision():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 4, (20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)

    temperature, min_score = language.calibrate(2 * logits, labels, min_precision=0.95)
    accepted = language._softmax(2 * logits / temperature).max(axis=1) >= min_score
    assert temperature == pytest.approx(2, rel=0.1)
    assert (logits.argmax(axis=1) == labels)[accepted].mean() == pytest.approx(
        0.94, abs=0.015
    )


@pytest.mark.parametrize(
    "texts, lang", [([], "en"), (["some text"], None), (["some text"], "en")]
)
def test_handles_fewer_than_two_languages(spark, texts, lang):
    docs = documents(spark, texts, lang)
    rows = language.identify_languages(
        docs, language.fit_language_model(docs)
    ).collect()
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        (lang or "und", False)
    ] * len(texts)


def test_raises_when_max_languages_exceeded(spark):
    docs = documents(spark, ["some text"] * 4).withColumn(
        "lang", col("doc_id").cast("string")
    )
    assert len(language.fit_language_model(docs, max_languages=4).languages) == 4
    with pytest.raises(ValueError, match="over 3 values"):
        language.fit_language_model(docs, max_languages=3)
