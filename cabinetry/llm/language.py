"""Identify the language of documents with averaged embeddings of hashed subwords.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016). Each
character n-gram of a word (n = 1 to 4, including word boundaries) is hashed to a row of an
embedding table. A text's embeddings are mean-pooled and passed to a linear softmax classifier. The
model is trained with stochastic gradient descent on a bounded sample of full texts.

A fifth of the sample is held out for calibration. It is used to fit the softmax temperature, so
that scores are calibrated probabilities, and the threshold below which a prediction is rejected.
"""

import argparse
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from cabinetry.llm.words import iter_chunk_slices, normalise_texts

UNDETERMINED_LANGUAGE = "und"

MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 18
EMBEDDING_DIM = 16

# Training sample limits: documents per language, and total bytes across all languages.
DOCUMENTS_PER_LANGUAGE = 500
MAX_TRAINING_BYTES = 4 * 2**20
# Passage lengths to cycle through when splitting a text. Short ones let the model learn uncertainty.
PASSAGE_LENGTHS = (8, 12, 20, 32, 64, 128, 400)
# A higher cardinality suggests that the column contains values other than languages.
MAX_LANGUAGES = 256

EPOCHS = 2
MIN_TRAINING_STEPS = 600
BATCH_SIZE = 32
LEARNING_RATE = 2.0

# Target precision for accepted passages, and the range the resulting threshold is clipped to.
MIN_PRECISION = 0.99
SCORE_FLOOR, SCORE_CEILING = 0.55, 0.9
# A text's language is unknown if less than this fraction of its subwords was seen in training.
MIN_KNOWN_SUBWORD_RATIO = 0.5


class LanguageModel(NamedTuple):
    """A trained language classifier. ``weights`` are already divided by the temperature."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    min_score: float


def hash_subwords(codes: np.ndarray) -> np.ndarray:
    """Return the hash bucket for each subword length and position; bucket 0 means no subword."""
    n = len(codes)
    padded = np.pad(codes, (0, MAX_SUBWORD_LENGTH))
    in_word = padded != 0
    buckets = np.empty((MAX_SUBWORD_LENGTH, n), np.intp)
    hashes = np.zeros(n, np.uint32)
    has_letter = np.zeros(n, bool)
    same_word = np.ones(n, bool)
    for offset in range(MAX_SUBWORD_LENGTH):
        hashes = (hashes + padded[offset : offset + n] + 1) * np.uint32(0x9E3779B1)
        has_letter |= in_word[offset : offset + n]
        if offset >= 2:
            same_word &= in_word[offset - 1 : offset - 1 + n]
        buckets[offset] = (hashes >> (32 - BUCKET_BITS)) * (has_letter & same_word)
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def sample_training_texts(
    docs: DataFrame, documents_per_language: int, max_bytes: int, max_languages: int
) -> DataFrame:
    """Sample distinct labelled texts by hash, without truncation, as (lang, rank, text).

    Texts are added until the language's byte budget is used up. Texts that would consume a large
    part of the budget are ranked last, so that they cannot displace the others.
    """
    labelled = docs.filter(col("lang").isNotNull()).select("lang", "text")
    counts = labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(counts) > max_languages:
        raise ValueError(
            f"lang has over {max_languages} values; clean it or raise max_languages"
        )
    sample_fractions = map_from_arrays(
        lit([row["lang"] for row in counts]).cast("array<string>"),
        lit([3 * documents_per_language / row["count"] for row in counts]).cast(
            "array<double>"
        ),
    )

    byte_budget = max_bytes / max(len(counts), 1)
    size = octet_length("text")
    lang_window = Window.partitionBy("lang").orderBy(size > byte_budget / 16, "draw")
    return (
        labelled.withColumn("draw", xxhash64("text"))
        .filter(pmod("draw", lit(2**40)) / 2**40 < sample_fractions[col("lang")])
        .filter(col("text").rlike(r"\p{L}"))
        .dropDuplicates(["lang", "draw"])
        .withColumn("rank", row_number().over(lang_window))
        .withColumn("bytes_before", F.sum(size).over(lang_window) - size)
        .filter(
            (col("rank") <= documents_per_language)
            & (col("bytes_before") < byte_budget)
        )
        .select("lang", "rank", "text")
    )


def split_passages(text: pa.Array) -> list[np.ndarray]:
    """Split the subword buckets of a single text into passages by start position."""
    buckets = hash_subwords(normalise_texts(text).codes)
    offsets = np.cumsum(
        np.resize(PASSAGE_LENGTHS, buckets.shape[1] // min(PASSAGE_LENGTHS))
    )
    passages = np.split(
        buckets.astype(np.int32), offsets[offsets < buckets.shape[1]], axis=1
    )
    return [passage[passage > 0] for passage in passages if passage.any()]


def _build_averaging_matrix(
    passages: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct buckets in the passages and their relative frequency per passage."""
    sizes = np.array([len(passage) for passage in passages])
    buckets, columns = np.unique(np.concatenate(passages), return_inverse=True)
    flat_idx = np.repeat(np.arange(len(passages)), sizes) * len(buckets) + columns
    counts = np.bincount(flat_idx, minlength=len(passages) * len(buckets)).reshape(
        len(passages), -1
    )
    return buckets, (counts / sizes.clip(min=1)[:, None]).astype(np.float32)


def _fit_sgd(
    passages: list[np.ndarray], labels: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and output weights with minibatch SGD and linear learning rate decay.

    Every passage is used, and languages are balanced by oversampling. Embeddings are initialised
    to zero, so that subwords not seen in training contribute no signal.
    """
    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**BUCKET_BITS, EMBEDDING_DIM), np.float32)
    weights = rng.normal(0, 1, (EMBEDDING_DIM, n_languages)).astype(np.float32)

    by_language = [
        rng.permutation(np.flatnonzero(labels == label)) for label in np.unique(labels)
    ]
    n_samples = max(EPOCHS * len(passages), MIN_TRAINING_STEPS * BATCH_SIZE) // len(
        by_language
    )
    samples = [
        np.resize(indices, max(n_samples, *map(len, by_language)))
        for indices in by_language
    ]
    n_steps = -(-sum(map(len, samples)) // BATCH_SIZE)
    batches = np.resize(rng.permutation(np.concatenate(samples)), (n_steps, BATCH_SIZE))
    for step, batch in enumerate(batches):
        buckets, frequencies = _build_averaging_matrix([passages[i] for i in batch])
        hidden = frequencies @ embeddings[buckets]
        errors = _softmax(hidden @ weights).astype(np.float32)
        errors[np.arange(BATCH_SIZE), labels[batch]] -= 1

        learning_rate = LEARNING_RATE * (1 - step / n_steps) / BATCH_SIZE
        embeddings[buckets] -= learning_rate * frequencies.T @ (errors @ weights.T)
        weights -= learning_rate * hidden.T @ errors
    return embeddings, weights


def calibrate(
    logits: np.ndarray, labels: np.ndarray, min_precision: float
) -> tuple[float, float]:
    """Fit the softmax temperature and the minimum accepted score on held-out passages.

    As in Platt scaling, the targets are smoothed to allow for one unseen error, so that an
    error-free sample does not make the model overconfident.
    """
    n, n_languages = logits.shape
    targets = (n * np.eye(n_languages)[labels] + 1 / n_languages) / (n + 1)
    temperature = min(
        np.geomspace(0.25, 4, 41),
        key=lambda value: -(targets * np.log(_softmax(logits / value) + 1e-300)).sum(),
    )

    scores = _softmax(logits / temperature).max(axis=1)
    score_order = np.argsort(-scores, kind="stable")
    is_correct = (logits.argmax(axis=1) == labels)[score_order]
    precision = np.cumsum(is_correct) / np.arange(1, n + 1)
    # Label noise caps precision; estimate the cap from the more confident half of the passages.
    last_accepted = np.flatnonzero(precision >= min_precision * precision[n // 2])[-1]
    threshold = scores[score_order[last_accepted]] if last_accepted < n - 1 else 0
    return float(temperature), float(np.clip(threshold, SCORE_FLOOR, SCORE_CEILING))


def fit_language_model(
    docs: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    max_bytes: int = MAX_TRAINING_BYTES,
    min_precision: float = MIN_PRECISION,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model on the ``text`` of a bounded sample of documents with a non-null ``lang``.

    The sample has at most ``documents_per_language`` texts per language. ``max_bytes`` is split
    evenly across languages, and each may exceed its budget by one text. Sampled texts are used in
    full. More than ``max_languages`` languages raises ValueError, so none is silently dropped.
    """
    sample = sample_training_texts(
        docs, documents_per_language, max_bytes, max_languages
    ).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("rank", "ascending")])
    languages, labels = np.unique(sample["lang"].to_pylist(), return_inverse=True)
    if len(languages) < 2:
        dummy_embeddings = np.ones((2**BUCKET_BITS, 1), np.float32)
        return LanguageModel(
            languages.tolist(), dummy_embeddings, np.ones((1, 1), np.float32), 0.0
        )

    texts = sample["text"].combine_chunks()
    by_text = [split_passages(texts[row : row + 1]) for row in range(len(texts))]
    passages = [passage for group in by_text for passage in group]
    sizes = list(map(len, by_text))
    labels = np.repeat(labels, sizes)
    is_calibration = np.repeat(sample["rank"].to_numpy() % 5 == 0, sizes)

    train_passages = [passages[i] for i in np.flatnonzero(~is_calibration)]
    embeddings, weights = _fit_sgd(
        train_passages, labels[~is_calibration], len(languages)
    )
    temperature, min_score = 1.0, SCORE_FLOOR
    if is_calibration.any():
        hidden = [
            embeddings[passages[i]].mean(axis=0) for i in np.flatnonzero(is_calibration)
        ]
        temperature, min_score = calibrate(
            hidden @ weights, labels[is_calibration], min_precision
        )
    return LanguageModel(
        languages.tolist(), embeddings, weights / temperature, min_score
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``rejected``, based only on the full text.

    Predictions below the model's score threshold are rejected. Mostly out-of-vocabulary text, such
    as text in an unseen script, scores 0. Null text and text without letters is ``und``, scores 0
    and is rejected. A model with fewer than two languages rejects nothing else, and one with no
    languages always predicts ``und``. Ties are broken alphabetically by language. All rows are
    preserved, duplicate rows get identical results, empty input produces empty output, and
    existing columns with the output names are overwritten.
    """
    # Project the embeddings onto the span of the weights, at most one dimension per language.
    basis, weights = np.linalg.qr(model.weights)
    in_vocab = model.embeddings.any(axis=1)
    lookup = np.vstack([in_vocab, (model.embeddings @ basis).T]).astype(
        np.float32, order="C"
    )
    lookup[:, 0] = 0
    languages = model.languages

    def classify(texts: pa.Array) -> pa.StructArray:
        normalised = normalise_texts(texts)
        buckets = hash_subwords(normalised.codes)
        starts = normalised.offsets[:-1]
        sizes = np.add.reduceat((buckets > 0).sum(axis=0), starts).clip(min=1)
        in_vocab_ratio, *hidden = (
            np.add.reduceat(feature.take(buckets).sum(axis=0), starts, dtype=np.float64)
            / sizes
            for feature in lookup
        )
        probabilities = _softmax(np.column_stack(hidden) @ weights)
        labels = pa.array(languages or [UNDETERMINED_LANGUAGE]).take(
            probabilities.argmax(axis=1)
        )
        is_known = (in_vocab_ratio >= MIN_KNOWN_SUBWORD_RATIO) & bool(languages)
        scores = probabilities.max(axis=1) * is_known
        return pa.StructArray.from_arrays([labels, scores], ["language", "score"])

    @arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [classify(texts[rows]) for rows in iter_chunk_slices(texts, 2**16)]
        )

    # Mark the UDF nondeterministic so that a downstream filter does not evaluate it a second time.
    predicted = docs.withColumn("lang_pred", predict.asNondeterministic()("text"))
    prediction = col("lang_pred")
    has_letter = col("text").rlike(r"\p{L}")
    return predicted.withColumns(
        {
            "lang_pred": when(has_letter, prediction["language"]).otherwise(
                UNDETERMINED_LANGUAGE
            ),
            "score": when(has_letter, prediction["score"]).otherwise(0.0),
            "rejected": when(
                has_letter, prediction["score"] < model.min_score
            ).otherwise(True),
        }
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from training to measure accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(True))


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train on an 80% split of the corpus and predict the language of every document."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").select(
        "doc_id", "text", "lang"
    )

    model = fit_language_model(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Predict the language of every document."
    )
    parser.add_argument("input_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the predictions")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("language_predictions").getOrCreate()
    language_predictions(spark, args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
