"""Score documents for several categories of unwanted content with a classifier chain.

Categories are ordered, and each has a logistic regression over words, word stems and punctuation
sequences such as "!!!". Later classifiers also take the probabilities of earlier ones as features
(Read et al., 2011). During training, those features are out-of-fold predictions: in-sample scores
are overly optimistic and would cause the next classifier to give them too much weight.

The chain is fitted on a bounded sample of the labelled documents and applied to full texts.
"""

import argparse
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    exists,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from cabinetry.llm.words import (
    iter_chunk_slices,
    normalise_texts,
    span_hashes,
    find_word_boundaries,
)
from cabinetry.sources.snapshots import scratch_dir

# Word prefixes of these lengths are extra features, so inflected forms share features.
STEM_LENGTHS = (4, 5, 7)

# Training sample limits: documents per label combination, total documents and total text size.
DOCUMENTS_PER_LABEL_SET = 1000
MAX_TRAINING_ROWS = 100_000
MAX_TRAINING_BYTES = 16 * 2**20

NUM_FOLDS = 4
# Minimum G-test statistic for selecting a feature that is more frequent in the positive class.
MIN_G_STATISTIC = 12.0

# Gradient descent scales each feature by its log odds divided by this reference value.
TYPICAL_LOG_ODDS = 3
TRAINING_STEPS = 150
LEARNING_RATE = 0.3
L2_PENALTY = 1.0

MIN_PROBABILITY = 0.5


class SparseFeatureMatrix(NamedTuple):
    """A sparse document-feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


class CategoryClassifier(NamedTuple):
    """A linear model for one category, over text features and earlier categories' scores."""

    feature_weights: np.ndarray
    chain_weights: np.ndarray
    bias: float


class ClassifierChain(NamedTuple):
    features: np.ndarray
    links: dict[str, CategoryClassifier]


def _hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and row index of each feature occurrence, and each text's word count."""
    words = normalise_texts(texts)
    symbols = normalise_texts(texts, categories="PS")
    starts, ends = find_word_boundaries(words)
    n_words = np.diff(np.searchsorted(starts, words.offsets))
    row_ids = np.repeat(np.arange(len(texts)), n_words)

    spans = [(starts, ends, row_ids)]
    for length in STEM_LENGTHS:
        long_words = np.flatnonzero(ends - starts > length)
        spans.append(
            (starts[long_words], starts[long_words] + length, row_ids[long_words])
        )
    starts, ends, row_ids = map(np.concatenate, zip(*spans))

    symbol_spans = find_word_boundaries(symbols)
    hashes = np.r_[
        span_hashes(words.codes, starts, ends),
        span_hashes(symbols.codes, *symbol_spans),
    ]
    return (
        hashes,
        np.r_[row_ids, np.searchsorted(symbols.offsets, symbol_spans[0]) - 1],
        n_words,
    )


def build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseFeatureMatrix:
    """Compute sublinear term frequencies for the given features, normalised by text length."""
    parts = []
    for chunk_slice in iter_chunk_slices(texts):
        hashes, row_ids, n_words = _hash_features(texts[chunk_slice])
        columns = (
            pc.index_in(hashes, value_set=pa.array(features)).fill_null(-1).to_numpy()
        )
        cell_keys = (row_ids << 32 | columns)[columns >= 0]
        cell_keys, counts = np.unique(cell_keys, return_counts=True)
        row_ids = (cell_keys >> 32).astype(np.int32)
        columns = cell_keys.astype(np.int32)
        values = (1 + np.log(counts)) / np.sqrt(n_words[row_ids] / 100 + 0.5)
        parts.append((row_ids + chunk_slice.start, columns, values.astype(np.float32)))
    return SparseFeatureMatrix(*map(np.concatenate, zip(*parts)))


def _predict_probabilities(
    model: CategoryClassifier, matrix: SparseFeatureMatrix, chain_scores: np.ndarray
) -> np.ndarray:
    terms = model.feature_weights[matrix.columns] * matrix.values
    logits = (
        np.bincount(matrix.rows, terms, len(chain_scores))
        + chain_scores @ model.chain_weights
    )
    return 0.5 + np.tanh((logits + model.bias) / 2) / 2


def _select_features(
    matrix: SparseFeatureMatrix,
    n_features: int,
    targets: np.ndarray,
    train_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features a G-test associates with the positive class, and their log odds."""
    class_masks = (train_mask & targets, train_mask & ~targets)
    n_pos, n_neg = (mask.sum() for mask in class_masks)
    pos_doc_freq, neg_doc_freq = (
        np.bincount(matrix.columns[mask[matrix.rows]], minlength=n_features)
        for mask in class_masks
    )
    candidates = np.flatnonzero(
        (pos_doc_freq > 1) & (pos_doc_freq * n_neg > neg_doc_freq * n_pos)
    )
    pos = pos_doc_freq[candidates]
    neg = neg_doc_freq[candidates]

    def entropy(*counts: np.ndarray) -> np.ndarray:
        total = np.maximum(sum(counts), 1)
        return -sum(count * np.log(np.maximum(count, 1) / total) for count in counts)

    g_statistic = 2 * (
        entropy(n_pos, n_neg) - entropy(pos, neg) - entropy(n_pos - pos, n_neg - neg)
    )
    selected = np.flatnonzero(g_statistic >= MIN_G_STATISTIC)
    prior = 1 / max(train_mask.sum(), 1)
    return candidates[selected], np.log(
        (pos[selected] / n_pos + prior) / (neg[selected] / n_neg + prior)
    )


def fit_category_classifier(
    matrix: SparseFeatureMatrix,
    n_features: int,
    chain_scores: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
) -> CategoryClassifier:
    """Fit a logistic regression with Adam on the rows that have a positive sample weight.

    Each feature weight is its log odds times a learned factor. The L2 penalty shrinks the factors
    towards a shared value rather than zero, so that rare words of a category still contribute.
    """
    selected, log_odds = _select_features(matrix, n_features, targets, weights > 0)
    column_map = np.full(n_features, -1, np.int32)
    column_map[selected] = np.arange(len(selected))
    mask = column_map[matrix.columns] >= 0
    matrix = SparseFeatureMatrix(
        matrix.rows[mask], column_map[matrix.columns[mask]], matrix.values[mask]
    )
    scales = log_odds / TYPICAL_LOG_ODDS

    def build_model(params: np.ndarray) -> CategoryClassifier:
        bias, shared_factor, chain_weights, deltas = np.split(
            params, [1, 2, 2 + chain_scores.shape[1]]
        )
        return CategoryClassifier(
            (shared_factor + deltas) * scales, chain_weights, float(bias[0])
        )

    params = np.zeros(2 + chain_scores.shape[1] + len(selected))
    params[0] = np.log((weights @ targets + 0.5) / (weights @ ~targets + 1))
    penalties = np.r_[0, np.full(len(params) - 1, L2_PENALTY)]
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, TRAINING_STEPS + 1):
        errors = weights * (
            _predict_probabilities(build_model(params), matrix, chain_scores) - targets
        )
        delta_grad = (
            np.bincount(
                matrix.columns, errors[matrix.rows] * matrix.values, len(selected)
            )
            * scales
        )
        gradient = (
            np.r_[errors.sum(), delta_grad.sum(), errors @ chain_scores, delta_grad]
            + penalties * params
        )

        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * direction

    model = build_model(params)
    feature_weights = np.zeros(n_features)
    feature_weights[selected] = model.feature_weights
    return model._replace(feature_weights=feature_weights)


def predict_out_of_fold(
    matrix: SparseFeatureMatrix,
    n_features: int,
    chain_scores: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    folds: np.ndarray,
) -> np.ndarray:
    """Predict each row with a model whose feature selection and fit use only the other folds."""
    predictions = np.zeros(len(targets))
    for fold in np.unique(folds):
        model = fit_category_classifier(
            matrix, n_features, chain_scores, targets, weights * (folds != fold)
        )
        predictions[folds == fold] = _predict_probabilities(
            model, matrix, chain_scores
        )[folds == fold]
    return predictions


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    docs_per_label_set: int,
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Return a sample of (text, targets, weight, draw, doc_id), stratified by label combination.

    ``weight`` is the number of labelled documents a row represents, and ``draw`` is its text hash.
    """
    label_flags = [F.max(col(name).cast("boolean")).cast("int") for name in categories]
    doc_labels = (
        labels.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(array(*label_flags).alias("targets"))
        .filter(exists("targets", lambda target: target.isNotNull()))
    )
    # Each target is 0, 1 or null, so the number of categories bounds the size of this table.
    stratum_sizes = broadcast(
        doc_labels.groupBy("targets").agg(F.count("*").alias("n_labelled"))
    )
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    sampled_labels = (
        doc_labels.join(stratum_sizes, "targets")
        .filter(sample_key * col("n_labelled") < 2 * docs_per_label_set)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("targets").orderBy(sample_key))
        )
        .filter(col("rank") <= docs_per_label_set)
        .orderBy("rank", "doc_id")
        .limit(max_rows)
    )

    # The limit above bounds the broadcasts and window functions below, which exclude the text.
    path = scratch_dir(docs.sparkSession, "drawn_texts")
    texts = (
        docs.select("doc_id", "text")
        .filter(octet_length("text") <= max_bytes // 16)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text", "targets", "n_labelled")
        .agg(F.min("rank").alias("rank"), F.min("doc_id").alias("doc_id"))
        .withColumns({"draw": xxhash64("text"), "size": octet_length("text")})
    )
    texts.write.parquet(path)
    texts = docs.sparkSession.read.schema(texts.schema).parquet(path)

    cumulative_bytes = F.sum("size").over(Window.orderBy("rank", "doc_id", "draw"))
    n_sampled = F.count("*").over(Window.partitionBy("targets"))
    sample_weights = (
        texts.withColumn("bytes_so_far", cumulative_bytes)
        .filter(col("bytes_so_far") <= max_bytes)
        .select("draw", "doc_id", (col("n_labelled") / n_sampled).alias("weight"))
    )
    return texts.join(broadcast(sample_weights), ["draw", "doc_id"]).select(
        "text", "targets", "weight", "draw", "doc_id"
    )


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    docs_per_label_set: int = DOCUMENTS_PER_LABEL_SET,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ClassifierChain:
    """Fit one classifier for each of ``categories`` (0/1 columns of ``labels``), in order.

    The training sample is limited to ``docs_per_label_set`` documents per label combination,
    ``max_rows`` documents in total and ``max_bytes`` of untruncated text. Texts larger than
    ``max_bytes // 16`` are excluded. Documents are sampled by the hash of their ID, and ties at a
    limit are broken by the smaller ID. Duplicate texts count once.

    A null label means unknown for that category. If a document has several labels, the maximum is
    used. A category with no training examples, as with empty input, flags no documents.
    """
    sample = sample_training_data(
        docs, labels, categories, docs_per_label_set, max_rows, max_bytes
    ).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
    texts = sample["text"].combine_chunks()
    labels = np.array(sample["targets"].to_pylist(), float).reshape(
        len(sample), len(categories)
    )
    weights = sample["weight"].to_numpy() / max(
        pc.mean(sample["weight"]).as_py() or 1, 1
    )
    folds = sample["draw"].to_numpy() % NUM_FOLDS

    hashes = (
        pc.unique(_hash_features(texts[chunk_slice])[0])
        for chunk_slice in iter_chunk_slices(texts)
    )
    features = pc.unique(pa.chunked_array(hashes)).to_numpy()
    matrix = build_feature_matrix(texts, features)

    models, chain_scores = {}, np.zeros((len(sample), 0))
    for category, column in zip(categories, labels.T):
        targets = column > 0
        masked_weights = weights * ~np.isnan(column)
        oof_scores = predict_out_of_fold(
            matrix, len(features), chain_scores, targets, masked_weights, folds
        )
        models[category] = fit_category_classifier(
            matrix, len(features), chain_scores, targets, masked_weights
        )
        chain_scores = np.column_stack([chain_scores, oof_scores])

    is_used = np.any([model.feature_weights != 0 for model in models.values()], axis=0)
    models = {
        c: m._replace(feature_weights=m.feature_weights[is_used])
        for c, m in models.items()
    }
    return ClassifierChain(features[is_used], models)


def score_categories(
    docs: DataFrame, chain: ClassifierChain, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add a ``<category>_score`` probability and a boolean ``<category>`` flag for each category.

    Texts with no known features, including null and empty texts, get the chain's baseline score.
    Texts are never truncated. Rows are scored independently, so duplicate rows get the same scores.
    No rows are dropped, empty input gives empty output, and existing columns with the output names
    are overwritten.
    """

    @arrow_udf("array<double>")
    def predict_chain_udf(texts: pa.Array) -> pa.Array:
        matrix = build_feature_matrix(texts, chain.features)
        scores = np.zeros((len(texts), 0))
        for model in chain.links.values():
            scores = np.column_stack(
                [scores, _predict_probabilities(model, matrix, scores)]
            )
        return pa.array(list(scores), pa.list_(pa.float64()))

    probabilities = predict_chain_udf("text")
    output_columns = {}
    for index, category in enumerate(chain.links):
        output_columns[f"{category}_score"] = probabilities[index]
        output_columns[category] = probabilities[index] >= min_probability
    return docs.withColumns(output_columns)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each document's toxicity with a chain that scores spam first.

    Documents labelled ``quality == 0`` are treated as spam.
    """
    docs = spark.read.parquet(f"{input_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet").select(
        "doc_id", (col("quality") == 0).alias("spam"), "toxic"
    )

    chain = fit_classifier_chain(docs, labels, ["spam", "toxic"])
    return score_categories(docs, chain).select(
        "doc_id", "toxic", "toxic_score", "spam_score"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Score documents for categories of toxicity."
    )
    parser.add_argument(
        "input_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the scores")
    parser.add_argument(
        "--categories", nargs="+", default=["toxic"], help="label columns in order"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("score_categories").getOrCreate()
    docs = spark.read.parquet(f"{args.input_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    labels = spark.read.parquet(f"{args.input_dir}/labels.parquet")
    chain = fit_classifier_chain(docs, labels, args.categories)
    score_categories(docs, chain).drop("text").write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
