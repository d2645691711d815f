"""Score document quality with a ranking model learnt from pairwise preferences.

In the Bradley-Terry model (1952), a document with raw score a is preferred to one with raw score b
with probability ``sigmoid(a - b)``. Here the raw score is a linear function of the text features,
so the weights are fitted by logistic regression on the feature differences of each pair.

Pairs only define an ordering. The decision threshold is a quantile of the raw scores, and the
final score is the probability that a document is preferred to one exactly at the threshold.

Features are extracted from the full texts in one pass and reused for training, thresholding and
scoring.
"""

import argparse
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    exp,
    floor,
    lit,
    when,
    xxhash64,
    zip_with,
)

from cabinetry.llm.words import (
    iter_chunk_slices,
    decode,
    mix64,
    span_hashes,
    split_words,
    windows,
)
from cabinetry.sources.snapshots import scratch_dir
from cabinetry.sources.staging import StagedTable

# One feature per pattern: the fraction of a text's words, or of its lines, that match it.
WORD_PATTERNS = (
    r"^\PL*$",
    r"^\pP?\pL+\pP?$",
    r"^\PL*\p{Lu}{2,}\PL*$",
    r"^\p{Lu}\p{Ll}",
    r"\p{Ll}\p{Lu}",
    r"\pN",
    r"[\pP\pS]{2}",
    r"[.!?…。]$",
    r"^.{1,3}$",
    r"^.{20}",
    r"\x{FFFD}|\p{Cc}",
)
LINE_PATTERNS = (r"""[.!?…。]["'”»)]?\s*$""", r"^\s*[-*•]", r"^.{0,30}$")
# One feature per character: its relative frequency in the text.
COUNTED_CHARACTERS = string.punctuation.encode()
# One feature per n-gram size: the rate of word n-grams that duplicate an earlier one.
REPEAT_NGRAM_SIZES = (1, 2, 3, 8)

# Training sample limits: documents per label, and preference pairs.
DOCUMENTS_PER_LABEL = 5000
MAX_PAIRS = 50_000
PAIRS_PER_DOCUMENT = 10

L2_PENALTY = 0.003
NEWTON_STEPS = 30

# Quantiles are exact on a fixed grid of raw scores, which bounds the size of the histogram.
GRID_STEPS_PER_UNIT = 256
MAX_RAW_SCORE = 100


class Ranker(NamedTuple):
    """Linear ranking model that clips features to their training range before weighting them."""

    least: np.ndarray
    greatest: np.ndarray
    weights: np.ndarray
    bias: float


def _count_repeats(
    values: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count, for each text, the values that duplicate an earlier value in the same text."""
    shift = np.uint64(n_texts.bit_length())
    keys = np.sort(
        text_indices.astype(np.uint64) << (np.uint64(64) - shift)
        | mix64(values) >> shift
    )
    duplicate_text_indices = keys[1:][keys[1:] == keys[:-1]] >> (np.uint64(64) - shift)
    return np.bincount(duplicate_text_indices.astype(np.intp), minlength=n_texts)


def compute_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per text, and the word count of each text.

    Ratios are square-root transformed to separate small values from zero.
    """
    texts, n = pa.array(decode(texts), pa.large_string()), len(texts)

    def sum_by_text(
        text_indices: np.ndarray, values: np.ndarray | pa.Array | None = None
    ) -> np.ndarray:
        return np.bincount(
            text_indices, None if values is None else np.asarray(values), n
        )

    def matches(values: pa.Array, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(values, pattern).to_numpy(zero_copy_only=False)

    words = split_words(texts)
    n_words = np.diff(words.offsets)
    word_to_text = np.repeat(np.arange(n), n_words)
    inv_n_words = 1 / np.maximum(n_words, 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    ratios = [
        sum_by_text(word_to_text, matches(words.vocabulary, pattern)[words.ids])
        * inv_n_words
        for pattern in WORD_PATTERNS
    ]
    word_hashes = mix64(words.ids + 1)
    for size in REPEAT_NGRAM_SIZES:
        starts, ngram_to_text = windows(words.offsets, size)
        ngram_hashes = span_hashes(word_hashes, starts, starts + size)
        ratios.append(_count_repeats(ngram_hashes, ngram_to_text, n) * inv_n_words)

    line_lists = pc.split_pattern(texts, "\n")
    is_non_blank = matches(line_lists.flatten(), r"\S")
    lines = line_lists.flatten().filter(is_non_blank)
    line_to_text = pc.list_parent_indices(line_lists).to_numpy()[is_non_blank]
    inv_n_lines = 1 / np.maximum(sum_by_text(line_to_text), 1)
    ratios += [
        sum_by_text(line_to_text, matches(lines, pattern)) * inv_n_lines
        for pattern in LINE_PATTERNS
    ]
    line_ids = lines.dictionary_encode().indices.to_numpy()
    ratios.append(_count_repeats(line_ids, line_to_text, n) * inv_n_lines)

    _, offsets, text_bytes = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, n + 1)
    text_bytes = np.frombuffer(text_bytes or b"", np.uint8, offsets[-1])
    byte_to_feature = np.full(256, -1)
    byte_to_feature[list(COUNTED_CHARACTERS)] = range(len(COUNTED_CHARACTERS))
    positions = np.flatnonzero((byte_to_feature >= 0)[text_bytes])
    flat_indices = (
        byte_to_feature[text_bytes[positions]] * n
        + np.searchsorted(offsets, positions, "right")
        - 1
    )
    counts = np.bincount(flat_indices, minlength=len(COUNTED_CHARACTERS) * n).reshape(
        -1, n
    )
    ratios += list(counts / np.maximum(np.diff(offsets), 1))

    length_features = [
        n_words,
        sum_by_text(word_to_text, word_lengths) * inv_n_words,
        n_words * inv_n_lines,
    ]
    return np.vstack([np.sqrt(ratios), np.log1p(length_features)]).T, n_words


def with_text_features(docs_df: DataFrame) -> DataFrame:
    """Add the ``statistics`` feature array, which is null for texts without words."""

    def featurize_chunk(texts: pa.Array) -> pa.Array:
        features, n_words = compute_text_features(texts)
        offsets = pa.array(np.arange(len(features) + 1) * features.shape[1], pa.int32())
        values = pa.array(features.ravel().astype(np.float32))
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(n_words == 0))

    @arrow_udf("array<float>")
    def featurize_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [featurize_chunk(texts[chunk]) for chunk in iter_chunk_slices(texts, 2**21)]
        )

    return docs_df.withColumn("statistics", featurize_texts("text"))


def join_quality_labels(features_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Join features to ``quality`` labels, returning doc_id, statistics and ``is_good``.

    Rows are deduplicated by doc_id, keeping the lowest label and the minimum feature array.
    """
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        (F.min("quality").cast("int") > 0).alias("is_good")
    )
    return (
        features_df.filter(col("statistics").isNotNull())
        .join(doc_labels_df.dropna().hint("rebalance"), "doc_id")
        .groupBy("doc_id", "is_good")
        .agg(F.min("statistics").alias("statistics"))
    )


def sample_preference_pairs(
    labelled_df: DataFrame, max_per_label: int = DOCUMENTS_PER_LABEL
) -> DataFrame:
    """Build (better_id, worse_id) pairs from up to ``max_per_label`` good and bad documents each.

    Documents are sampled by hash. Each one in the majority class is paired with a few from the
    minority class, which avoids a full cross join.
    """

    def sample_ids(is_good: bool) -> np.ndarray:
        ids_df = labelled_df.filter(col("is_good") == is_good).select(
            col("doc_id").cast("long")
        )
        return (
            ids_df.orderBy(xxhash64("doc_id"), "doc_id")
            .limit(max_per_label)
            .toArrow()[0]
            .to_numpy()
        )

    good_ids = sample_ids(True)
    bad_ids = sample_ids(False)
    n_majority = max(len(good_ids), len(bad_ids))
    n_minority = min(len(good_ids), len(bad_ids))
    majority_idx, shifts = np.indices(
        (n_majority, min(PAIRS_PER_DOCUMENT, n_minority))
    ).reshape(2, -1)
    minority_idx = (majority_idx + shifts) % max(n_minority, 1)
    good_idx, bad_idx = (
        (majority_idx, minority_idx)
        if len(good_ids) == n_majority
        else (minority_idx, majority_idx)
    )
    pairs = pa.table({"better_id": good_ids[good_idx], "worse_id": bad_ids[bad_idx]})
    return labelled_df.sparkSession.createDataFrame(pairs)


def fit_weights(differences: np.ndarray, penalty: float = L2_PENALTY) -> np.ndarray:
    """Minimise the L2-regularised mean of ``log(1 + exp(-difference @ w))`` by Newton's method."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).mean()
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(NEWTON_STEPS):
        error_probs = 0.5 - np.tanh(differences @ weights / 2) / 2
        gradient = penalty * weights - error_probs @ differences / len(differences)
        hessian = (
            (differences.T * (error_probs * (1 - error_probs)))
            @ differences
            / len(differences)
        )
        step = np.linalg.solve(hessian + penalty * np.eye(len(weights)), gradient)
        if np.abs(step).max() < 1e-8:
            break
        weights = min((weights - step / 2**halvings for halvings in range(6)), key=loss)
    return weights


def fit_ranker(
    features_df: DataFrame, pairs_df: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker | None:
    """Fit a ranker on up to ``max_pairs`` (better_id, worse_id) pairs, sampled by hash.

    ``features_df`` has doc_id and the column added by `with_text_features`. Pairs are deduplicated,
    and those with a null id, an unknown document or a text without words are dropped. Returns None
    if no pairs remain.
    """
    pair_cols = ["better_id", "worse_id"]
    sampled_pairs = (
        pairs_df.select(*pair_cols)
        .dropna()
        .distinct()
        .orderBy(xxhash64(*pair_cols), *pair_cols)
    )
    sampled_pairs = sampled_pairs.limit(max_pairs).toArrow()
    ids = pa.table(
        {"doc_id": np.union1d(*(sampled_pairs[name].to_numpy() for name in pair_cols))}
    )
    sample = (
        features_df.filter(col("statistics").isNotNull())
        .join(
            broadcast(features_df.sparkSession.createDataFrame(ids)),
            "doc_id",
            "left_semi",
        )
        .groupBy("doc_id")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    known_ids = sample["doc_id"].combine_chunks()
    indices = pa.table(
        {
            name: pc.index_in(sampled_pairs[name], value_set=known_ids)
            for name in pair_cols
        }
    ).drop_null()
    if not len(indices):
        return None

    features = np.stack(sample["statistics"].to_numpy()).astype(np.float64)
    # Floor the standard deviation so that scaling does not amplify near-constant features.
    scales = np.maximum(features.std(axis=0), 0.05)
    differences = (
        features[indices["better_id"].to_numpy()]
        - features[indices["worse_id"].to_numpy()]
    )
    weights = fit_weights(differences / scales) / scales
    bias = -float(features.mean(axis=0) @ weights)
    return Ranker(features.min(axis=0), features.max(axis=0), weights, bias)


def compute_raw_score(ranker: Ranker | None) -> Column:
    """Return the raw score of ``statistics``: null for texts without words, 0 without a ranker."""
    if ranker is None:
        return when(col("statistics").isNotNull(), 0.0)
    terms = zip_with(
        "statistics",
        arrays_zip(*(lit(column.tolist()) for column in ranker[:3])),
        lambda value, params: F.least(
            F.greatest(value.cast("double"), params["0"]), params["1"]
        )
        * params["2"],
    )
    return aggregate(terms, lit(ranker.bias), lambda acc, term: acc + term)


def compute_raw_score_quantile(
    features_df: DataFrame, ranker: Ranker | None, quantile: float
) -> float:
    """Return the given quantile of the raw scores, ignoring texts without words.

    The result is the midpoint between the scores on either side of the quantile. Tied scores are
    never split: they all fall on the side that best approximates the quantile.
    """
    clipped_score = F.least(
        F.greatest(compute_raw_score(ranker), lit(-MAX_RAW_SCORE)), lit(MAX_RAW_SCORE)
    )
    histogram = (
        features_df.filter(col("statistics").isNotNull())
        .groupBy(floor(clipped_score * GRID_STEPS_PER_UNIT).alias("step"))
        .count()
        .toArrow()
        .sort_by("step")
    )
    bins = histogram["step"].to_numpy()
    cum_counts = np.r_[0, np.cumsum(histogram["count"].to_numpy())]
    if not len(bins):
        return 0.0
    thresholds = np.r_[bins[0] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1] + 2]
    return float(
        thresholds[np.abs(cum_counts - quantile * cum_counts[-1]).argmin()]
        / GRID_STEPS_PER_UNIT
    )


def score_quality(
    features_df: DataFrame, ranker: Ranker | None, threshold: float
) -> DataFrame:
    """Add ``score``, between 0 and 1, and ``predicted``, which is 1 when the score is >= 0.5."""
    score = coalesce(1 / (1 + exp(threshold - compute_raw_score(ranker))), lit(0.0))
    return features_df.withColumn("score", score).withColumn(
        "predicted", (col("score") >= 0.5).cast("int")
    )


def classify_quality(
    docs_df: DataFrame,
    labels_df: DataFrame,
    keep_fraction: float | None = None,
    max_per_label: int = DOCUMENTS_PER_LABEL,
) -> DataFrame:
    """Train on (doc_id, quality) labels and return doc_id, score and predicted for every document.

    The ranker is fitted on at most ``max_per_label`` documents per label. By default, the threshold
    is calibrated so that the rejection rate over all labelled documents matches the fraction
    labelled bad. If ``keep_fraction`` is set, it keeps that fraction of the whole corpus instead.
    Scores depend only on the text, which is never truncated.

    Null texts and texts without words score 0 and are excluded from training. Every input row is
    returned, and identical texts get identical scores. Training ignores null labels and ids and
    counts duplicate rows once. If the labels have only one class, all texts with words get that
    class; with no labels they get 1. Other columns are not read, and empty input produces no rows.
    """
    spark = docs_df.sparkSession
    work_dir = scratch_dir(docs_df.sparkSession, "quality_ranking")
    features_df = with_text_features(docs_df).select("doc_id", "statistics")
    features_df.write.parquet(f"{work_dir}/statistics")
    features_df = spark.read.schema(features_df.schema).parquet(
        f"{work_dir}/statistics"
    )
    labelled_df = join_quality_labels(features_df, labels_df)
    labelled_df.write.parquet(f"{work_dir}/labelled")
    labelled_df = spark.read.schema(labelled_df.schema).parquet(f"{work_dir}/labelled")

    ranker = fit_ranker(
        labelled_df,
        sample_preference_pairs(labelled_df, max_per_label),
        max_per_label * PAIRS_PER_DOCUMENT,
    )
    if keep_fraction is None:
        bad_fraction = labelled_df.agg(avg((~col("is_good")).cast("int"))).first()[0]
        threshold = compute_raw_score_quantile(labelled_df, ranker, bad_fraction or 0.0)
    else:
        threshold = compute_raw_score_quantile(features_df, ranker, 1 - keep_fraction)
    return score_quality(features_df, ranker, threshold).drop("statistics")


def rank_by_preferences(
    docs_df: DataFrame,
    preferences_df: DataFrame,
    keep_fraction: float,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Train on raters' (better_id, worse_id) pairs and return doc_id, score and predicted.

    Up to ``max_pairs`` pairs are used, as described in `fit_ranker`. Pairs do not define a decision
    threshold, so the top ``keep_fraction`` of texts with words is predicted 1, as closely as ties
    allow. With no valid pairs, all texts with words get the same score. Null texts, duplicates and
    other edge cases are handled as in `classify_quality`.
    """
    if not 0 <= keep_fraction <= 1:
        raise ValueError("The share to keep must lie within 0 to 1")
    features_df = with_text_features(docs_df).select("doc_id", "statistics")
    features_df = StagedTable(
        features_df, scratch_dir(docs_df.sparkSession, "quality_ranking")
    ).rows

    ranker = fit_ranker(features_df, preferences_df, max_pairs)
    threshold = compute_raw_score_quantile(features_df, ranker, 1 - keep_fraction)
    return score_quality(features_df, ranker, threshold).drop("statistics")


def is_held_out() -> Column:
    """Flag the third of the documents that is held out from training to evaluate accuracy."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(True))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train on the labels of two thirds of the documents and score every document."""
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet").filter(~is_held_out())

    return classify_quality(docs_df, labels_df).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Score documents for quality.")
    parser.add_argument(
        "input_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the scores")
    parser.add_argument(
        "--keep-share", type=float, help="keep the best so many of the corpus"
    )
    parser.add_argument(
        "--preferences", help="table of better_id and worse_id, in place of labels"
    )
    args = parser.parse_args(argv)
    if args.preferences and args.keep_share is None:
        parser.error("--preferences needs --keep-share")

    spark = SparkSession.builder.appName("quality_scores").getOrCreate()
    docs_df = spark.read.parquet(f"{args.input_dir}/documents.parquet")
    if args.preferences:
        preferences_df = spark.read.parquet(args.preferences)
        scores_df = rank_by_preferences(docs_df, preferences_df, args.keep_share)
    else:
        labels_df = spark.read.parquet(f"{args.input_dir}/labels.parquet")
        scores_df = classify_quality(docs_df, labels_df, args.keep_share)
    scores_df.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
