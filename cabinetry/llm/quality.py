"""Filter documents with interpretable quality rules learnt from labels.

Text statistics are computed with column expressions. Two base rules reject texts that are too short
or too repetitive. For the rest, a *decision list* is learnt by sequential covering, as in IREP and
RIPPER (Cohen, 1995): grow a conjunction of thresholds that covers bad documents, prune it on
held-out rows, remove the covered rows, and repeat. The list compiles to a single ordered ``when``
expression, so no Python runs on the executors.
"""

import argparse
import operator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    when,
    xxhash64,
)

from cabinetry.sources.snapshots import scratch_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

# Maximum number of labelled documents used to learn the rules.
MAX_TRAINING_ROWS = 50_000
# Minimum number of bad documents a rule must cover, and its minimum precision on the pruning set.
MIN_SUPPORT = 3
MIN_RULE_PRECISION = 0.7

# Rule features as (numerator, denominator) statistics. A None denominator uses the raw count.
RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "upper_case_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "words": ("n_words", None),
}
COMPARISONS = {">": operator.gt, "<=": operator.le}


class Condition(NamedTuple):
    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:.4g}"


# A rule rejects the documents that meet all its conditions.
Rule = list[Condition]


def text_statistics(docs_df: DataFrame) -> DataFrame:
    """Compute statistics over each full text, splitting words on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    the words covered by trigrams that occur more than once in the text. A null text is treated as
    empty and gets zeros. Returns one row per input row, with ``doc_id``; other columns are not read.
    """
    text = coalesce("text", lit(""))
    n_words = F.size("words")
    n_trigrams = greatest(n_words - 2, lit(0))

    # Sorting makes duplicate trigrams adjacent, so each text takes O(n log n) and needs no shuffle.
    trigrams = arrays_zip(
        *(
            F.slice("words", shift + 1, n_trigrams).alias(name)
            for shift, name in enumerate("abc")
        ),
        F.slice(sequence(lit(0), n_words), 1, n_trigrams).alias("start"),
    )

    def is_duplicate(trigram: Column, index: Column) -> Column:
        prev_trigram = get("triples", index - 1)
        next_trigram = get("triples", index + 1)
        equals_prev, equals_next = (
            (trigram["c"] == other["c"])
            & (trigram["b"] == other["b"])
            & (trigram["a"] == other["a"])
            for other in (prev_trigram, next_trigram)
        )
        return equals_prev | equals_next

    repeat_starts = F.filter("triples", is_duplicate)["start"]
    repeat_positions = transform(
        repeat_starts, lambda start: sequence(start, start + 2)
    )
    counts = {
        "n_words": col("n_words"),
        "word_chars": col("word_chars"),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(array_distinct("lines")),
        "n_repeat_words": F.size(array_distinct(flatten(repeat_positions))),
        "n_lines": F.size("lines"),
        "n_upper": regexp_count("text", lit(r"\p{Lu}")),
        "n_digits": regexp_count("text", lit("[0-9]")),
    }
    return (
        docs_df.select("doc_id", text.alias("text"))
        .withColumn("words", regexp_extract_all("text", lit(r"\S+"), 0))
        .select(
            "doc_id",
            "text",
            n_words.alias("n_words"),
            length(array_join("words", "")).alias("word_chars"),
            F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S")).alias(
                "lines"
            ),
            sort_array(trigrams).alias("triples"),
        )
        .select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def build_feature_columns() -> dict[str, Column]:
    """Build the rule feature expressions from the columns of `text_statistics`."""
    return {
        name: col(numerator) / (greatest(denominator, lit(1)) if denominator else 1)
        for name, (numerator, denominator) in RATIO_FEATURES.items()
    }


def fails_base_rules() -> Column:
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (col("n_words") < MIN_WORDS) | is_repetitive


def _matches_rule(rule: Rule, features):
    """Evaluate whether all conditions hold, on a NumPy record array or on Spark columns."""
    predicates = (
        COMPARISONS[op](features[name], threshold) for name, op, threshold in rule
    )
    return reduce(operator.and_, predicates)


def _grow_rule(rows: np.ndarray) -> Rule:
    """Greedily add conditions by FOIL gain until only bad rows are covered or there is no gain."""
    rule = []
    while rows["is_bad"].any() and not rows["is_bad"].all():
        n_bad = rows["is_bad"].sum()
        best_gain = 1e-9
        best_condition = None
        for feature in RATIO_FEATURES:
            order = np.argsort(rows[feature], kind="stable")
            values = rows[feature][order]
            splits = np.flatnonzero(np.diff(values))
            n_below = splits + 1
            n_bad_below = np.cumsum(rows["is_bad"][order])[splits]
            coverage = {
                ">": (n_bad - n_bad_below, len(rows) - n_below),
                "<=": (n_bad_below, n_below),
            }
            for comparison, (n_bad_covered, n_covered) in coverage.items():
                gains = n_bad_covered * np.log2(
                    n_bad_covered.clip(min=1) / n_covered / (n_bad / len(rows))
                )
                if gains.max(initial=0) > best_gain:
                    split = splits[gains.argmax()]
                    threshold = float(values[split] + values[split + 1]) / 2
                    best_gain = gains.max()
                    best_condition = Condition(feature, comparison, threshold)
        if best_condition is None:
            break
        rule.append(best_condition)
        rows = rows[_matches_rule([best_condition], rows)]
    return rule


def _prune_rule(rule: Rule, rows: np.ndarray) -> Rule:
    """Return the shortest prefix of the rule with the best score on the held-out pruning rows."""

    def score_rule(conditions: Rule) -> float:
        return (
            rows["is_bad"][_matches_rule(conditions, rows)] - MIN_RULE_PRECISION
        ).sum()

    return max((rule[:size] for size in range(1, len(rule) + 1)), key=score_rule)


def learn_decision_list(rows: np.ndarray) -> list[Rule]:
    """Learn rules for ``is_bad`` by sequential covering, fitting each on the uncovered rows."""
    rules = []
    rows = rows[np.argsort(rows["is_bad"], kind="stable")]
    while rows["is_bad"].sum() >= MIN_SUPPORT:
        grow_set = np.delete(rows, np.s_[::3])
        prune_set = rows[::3]
        unpruned_rule = _grow_rule(grow_set)
        if not unpruned_rule:
            break
        rule = _prune_rule(unpruned_rule, prune_set)

        is_covered = _matches_rule(rule, rows)
        prune_labels = prune_set["is_bad"][_matches_rule(rule, prune_set)]
        is_precise = len(prune_labels) > 0 and prune_labels.mean() >= MIN_RULE_PRECISION
        if not is_precise or rows["is_bad"][is_covered].sum() < MIN_SUPPORT:
            break
        rules.append(rule)
        rows = rows[~is_covered]
    return rules


def fit_quality_rules(
    stats_df: DataFrame, labels_df: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> list[Rule]:
    """Learn rules from up to ``max_rows`` labelled documents that pass the base rules.

    ``labels_df`` has ``doc_id`` and ``quality``, where 0 means bad. Null labels are ignored, and a
    document with several labels is bad if any of them is. Duplicate documents count once. Ties
    between conditions go to the earlier feature and the lower threshold. Returns no rules unless
    there are both good and bad examples, so empty input produces none.
    """
    doc_labels_df = (
        labels_df.groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
        .dropna()
    )
    # Sample by hash first: with a limit alone, every partition sends that many rows to the driver.
    sample_key = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    sample_df = (
        stats_df.filter(~fails_base_rules())
        .join(doc_labels_df, "doc_id")
        .filter(sample_key * doc_labels_df.count() < max_rows)
        .distinct()
        .orderBy(sample_key, *stats_df.columns)
        .limit(max_rows)
        .select(*build_feature_columns().values(), "is_bad")
    )
    fields = [*((name, float) for name in RATIO_FEATURES), ("is_bad", bool)]
    return learn_decision_list(
        np.array([tuple(row) for row in sample_df.collect()], fields)
    )


def apply_quality_rules(stats_df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``failed_rule``, the first learnt rule that rejects a text.

    Learnt rules apply only to texts that pass the base rules. Existing columns with these names
    are overwritten.
    """
    failed_rule = when(fails_base_rules(), lit(None).cast("string"))
    for rule in rules:
        description = " and ".join(map(str, rule))
        failed_rule = failed_rule.when(
            _matches_rule(rule, build_feature_columns()), description
        )
    return stats_df.withColumns(
        {
            "base_failed": fails_base_rules(),
            "kept": ~fails_base_rules() & failed_rule.isNull(),
            "failed_rule": failed_rule,
        }
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's statistics, whether it is kept, and any learnt rule rejecting it."""
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")

    path = scratch_dir(spark, "text_statistics")
    text_statistics(docs_df).write.parquet(path)
    stats_df = spark.read.parquet(path)

    rules = fit_quality_rules(stats_df, labels_df)
    return apply_quality_rules(stats_df, rules).drop("n_lines", "n_upper", "n_digits")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Judge documents by learnt quality rules."
    )
    parser.add_argument(
        "input_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the verdicts")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("quality_verdicts").getOrCreate()
    quality_verdicts(spark, args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
