"""Prepare a corpus for training: filter it, clean it and pack it into sequences.

Each stage takes a Spark session, the previous stage's output and the input directory. Its result
is materialized as Parquet before the next stage reads it, so losing an executor never causes more
than one stage to be recomputed.

All stages process texts of any length without truncation, return empty output for empty input, and
drop columns outside the document schema, whatever their names. A null source or n_chars is passed
through. Each stage documents how it handles null ids and texts, duplicate rows and ties.
"""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, size, when

from cabinetry.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    secret_scan,
)
from cabinetry.sources.snapshots import scratch_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by language identification, including null, empty and letterless texts.

    A null ``lang`` is filled with the predicted language, and ties between languages are rejected.
    Rows are classified by text alone, so duplicate rows and null ids get no special treatment.
    """
    model = language.fit_language_model(docs.filter(~language.is_held_out()))
    return (
        language.identify_languages(docs.select(*DOCUMENT_COLUMNS), model)
        .filter(~col("rejected"))
        .withColumn("lang", coalesce("lang", "lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest ``doc_id``.

    Null and empty texts count as duplicates of each other. Distinct texts that share an id are all
    kept if any one is. Rows with a null id belong to no cluster and are deduplicated by exact text.
    """
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item; null texts never match.

    Each row is checked by its own text, even if its id is null or not unique, so duplicate rows are
    kept or dropped together. The threshold is inclusive, and an empty benchmark drops nothing.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontamination.drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, merging overlapping matches into one.

    All rows are kept, including duplicates and those with a null id. Rows without credentials,
    including null and empty texts, are unchanged.
    """
    model = secret_scan.fit_secret_model(docs, secret_scan.public_credentials(spark))
    scanned_docs = secret_scan.scan_secrets(docs, model)
    redacted_length = when(size("secret_spans") > 0, length("redacted_text"))
    return scanned_docs.withColumns(
        {
            "text": col("redacted_text"),
            "n_chars": redacted_length.otherwise(col("n_chars")),
        }
    ).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, returning segments with their token ids and CRC-32 checksum.

    A null or empty text yields only the EOS token, and duplicate rows are each packed. Null ids
    sort first, and texts that share an id are ordered by hash.
    """
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    segments = packing.pack_documents(docs, tokenizer_path)
    return segments.withColumn("ids_crc32", crc32("token_bytes"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Columns outside the document schema are dropped, and empty input produces empty output.
    """
    work_dir = scratch_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, clean and pack a corpus for training."
    )
    parser.add_argument(
        "input_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("corpus_pipeline").getOrCreate()
    run(spark, args.input_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
