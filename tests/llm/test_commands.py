"""Smoke tests for each corpus job's CLI entry point, using input that contains invalid UTF-8."""

import importlib

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.llm.corpus import documents, generate_prose
from tests.llm.test_chats import MESSAGES_SCHEMA
from tests.llm.test_decontamination import BENCHMARK_SCHEMA
from tests.llm.test_hard_negatives import EMBEDDINGS_SCHEMA
from tests.llm.test_packing import TOKENIZER_PATH

# Output row count per module for three input documents: two duplicates and one benchmark leak.
EXPECTED_ROW_COUNTS = {
    "language": 3,
    "quality": 3,
    "toxicity": 3,
    "near_duplicates": 2,
    "substrings": 3,
    "decontamination": 2,
    "secret_scan": 3,
    "licenses": 3,
    "chats": 1,
    "packing": 3,
    "manifest": 3,
    "ranking": 3,
    "hard_negatives": 1,
}


@pytest.fixture(scope="module")
def input_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    # The invalid bytes and the chat message are synthetic test data.
    corrupted_text = concat(col("text").cast("binary"), lit(b" \xff\xc3 end")).cast(
        "string"
    )
    docs_df = documents(
        spark, [generate_prose(1, 40), generate_prose(1, 40), generate_prose(2, 40)]
    )
    vectors = [(0, [1.0], 0), (1, [1.0], 0), (2, [0.5], 1)]
    tables = {
        "documents": docs_df.withColumn("text", corrupted_text),
        "labels": spark.createDataFrame(
            [(0, 1, 0)], "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, generate_prose(2, 40))], BENCHMARK_SCHEMA
        ),
        "embeddings": spark.createDataFrame(vectors, EMBEDDINGS_SCHEMA),
        "conversations": spark.createDataFrame(
            [(1, 0, "user", "Hello.")], MESSAGES_SCHEMA
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_cli_writes_expected_row_count(spark, input_dir, tmp_path, name):
    options = ["--tokenizer", TOKENIZER_PATH] if name == "packing" else []
    importlib.import_module(f"cabinetry.llm.{name}").main(
        [input_dir, f"{tmp_path}/out", *options]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == EXPECTED_ROW_COUNTS[name]
