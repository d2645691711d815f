import struct
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    edited,
    generate_prose,
    add_conflicting_columns,
)
from tests.llm.test_packing import encode_text, in_order

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_pipeline_filters_redacts_and_packs_documents(spark, tmp_path):
    clean_rows = [(i, generate_prose(i, 120), "aa") for i in range(20)]
    clean_rows += [
        (i, generate_prose(i, 120, "sch ö eit ung ber ach"), "bb")
        for i in range(20, 40)
    ]
    clean_rows += [(40, generate_prose(40, 30_000), None)]
    item_text = generate_prose(100, 30)
    clean_text = generate_prose(101, 60)
    # The password is a dummy value.
    dirty_rows = [
        *[(50, None, "aa"), (51, "", None), (52, "12 34 ###", "bb")],
        *[
            clean_rows[0],
            (53, clean_rows[1][1], "aa"),
            (54, edited(clean_rows[2][1], 1, 1), "aa"),
        ],
        (55, f"{generate_prose(102, 80)} {item_text}", "aa"),
        (56, f"{clean_text} password=k4l0mine77", "aa"),
    ]
    rows = [(*row, None, len(row[1] or "")) for row in clean_rows + dirty_rows]
    docs_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "score", "kept", "start"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item_text)], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    tokens_by_doc = {}
    for segment in in_order(corpus_pipeline.run(spark, str(tmp_path))):
        token_ids = struct.unpack(f"<{segment.length}I", segment.token_bytes)
        tokens_by_doc.setdefault(segment.doc_id, []).extend(token_ids)
    expected = {doc_id: encode_text(text) for doc_id, text, _ in clean_rows}
    assert tokens_by_doc == expected | {
        56: encode_text(f"{clean_text} password=[REDACTED]")
    }


def test_stages_handle_empty_input_and_preserve_schema_until_packing(spark, tmp_path):
    spark.createDataFrame([], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = documents(spark, [])
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(
            spark, add_conflicting_columns(docs_df, "score"), str(tmp_path)
        )
        assert result_df.collect() == []
        assert result_df.dtypes == docs_df.dtypes or name == "packing"


# The password is a dummy value.
SECRET = "password=k4l0mine77"
ITEM = generate_prose(100, 30)
LONG = generate_prose(7, 300_000)
EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, generate_prose(3, 50)),
        (3, generate_prose(3, 50)),
        (3, generate_prose(4, 50)),
        (4, LONG),
    ],
    *[
        (None, generate_prose(5, 50)),
        (None, generate_prose(5, 50)),
        (None, ITEM),
        (5, f"{generate_prose(6, 50)} {SECRET}"),
    ],
]


def run_stage(spark, data_dir, stage_name):
    spark.createDataFrame([(1, ITEM), (2, None)], BENCHMARK_SCHEMA).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    docs_df = add_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "kept", "task", "text_hash"
    )
    return dict(corpus_pipeline.STAGES)[stage_name](spark, docs_df, str(data_dir))


@pytest.mark.parametrize(
    "name, gone",
    [
        ("language_id", [0, 1]),
        ("near_dedup", [1, 3, 7]),
        ("decontamination", [8]),
        ("secret_scan", []),
    ],
)
def test_each_filter_stage_handles_edge_case_rows(spark, tmp_path, name, gone):
    expected = [row for index, row in enumerate(EDGE_CASE_ROWS) if index not in gone]
    if name == "secret_scan":
        expected[-1] = (5, f"{generate_prose(6, 50)} password=[REDACTED]")
    actual = run_stage(spark, tmp_path, name).select("doc_id", "text").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_packing_stage_preserves_token_counts_of_edge_case_rows(spark, tmp_path):
    actual, expected = Counter(), Counter()
    for segment in run_stage(spark, tmp_path, "packing").collect():
        actual[segment.doc_id] += segment.length
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(encode_text(text))
    assert actual == expected
