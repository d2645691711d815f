import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cabinetry.llm import decontamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_greedy_tiling(item, text, min_length):
    item, text, tiles = list(item), list(text), []
    while True:
        longest_match = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                size = 0
                while i + size < len(item) and text[j + size : j + size + 1] == [
                    item[i + size]
                ]:
                    size += 1
                longest_match = (
                    (i, j, size) if size > longest_match[2] else longest_match
                )
        i, j, size = longest_match
        if size < min_length:
            return tiles
        tiles.append(longest_match)
        item[i : i + size], text[j : j + size] = [object()] * size, [object()] * size


def expected_contamination(docs, items):
    def extract_words_and_ngrams(text):
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
        return words, set(zip(*(words[shift:] for shift in range(5))))

    items = [(item_id, *extract_words_and_ngrams(text)) for item_id, text in set(items)]
    for doc_id, text in docs:
        words, ngrams = extract_words_and_ngrams(text)
        for item_id, item_words, item_ngrams in items:
            if ngrams & item_ngrams:
                coverage = sum(
                    t[2] for t in reference_greedy_tiling(item_words, words, 5)
                ) / len(item_words)
                if coverage >= 0.5:
                    yield doc_id, item_id, coverage


@settings(max_examples=300, deadline=None)
@given(*[st.lists(st.integers(1, 2), max_size=45)] * 2, st.integers(1, 6))
def test_running_karp_rabin_matches_naive_greedy_tiling(item, text, min_length):
    tiles = decontamination.greedy_string_tiling(item, text, min_length)
    assert tiles == reference_greedy_tiling(item, text, min_length)


def test_report_matches_brute_force_on_sample(spark, sample):
    docs = [(doc.doc_id, doc.text) for doc in sample["documents"]]
    leaks = list(expected_contamination(docs, map(tuple, sample["benchmark"])))
    expected = []
    for doc_id, _ in docs:
        doc_leaks = sorted(
            (-coverage, item_id) for i, item_id, coverage in leaks if i == doc_id
        )
        coverage, item_id = doc_leaks[0] if doc_leaks else (0.0, None)
        expected.append((doc_id, bool(doc_leaks), len(doc_leaks), -coverage, item_id))
    assert leaks
    assert_rows_equal(decontamination.contamination_report(spark, sample.dir), expected)


def test_detects_reordered_passages_and_ignores_shared_instruction(spark):
    instruction = generate_prose(1, 12)
    parts = [generate_prose(10 + i, 8).replace(".", "") for i in range(4)]
    items = [(i, f"{instruction} {generate_prose(20 + i, 14)}") for i in range(1, 6)]
    items += [(0, " ".join(parts))] * 2 + [
        (6, None),
        (7, "word"),
        (None, generate_prose(30, 9)),
    ]
    items += [(8, f"{instruction} {generate_prose(31, 3)}")]
    reordered = (
        f"é {parts[3].upper()} filler, {parts[1]}\n{generate_prose(40, 30)} {parts[0]}!"
    )
    rows = [(100, reordered), (100, reordered), (101, parts[2]), (102, instruction)]
    rows += [
        (103, f"{parts[2]} " * 3),
        (None, generate_prose(30, 9)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, rows), "words", "item_id", "coverage"
    )
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)

    leaks = decontamination.find_leaks(docs_df, benchmark_df).collect()
    expected = [(100, 0, 0.75), (100, 0, 0.75), (102, 8, 0.8), (None, None, 1.0)]
    assert_rows_equal([leak[:3] for leak in leaks], expected)
    tiles = next(leak.tiles for leak in leaks if leak.doc_id == 100)
    assert [reordered[start:end] for start, end in tiles] == [
        parts[3].upper(),
        parts[1],
        parts[0],
    ]

    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert {row.doc_id for row in clean_df.collect()} == {
        101,
        103,
        *range(len(EDGE_CASE_TEXTS)),
    }


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark, tmp_path):
    item_text = generate_prose(1, 20)
    clean_text = generate_prose(2, 20)
    rows = [
        (1, item_text),
        (1, item_text),
        (1, clean_text),
        (1, None),
        (None, item_text),
        (None, clean_text),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows), "text_hash", "document")
    benchmark_df = spark.createDataFrame([(7, item_text)], BENCHMARK_SCHEMA)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert_rows_equal(
        clean_df.select("doc_id", "text"), [row for row in rows if row[1] != item_text]
    )
    assert_rows_equal(
        decontamination.contamination_report(spark, str(tmp_path)),
        [
            (i, True, 1, 1.0, 7) if text == item_text else (i, False, 0, 0.0, None)
            for i, text in rows
        ],
    )


def test_reports_offsets_of_each_item_when_document_contains_full_benchmark(spark):
    items = [(i, generate_prose(i, 40).rstrip(".")) for i in range(3000)]
    doc_text = "\n".join(text for _, text in reversed(items))
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)

    leaks = decontamination.find_leaks(
        documents(spark, [doc_text]), benchmark_df
    ).collect()
    assert {leak.coverage for leak in leaks} == {1.0}
    matched_items = [
        (leak.item_id, doc_text[start:end])
        for leak in leaks
        for start, end in leak.tiles
    ]
    assert sorted(matched_items) == items


def test_saturated_bitmap_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", 16)
    items = [(i, generate_prose(i, 20)) for i in range(3)]
    rows = [
        (i, f"{generate_prose(50 + i, 40)} {generate_prose(i % 5, 4 * i)}")
        for i in range(8)
    ]
    benchmark_df = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    leaks_df = decontamination.find_leaks(documents(spark, rows), benchmark_df)
    assert_rows_equal(
        leaks_df.drop("tiles", "text_hash"), expected_contamination(rows, items)
    )


def test_empty_inputs_return_no_leaks(spark):
    no_items_df = spark.createDataFrame([], BENCHMARK_SCHEMA)
    one_item_df = spark.createDataFrame([(1, generate_prose(1, 9))], BENCHMARK_SCHEMA)
    assert (
        decontamination.find_leaks(
            documents(spark, [generate_prose(1, 9)]), no_items_df
        ).collect()
        == []
    )
    assert decontamination.find_leaks(documents(spark, []), one_item_df).collect() == []
