import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cabinetry.operators import equivalent_sql, key_search
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    "job",
    [
        key_search.find_uid,
        key_search.uid_column_inventory,
        key_search.uid_search_candidates,
        key_search.purge_leftovers,
    ],
)
def test_searches_match_equivalent_sql(spark, dataset, job):
    statement = getattr(equivalent_sql, job.__name__.upper())
    assert_rows_equal(job(spark, dataset.dir), dataset.sql(statement))


def test_cli_output_includes_candidates_with_no_matches(spark, awkward, tmp_path):
    key_search.main(["find_uid", awkward.dir, f"{tmp_path}/out", "--uid", "999"])

    candidates = awkward.sql(equivalent_sql.UID_SEARCH_CANDIDATES)
    assert candidates
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), [(*row[:3], 0) for row in candidates]
    )


def test_search_by_schema(spark, dataset):
    tables_by_key = {
        ("UID", 4): ["user_accounts", "link_rows", "system_rows"],
        ("SITE_ID", 1): ["system_rows", "system_settings", "task_queue", "server_log"],
    }
    expected = [
        (
            column,
            table,
            value,
            sum(row[column.lower()] == value for row in dataset[table]),
        )
        for (column, value), tables in tables_by_key.items()
        for table in tables
    ]
    assert_rows_equal(key_search.search_key_by_schema(spark, dataset.dir), expected)


def test_only_top_level_integer_columns_are_searched(spark, tmp_path):
    tables = {
        "narrow": pa.table({"Key": pa.array([4, 4, None], pa.int8())}),
        "text": pa.table({"key": ["4"]}),
        "nested": pa.table({"outer": [{"key": 4}]}),
    }
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    def search(column, value):
        return key_search.search_key_by_schema(
            spark, str(tmp_path), [*tables], [(column, value)]
        )

    assert_rows_equal(search("KEY", 4), [("KEY", "narrow", 4, 2)])
    assert_rows_equal(search("KEY", 2**40), [("KEY", "narrow", 2**40, 0)])
    assert_rows_equal(search("other", 4), [])
