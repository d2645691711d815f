import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from cabinetry.operators import equivalent_sql, imports
from tests.brute_force import group_by
from tests.support import assert_rows_equal, write_rows


@pytest.mark.parametrize(
    "job",
    [
        imports.hourly_import_speed,
        imports.import_speed_trend,
        imports.import_runs,
        imports.peak_import_rate,
    ],
)
def test_import_reports_match_equivalent_sql(spark, dataset, job):
    statement = getattr(equivalent_sql, job.__name__.upper())
    assert_rows_equal(job(spark, dataset.dir), dataset.sql(statement))


def test_approx_gap_quantiles_are_observed_values_within_rank_tolerance(spark, dataset):
    timestamped_docs = [doc for doc in dataset["cabinet_docs"] if doc.stored_at]
    gaps = {
        cabinet: sorted(
            (later - earlier) // timedelta(milliseconds=1)
            for earlier, later in pairwise(sorted(doc.stored_at for doc in docs))
        )
        for cabinet, docs in group_by(
            timestamped_docs, lambda doc: doc.cabinet_id
        ).items()
    }
    rows = imports.approx_import_gaps(spark, dataset.dir).collect()

    assert_rows_equal(
        [row[:2] for row in rows],
        [(key, len(values)) for key, values in gaps.items() if values],
    )
    for cabinet, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for percentile, estimate in zip((50, 90, 99), estimates):
            min_rank = max(1, (percentile - 1) * count // 100)
            assert (
                estimate
                in gaps[cabinet][
                    min_rank - 1 : math.ceil((percentile + 1) * count / 100)
                ]
            )


def test_cli_filters_by_start_time_and_groups_by_local_hour(spark, tmp_path):
    times = [(3, 3, 0, 0), (2, 3, 59, 59), (2, 4, 0, 0), (2, 4, 59, 59)]
    docs = [(doc_id, 7, datetime(2024, 1, *time)) for doc_id, time in enumerate(times)]
    write_rows(tmp_path / "scans.parquet", "cabinet_docs", docs)

    options = [
        "--table",
        "scans",
        "--since",
        "2024-01-02 04:00",
        "--offset-hours",
        "-4",
    ]
    imports.main(["hourly_import_speed", str(tmp_path), f"{tmp_path}/out", *options])

    assert [
        tuple(row.values()) for row in pq.read_table(tmp_path / "out").to_pylist()
    ] == [
        (7, date(2024, 1, 2), 0, 2, Decimal("0.000555")),
        (7, date(2024, 1, 2), 23, 1, Decimal("0.000277")),
    ]
