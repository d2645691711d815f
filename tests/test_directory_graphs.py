import random
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import col

from cabinetry.operators import directory_graphs, equivalent_sql
from cabinetry.sources.staging import StagedTable
from tests import brute_force
from tests.brute_force import fold, group_by
from tests.support import (
    assert_rows_equal,
    make_link_row,
    make_rename_xml,
    write_tables,
)


def group_renames_by_new_name(data):
    renames = [(ts, fold(old), fold(new)) for ts, old, new in brute_force.renames(data)]
    return group_by(
        [r for r in renames if r[1] not in (None, r[2])], lambda rename: rename[2]
    )


def closure(data):
    renames = group_renames_by_new_name(data)
    for user in data["user_accounts"]:
        visited = frontier = {fold(user.user_name)}
        hops = 0
        while frontier:
            frontier = {
                old for name in frontier for _, old, _ in renames[name]
            } - visited
            visited, hops = visited | frontier, hops + 1
            yield from ((user.uid, name, hops) for name in frontier)


def timeline(data):
    renames = group_renames_by_new_name(data)
    for user in data["user_accounts"]:
        name, valid_to, steps_back = fold(user.user_name), None, 0
        while name is not None:
            prior_renames = [
                r for r in renames[name] if r[0] and (not valid_to or r[0] < valid_to)
            ]
            valid_from = brute_force.greatest(ts for ts, _, _ in prior_renames)
            yield user.uid, steps_back, name, valid_from, valid_to
            name = brute_force.least(
                old for ts, old, _ in prior_renames if ts == valid_from
            )
            valid_to, steps_back = valid_from, steps_back + 1


RENAME_JOBS = [
    (directory_graphs.rename_chain_closure, closure),
    (directory_graphs.user_name_timeline, timeline),
]


@pytest.mark.parametrize("job, expected", RENAME_JOBS)
def test_rename_chains(spark, dataset, job, expected):
    assert_rows_equal(job(spark, dataset.dir), expected(dataset))


@pytest.mark.parametrize("job, expected", RENAME_JOBS)
def test_rename_jobs_handle_long_chains_cycles_and_hubs(spark, tmp_path, job, expected):
    renames = [(f"chain{n}", f"chain{n + 1}") for n in range(500)]
    renames += [(f"ring{n % 7}", f"ring{(n + 1) % 7}") for n in range(30)]
    renames += [
        pair
        for n in range(100)
        for pair in (("hub", f"spoke{n}"), (f"spoke{n}", "hub"))
    ]
    data = write_tables(
        tmp_path,
        user_accounts=[(1, None, "chain500"), (2, None, "ring2"), (3, None, "hub")],
        audit_log=[
            (
                n,
                2,
                1,
                new,
                None,
                datetime(2026, 1, 1) + timedelta(minutes=n),
                make_rename_xml(old, new),
            )
            for n, (old, new) in enumerate(renames)
        ],
    )
    assert_rows_equal(job(spark, data.dir), expected(data))


def test_branching_chain_writes_each_name_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(directory_graphs, "scratch_dir", lambda *_: f"{tmp_path}/work")
    renames = [
        (f"{prefix}{n}", f"chain{n + 1}")
        for n in range(16)
        for prefix in ("chain", "fork")
    ]
    data = write_tables(
        tmp_path,
        user_accounts=[(1, None, "chain16")],
        audit_log=[
            (n, 2, 1, "", None, None, make_rename_xml(*pair))
            for n, pair in enumerate(renames)
        ],
    )
    assert_rows_equal(
        directory_graphs.rename_chain_closure(spark, data.dir), closure(data)
    )
    assert spark.read.parquet(f"{tmp_path}/work/reached").count() == len(renames)


def test_simultaneous_renames_from_same_name_yield_one_interval(spark, tmp_path):
    renames = [(1, "first", "second"), (2, "second", "ann"), (2, "second", "bob")]
    data = write_tables(
        tmp_path,
        user_accounts=[(1, None, "ann"), (2, None, "bob")],
        audit_log=[
            (n, 2, 1, new, None, datetime(2026, 1, day), make_rename_xml(old, new))
            for n, (day, old, new) in enumerate(renames)
        ],
    )
    assert_rows_equal(
        directory_graphs.user_name_timeline(spark, data.dir), timeline(data)
    )


@pytest.mark.parametrize(
    "job",
    [directory_graphs.duplicate_account_clusters, directory_graphs.similar_groups],
)
def test_duplicate_detection_matches_equivalent_sql(spark, dataset, job):
    statement = getattr(equivalent_sql, job.__name__.upper())
    assert_rows_equal(job(spark, dataset.dir), dataset.sql(statement))


def test_connected_components_converges_quickly_on_long_shuffled_path(spark, tmp_path):
    nodes = random.Random(1).sample(range(1000), 1000)
    path_edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    edges_df = spark.createDataFrame(path_edges, "high bigint, low bigint")

    components_df = directory_graphs.connected_components(edges_df, str(tmp_path))

    assert_rows_equal(components_df, [(node, 0) for node in range(1, 1000)])
    assert len(list(tmp_path.iterdir())) <= 15
    assert sum(any(folder.iterdir()) for folder in tmp_path.iterdir()) == 1


def test_shuffle_loss_does_not_require_dropped_staged_tables(
    spark, tmp_path, monkeypatch
):
    original_drop = StagedTable.drop
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def drop_and_clear_shuffle_outputs(table):
        original_drop(table)
        tracker.removeOutputsOnExecutor("driver")

    monkeypatch.setattr(StagedTable, "drop", drop_and_clear_shuffle_outputs)
    edges_df = spark.range(40).select(
        (col("id") + 1).alias("high"), col("id").alias("low")
    )
    components_df = directory_graphs.connected_components(
        edges_df.distinct(), str(tmp_path)
    )
    assert_rows_equal(components_df, [(node, 0) for node in range(1, 41)])


def test_staged_table_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "theirs").write_text("kept")
    with pytest.raises(Exception, match="already exists"):
        StagedTable(spark.range(1), str(tmp_path))
    assert (tmp_path / "theirs").read_text() == "kept"


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_groups_finds_all_pairs_meeting_threshold(
    spark, tmp_path, monkeypatch, percent
):
    monkeypatch.setattr(directory_graphs, "GROUPS_PER_SALT", 10)
    rng = random.Random(percent)
    uid_ranges = [
        range(start, start + size)
        for start, size in ((0, 5), (3, 10), (10, 40), (0, 200))
    ]
    members = {
        gid: {uid for uid in rng.choice(uid_ranges) if rng.random() < 0.85} | {0}
        for gid in range(120)
    }
    data = write_tables(
        tmp_path,
        user_accounts=[(uid,) for uid in range(200)],
        group_defs=[(gid,) for gid in members],
        link_rows=[
            make_link_row("DWUserToGroup", gid=gid, uid=u)
            for gid in members
            for u in members[gid]
        ],
    )
    expected = [
        (gid_a, gid_b, len(a), len(b), len(a & b), len(a & b) / len(a | b))
        for (gid_a, a), (gid_b, b) in combinations(members.items(), 2)
        if 100 * len(a & b) >= percent * len(a | b)
    ]
    assert expected
    assert_rows_equal(
        directory_graphs.similar_groups(spark, data.dir, percent / 100), expected
    )
