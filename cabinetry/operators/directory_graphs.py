"""Graph algorithms for user directory cleanup: rename chains, duplicate accounts, similar groups.

The iterative jobs run to convergence, and traverse an unbranched chain of length n in O(log n)
iterations. Each iteration is materialized as a table under ``spark.checkpoint.dir``. This truncates
the lineage, tolerates executor loss, and gives the next iteration accurate size statistics for join
planning. Names are normalized by lowercasing them and trimming trailing spaces.

A ``rebalance`` hint marks a join side that is already grouped by the join key. Without it,
adaptive query execution (AQE) could not split the other side's skewed partitions.
"""

import argparse
import itertools
import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    lower,
    pmod,
    rtrim,
    sequence,
    struct,
    try_add,
    when,
    xxhash64,
)

from cabinetry.functions.timelines import with_running_max
from cabinetry.operators.access import parse_rename_events
from cabinetry.sources.inputs import Source, add_source_argument, read_table
from cabinetry.sources.snapshots import scratch_dir
from cabinetry.sources.staging import StagedTable
from cabinetry.sources.tables import is_system_table

MIN_SIMILARITY = 0.8

# Hash buckets (cells) per user frequency tier. Set prefixes are cut at bucket boundaries.
CELLS_PER_RARITY = 1024
# The candidate join on uid uses one salt value per this many of the user's groups.
GROUPS_PER_SALT = 1000
# Number of salt values, and so the maximum number of tasks, for pairing groups with equal members.
PAIR_SALTS = 64


def rename_chain_closure(spark: SparkSession, source: Source) -> DataFrame:
    """Return every user's former names, at any depth, with the minimum number of renames to each.

    Runs a breadth-first search from the current names. For names with a single predecessor, each
    iteration also adds shortcut edges of twice the previous length (pointer jumping), so long
    chains converge quickly. Names with multiple predecessors get no shortcuts, to avoid an edge
    explosion, so each branch on a chain costs one extra iteration. An iteration writes only new
    names and shorter paths, and looks up only the searches that are still active.
    """
    users_df = read_table(spark, source, "user_accounts")
    audit_df = read_table(spark, source, "audit_log")
    work_dir = scratch_dir(spark, "rename_chain_closure")

    start_names_df = users_df.select("uid", lower(rtrim("user_name")).alias("start"))
    (
        parse_rename_events(audit_df)
        .filter(col("old_key") != col("new_key"))
        .select(col("new_key").alias("name"), col("old_key").alias("former"))
        .distinct()
        .withColumn("length", lit(1))
        .write.parquet(f"{work_dir}/steps")
    )
    edges_df = spark.read.parquet(f"{work_dir}/steps")
    shortcuts_df = (
        edges_df.groupBy("name", "length")
        .agg(F.min("former").alias("former"), count("*").alias("predecessors"))
        .filter(col("predecessors") == 1)
    )
    frontier_df = (
        start_names_df.select("start")
        .distinct()
        .join(edges_df, col("start") == col("name"))
        .select("start", col("former").alias("name"), col("length").alias("hops"))
    )
    reader = spark.read.schema(frontier_df.schema)
    has_shortcuts = True

    for iteration in itertools.count():
        frontier_df.write.parquet(f"{work_dir}/reached/pass_no={iteration}")
        frontier_df = reader.parquet(f"{work_dir}/reached/pass_no={iteration}")
        visited_df = reader.parquet(f"{work_dir}/reached").drop("pass_no")
        if frontier_df.isEmpty():
            break

        if has_shortcuts:
            # In a cycle the length would double indefinitely; drop the shortcut once it overflows.
            (
                shortcuts_df.select("name", col("former").alias("via"))
                .join(shortcuts_df.withColumnRenamed("name", "via"), "via")
                .select("name", "former", try_add("length", "length").alias("length"))
                .filter(col("length").isNotNull() & (col("name") != col("former")))
                .write.parquet(f"{work_dir}/shortcuts_{iteration}")
            )
            shortcuts_df = spark.read.schema(edges_df.schema).parquet(
                f"{work_dir}/shortcuts_{iteration}"
            )
            edges_df = edges_df.unionByName(shortcuts_df)
            has_shortcuts = not shortcuts_df.isEmpty()

        candidate_paths_df = (
            frontier_df.join(edges_df, "name")
            .filter(col("former") != col("start"))
            .withColumn("via", try_add("hops", "length"))
            .select("start", col("former").alias("name"), "via")
        )
        active_starts_df = frontier_df.select("start").distinct().hint("rebalance")
        frontier_df = (
            visited_df.join(active_starts_df, "start", "left_semi")
            .unionByName(candidate_paths_df, allowMissingColumns=True)
            .groupBy("start", "name")
            .agg(F.min("hops").alias("known_hops"), F.min("via").alias("hops"))
            .filter(col("known_hops").isNull() | (col("hops") < col("known_hops")))
            .drop("known_hops")
        )

    shortest_paths_df = visited_df.groupBy(
        "start", col("name").alias("former_name")
    ).agg(F.min("hops").alias("hops"))
    return start_names_df.join(shortest_paths_df, "start").select(
        "uid", "former_name", "hops"
    )


def user_name_timeline(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's name history with validity intervals, traced back from the current name.

    An interval (the ``spell`` column) is identified by a name and its end time. The latest earlier
    rename to that name starts the interval and points to the previous one. Timestamps strictly
    decrease, so the pointers form acyclic chains, which are traversed by pointer jumping.
    """
    users_df = read_table(spark, source, "user_accounts")
    audit_df = read_table(spark, source, "audit_log")
    work_dir = scratch_dir(spark, "user_name_timeline")

    (
        parse_rename_events(audit_df.filter(col("logged_at").isNotNull()))
        .filter(col("old_key") != col("new_key"))
        .groupBy("new_key", "logged_at")
        .agg(F.min("old_key").alias("old_key"))
        .write.parquet(f"{work_dir}/renames")
    )
    renames_df = spark.read.parquet(f"{work_dir}/renames")
    ended_interval = struct(
        col("logged_at").alias("valid_to"), col("old_key").alias("name_key")
    )

    # As-of join: match each release of a name to the latest earlier assignment of that name.
    assigned_df = renames_df.select(
        col("new_key").alias("name"), "logged_at", ended_interval.alias("previous")
    )
    released_df = renames_df.select(
        col("old_key").alias("name"), "logged_at", ended_interval.alias("spell")
    ).distinct()
    name_events_df = assigned_df.unionByName(
        released_df, allowMissingColumns=True
    ).withColumn("is_taken", col("spell").isNull())
    (
        with_running_max(
            name_events_df, "name", ["logged_at", "is_taken"], ["previous"]
        )
        .filter(~col("is_taken") & col("previous").isNotNull())
        .select("spell", "previous")
        .write.parquet(f"{work_dir}/pointers")
    )
    pointers_df = spark.read.parquet(f"{work_dir}/pointers")

    start_names_df = users_df.filter(col("user_name").isNotNull()).select(
        "uid", lower(rtrim("user_name")).alias("start")
    )
    last_renames_df = renames_df.groupBy(col("new_key").alias("start")).agg(
        F.max(ended_interval).alias("spell")
    )
    seed_df = last_renames_df.join(
        start_names_df.select("start").distinct(), "start", "left_semi"
    )
    seed_df.withColumn("steps_back", lit(1)).write.parquet(f"{work_dir}/history")
    latest_df = history_df = spark.read.parquet(f"{work_dir}/history")

    jumps_df = pointers_df
    staged_jumps = None
    stride = 1
    while not jumps_df.isEmpty():
        ancestors_df = history_df.join(jumps_df, "spell").select(
            "start",
            col("previous").alias("spell"),
            (col("steps_back") + stride).alias("steps_back"),
        )
        ancestors_df.write.parquet(f"{work_dir}/history_{stride}")
        history_df = history_df.unionByName(
            spark.read.schema(ancestors_df.schema).parquet(
                f"{work_dir}/history_{stride}"
            )
        )
        next_jumps_df = jumps_df.withColumnRenamed("previous", "via").join(
            jumps_df.withColumnRenamed("spell", "via"), "via"
        )
        stale_table = staged_jumps
        staged_jumps = StagedTable(next_jumps_df.drop("via"), f"{work_dir}/{stride}")
        if stale_table:
            stale_table.drop()
        jumps_df, stride = staged_jumps.rows, 2 * stride

    current_names_df = start_names_df.join(latest_df, "start", "left").select(
        "uid",
        lit(0).alias("steps_back"),
        col("start").alias("name_key"),
        col("spell.valid_to").alias("valid_from"),
    )
    former_names_df = (
        history_df.join(pointers_df, "spell", "left")
        .join(start_names_df, "start")
        .select(
            "uid",
            "steps_back",
            "spell.name_key",
            col("previous.valid_to").alias("valid_from"),
            "spell.valid_to",
        )
    )
    return current_names_df.unionByName(former_names_df, allowMissingColumns=True)


def connected_components(edges_df: DataFrame, work_dir: str) -> DataFrame:
    """Reduce edges (high, low), where high > low, to edges to each component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step increases the edge count or collects adjacency lists.
    An iteration's staged tables are dropped once the next has written its edges, to bound storage.
    """
    bidirectional_edges = array(
        struct(col("high").alias("node"), col("low").alias("neighbour")),
        struct(col("low").alias("node"), col("high").alias("neighbour")),
    )
    stale_tables = []
    for iteration in itertools.count():
        iteration_dir = f"{work_dir}/pass_{iteration}"
        staged_edges = StagedTable(edges_df, f"{iteration_dir}/edges")
        edges_df = staged_edges.rows
        for table in stale_tables:
            table.drop()

        # A node has converged if it is a local minimum or a leaf. Only unconverged nodes are staged.
        unconverged_df = (
            edges_df.select(inline(bidirectional_edges))
            .groupBy("node")
            .agg(F.min("neighbour").alias("lowest"), count("*").alias("degree"))
            .filter((col("lowest") < col("node")) & (col("degree") > 1))
            .drop("degree")
        )
        staged_nodes = StagedTable(unconverged_df, f"{iteration_dir}/unsettled")
        unconverged_df = staged_nodes.rows
        stale_tables = [staged_edges, staged_nodes]
        if unconverged_df.isEmpty():
            break

        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        large_star_df = edges_df.join(
            unconverged_df, col("low") == col("node"), "left"
        ).select("high", coalesce("lowest", "low").alias("low"))
        # Small-star: connect each node and its smaller neighbours to their minimum.
        min_neighbours_df = large_star_df.groupBy("high").agg(
            F.min("low").alias("lowest")
        )
        edges_df = (
            large_star_df.join(min_neighbours_df.hint("rebalance"), "high")
            .select(explode(array("high", "low")).alias("node"), "lowest")
            .filter(col("node") != col("lowest"))
            .distinct()
            .toDF("high", "low")
        )
    return edges_df


def duplicate_account_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts that share a name, email or login, directly or transitively.

    ``keep_uid`` is the proposed canonical account: the cluster's smallest active uid.
    """
    users_df = read_table(spark, source, "user_accounts")

    names_df = (
        users_df.select(
            "uid", explode(array("user_name", "email", "shortname")).alias("name")
        )
        .select("uid", lower(rtrim("name")).alias("name_key"))
        .filter(col("name_key") != "")
    )
    # Link users who share a name only to its smallest uid, to avoid a quadratic number of edges.
    shared_names_df = (
        names_df.groupBy("name_key")
        .agg(F.min("uid").alias("low"), F.max("uid").alias("last_uid"))
        .filter(col("low") < col("last_uid"))
    )
    edges_df = (
        names_df.join(shared_names_df.hint("rebalance"), "name_key")
        .filter(col("uid") > col("low"))
        .select(col("uid").alias("high"), "low")
        .distinct()
    )

    components_df = connected_components(
        edges_df, scratch_dir(spark, "duplicate_account_clusters")
    )
    members_df = users_df.join(components_df, col("uid") == col("high"), "left").select(
        "uid", "active", coalesce("low", "uid").alias("cluster_uid")
    )
    clusters_df = members_df.groupBy("cluster_uid").agg(
        count("*").alias("cluster_size"),
        F.min(when(col("active") == 1, col("uid"))).alias("keep_uid"),
    )
    return members_df.join(clusters_df.hint("rebalance"), "cluster_uid").select(
        "uid", "cluster_uid", "cluster_size", "keep_uid"
    )


def find_similar_sets(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all set pairs with a Jaccard similarity of at least ``threshold``: set_a, set_b, shared.

    ``members_df`` has one row per set_id and uid, with the set's size and parity bitmap. Uses prefix
    filtering: with users ordered by ascending frequency, the prefixes of two similar sets must
    overlap (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Only
    prefixes are joined, so frequent users generate no candidates. No filter causes false negatives.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator

    # Order users by bucket (cell), so each window partition is bounded regardless of set size.
    frequency_tier = floor(log2(count("*")) * 4)
    user_buckets_df = members_df.groupBy("uid").agg(
        (
            frequency_tier * CELLS_PER_RARITY + pmod(xxhash64("uid"), CELLS_PER_RARITY)
        ).alias("cell"),
        ceil(count("*") / GROUPS_PER_SALT).alias("salts"),
    )
    bucketed_df = members_df.join(user_buckets_df.hint("rebalance"), "uid")
    suffix_window = Window.partitionBy("set_id").orderBy(desc("cell"))
    prefix_buckets_df = (
        bucketed_df.groupBy("set_id", "size", "cell")
        .agg(count("*").alias("users"))
        .withColumn("remaining", F.sum("users").over(suffix_window))
        .filter(col("remaining") * denominator >= col("size") * numerator)
        .select("set_id", "cell", "remaining")
    )
    prefixes_df = bucketed_df.join(prefix_buckets_df, ["set_id", "cell"])

    combined_size = col("a.size") + col("b.size")

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return overlap * denominator >= (total_size - overlap) * numerator

    # Length filter: the larger of two similar sets is in the smaller's size class or the next one.
    size_class = floor(log("size") / math.log(1.01 / threshold))
    smaller_df = prefixes_df.withColumns(
        {
            "size_class": explode(array(size_class, size_class + 1)),
            "salt": pmod(xxhash64("set_id"), "salts"),
        }
    )
    larger_df = prefixes_df.withColumns(
        {"size_class": size_class, "salt": explode(sequence(lit(0), col("salts") - 1))}
    )
    # Bitmap filter: each differing parity bit implies at least one member that is not shared.
    hamming_distance = bit_count(col("a.parities").bitwiseXOR(col("b.parities")))
    max_overlap = least(
        "a.remaining", "b.remaining", (combined_size - hamming_distance) / 2
    )
    candidates_df = (
        smaller_df.alias("a")
        .join(larger_df.alias("b").hint("merge"), ["uid", "size_class", "salt"])
        .filter(meets_threshold(max_overlap, combined_size))
        .filter(struct("a.size", "a.set_id") < struct("b.size", "b.set_id"))
        .select(col("a.set_id").alias("set_a"), col("b.set_id").alias("set_b"))
        .distinct()
    )
    return (
        candidates_df.join(
            members_df.withColumnRenamed("set_id", "set_a").alias("a"), "set_a"
        )
        .join(
            members_df.withColumnRenamed("set_id", "set_b").alias("b"), ["set_b", "uid"]
        )
        .groupBy("set_a", "set_b", combined_size.alias("both_sizes"))
        .agg(count("*").alias("shared"))
        .filter(meets_threshold(col("shared"), col("both_sizes")))
        .drop("both_sizes")
    )


def similar_groups(
    spark: SparkSession, source: Source, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return group pairs with near-identical members as merge candidates, with no false negatives."""
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"The similarity must be above 0 and at most 1, not {min_similarity}"
        )
    users_df = read_table(spark, source, "user_accounts")
    links_df = read_table(spark, source, "link_rows")
    groups_df = read_table(spark, source, "group_defs")
    work_dir = scratch_dir(spark, "similar_groups")

    memberships_df = (
        links_df.filter(is_system_table("DWUserToGroup"))
        .select("gid", "uid")
        .distinct()
        .join(groups_df.select("gid"), "gid")
        .join(users_df.select("uid"), "uid")
    )

    # Deduplicate groups with identical members by a 128-bit fingerprint and compare them as one set.
    # Each member also flips one bit of a 64-bit parity bitmap, to prune most dissimilar sets cheaply.
    member_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(F.hash("uid"), 64)
    )
    fingerprint_cols = ["size", "hash_1", "hash_2"]
    fingerprints_df = memberships_df.groupBy("gid").agg(
        count("*").alias("size"),
        bit_xor(xxhash64(lit(1), "uid")).alias("hash_1"),
        bit_xor(xxhash64(lit(2), "uid")).alias("hash_2"),
        bit_xor(member_bit).alias("parities"),
    )
    set_ids_df = fingerprints_df.groupBy(*fingerprint_cols).agg(
        F.min("gid").alias("set_id")
    )
    (
        fingerprints_df.join(set_ids_df.hint("rebalance"), fingerprint_cols)
        .select("set_id", "gid", "size", "parities")
        .write.parquet(f"{work_dir}/group_sets")
    )
    group_sets_df = spark.read.parquet(f"{work_dir}/group_sets")
    distinct_sets_df = group_sets_df.filter(col("gid") == col("set_id"))
    memberships_df.join(distinct_sets_df, "gid").drop("gid").write.parquet(
        f"{work_dir}/members"
    )
    members_df = spark.read.parquet(f"{work_dir}/members")

    self_pairs_df = distinct_sets_df.select("set_id", "gid", "size").toDF(
        "set_a", "set_b", "shared"
    )
    set_pairs_df = find_similar_sets(
        members_df, Fraction(str(min_similarity))
    ).unionByName(self_pairs_df)

    # Expand each set pair into the cross product of its groups. AQE cannot predict this fan-out
    # from the small input, so the salt and the partition count are explicit.
    group = struct("gid", "size")
    left_groups_df = group_sets_df.select(
        col("set_id").alias("set_a"), group.alias("one")
    )
    right_groups_df = group_sets_df.select(
        col("set_id").alias("set_b"),
        group.alias("other"),
        pmod(F.hash("gid"), PAIR_SALTS).alias("salt"),
    )
    group_a = least("one", "other")
    group_b = greatest("one", "other")
    union_size = col("one.size") + col("other.size") - col("shared")
    return (
        set_pairs_df.join(right_groups_df.select("set_b", "salt").distinct(), "set_b")
        .join(left_groups_df, "set_a")
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "set_b", "salt"
        )
        .join(right_groups_df, ["set_b", "salt"])
        .filter((col("set_a") != col("set_b")) | (col("one.gid") < col("other.gid")))
        .select(
            group_a["gid"].alias("gid_a"),
            group_b["gid"].alias("gid_b"),
            group_a["size"].alias("members_a"),
            group_b["size"].alias("members_b"),
            col("shared").alias("shared_members"),
            (col("shared") / union_size).alias("member_similarity"),
        )
    )


def main(argv: list[str] | None = None) -> None:
    common_parser = argparse.ArgumentParser(add_help=False)
    add_source_argument(common_parser)
    common_parser.add_argument("output_dir", help="new folder for the report")
    parser = argparse.ArgumentParser(
        description="Trace renames and duplicates in the directory."
    )
    subparsers = parser.add_subparsers(required=True)

    similar_groups_parser = subparsers.add_parser(
        "similar_groups", parents=[common_parser]
    )
    similar_groups_parser.add_argument(
        "--min-similarity", type=float, default=MIN_SIMILARITY
    )
    similar_groups_parser.set_defaults(job=similar_groups)
    for job in (rename_chain_closure, user_name_timeline, duplicate_account_clusters):
        subparsers.add_parser(job.__name__, parents=[common_parser]).set_defaults(
            job=job
        )

    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_dir = options.pop("output_dir")
    spark = SparkSession.builder.appName(job.__name__).getOrCreate()
    job(spark, **options).write.parquet(output_dir)


if __name__ == "__main__":
    main()
