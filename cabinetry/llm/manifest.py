"""Build a Merkle manifest of a corpus: a single root hash and an inclusion proof per document.

Each language has a Merkle tree over its documents, ordered by id, and a top-level tree combines the
per-language roots (``subroot``). A parent is the SHA-256 of up to eight consecutive sibling hashes,
concatenated as hex. A proof has one step per level, holding the left and right siblings.

A tree's leaves are split into aligned partitions, each of which hashes its lower levels locally.
The upper levels are computed with a butterfly exchange. In round r, the eight partitions whose
numbers differ only in octal digit r exchange their current subtree roots. Each computes the common
parent and appends the other roots to its proof as the next step. This avoids propagating ancestors
back down the tree and limits every group to eight rows, regardless of the language's size.

The implementation uses only Column expressions and never shuffles document text.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
)

from cabinetry.sources.snapshots import scratch_dir, shuffles_released

FANOUT = 8
DIGEST_HEX_LENGTH = 64
# Each partition holds up to FANOUT ** PARTITION_LEVELS leaves.
PARTITION_LEVELS = 3

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_TYPE = "array<struct<left: string, right: string>>"


def leaf_hash(**overrides: Column) -> Column:
    """Return the leaf hash of a document row, substituting any fields given in ``overrides``.

    A null field is encoded as ``-`` and any other as ``<byte length>:<value>``, so that distinct
    rows never serialize to the same string.
    """
    values = [overrides.get(name, col(name)).cast("string") for name in LEAF_FIELDS]
    fields = [coalesce(concat(octet_length(v), lit(":"), v), lit("-")) for v in values]
    return sha2(concat(*fields), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf hash and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling hashes, concatenated by level, left to right."""
    siblings = transform(proof, lambda step: concat(step["left"], step["right"]))
    return sha2(array_join(siblings, ""), 256)


def _build_proof_step(sibling_group: Column, position: Column) -> Column:
    """Return the left and right siblings of the node at a zero-based position in its group."""
    start = (position * DIGEST_HEX_LENGTH).cast("int")
    left = F.left(sibling_group, start)
    right = substr(sibling_group, start + DIGEST_HEX_LENGTH + 1)
    return struct(left.alias("left"), right.alias("right"))


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def index_leaves(leaves: DataFrame, work_dir: str) -> DataFrame:
    """Add each entry's sorted ``index`` within its tree, and the tree's ``depth``, to (tree, entry).

    The leaves are range-partitioned into evenly sized slices. A row's index is its position in its
    slice plus the row count of the tree's preceding slices. Leaves are first materialized with a
    row id, which spreads duplicate entries across slices and keeps the range partitioner's sampling
    pass from rehashing the texts.
    """
    spark = leaves.sparkSession
    leaves = leaves.withColumn("arrival", monotonically_increasing_id())
    leaves.write.parquet(f"{work_dir}/leaves")
    sorted_leaves = (
        spark.read.schema(leaves.schema)
        .parquet(f"{work_dir}/leaves")
        .repartitionByRange("tree", "entry", "arrival")
        .sortWithinPartitions("tree", "entry")
        .select(
            "tree",
            "entry",
            spark_partition_id().alias("slice"),
            monotonically_increasing_id().alias("place"),
        )
    )
    with shuffles_released(spark):
        sorted_leaves.write.parquet(f"{work_dir}/slices")
    sorted_leaves = spark.read.schema(sorted_leaves.schema).parquet(
        f"{work_dir}/slices"
    )

    n_preceding = F.sum("size").over(Window.partitionBy("tree").orderBy("slice")) - col(
        "size"
    )
    last_index = F.sum("size").over(Window.partitionBy("tree")) - 1
    n_digits = length(conv(last_index, 10, FANOUT))
    offsets = (
        sorted_leaves.groupBy("tree", "slice")
        .agg(count("*").alias("size"), F.min("place").alias("first_place"))
        .select(
            "tree",
            "slice",
            (n_preceding - col("first_place")).alias("offset"),
            when(last_index > 0, n_digits).otherwise(0).alias("depth"),
        )
    )
    offsets.write.parquet(f"{work_dir}/offsets")
    offsets = spark.read.schema(offsets.schema).parquet(f"{work_dir}/offsets")
    index = col("place") + col("offset")
    return sorted_leaves.join(offsets, ["tree", "slice"]).select(
        "tree", "depth", index.alias("index"), "entry"
    )


def build_partition_subtrees(indexed_leaves: DataFrame, levels: int) -> DataFrame:
    """Hash the lower levels of each tree and return one row per ``partition``.

    Each row holds the sorted ``entries``, the sibling groups at each level (``runs``) and the
    subtree root (``node``). A tree that fits in one partition is only hashed to its own depth.
    """
    sorted_entries = sort_array(collect_list(struct("index", "entry")))["entry"]
    group_pattern = lit(f".{{1,{FANOUT * DIGEST_HEX_LENGTH}}}")

    def hash_level(state: Column, level: Column) -> Column:
        groups = regexp_extract_all(state["node"], group_pattern, 0)
        parents = array_join(transform(groups, lambda group: sha2(group, 256)), "")
        next_state = struct(
            parents.alias("node"), array_append(state["runs"], groups).alias("runs")
        )
        return when(level < col("depth"), next_state).otherwise(state)

    empty_groups = array().cast("array<array<string>>")
    initial_state = struct(
        array_join("entries.leaf", "").alias("node"), empty_groups.alias("runs")
    )
    subtree = aggregate(sequence(lit(0), lit(levels - 1)), initial_state, hash_level)
    partition = _int_div(col("index"), FANOUT**levels).alias("partition")
    return (
        indexed_leaves.groupBy("tree", "depth", partition)
        .agg(sorted_entries.alias("entries"))
        .select("*", inline(array(subtree)))
    )


def merge_subtree_level(subtree_roots: DataFrame, stride: int, level: int) -> DataFrame:
    """Compute the next tree level by exchanging nodes among partitions that are ``stride`` apart.

    ``subtree_roots`` has columns (tree, depth, partition, node, proof). The last subtree of a level
    may have fewer partitions than the others, which would leave some groups without its root. Every
    group is therefore padded with placeholder rows, which have a null proof and only forward their
    subtree's root. Trees that have already reached their root pass through unchanged.
    """
    digit = _int_div(col("partition"), stride) % FANOUT
    siblings = sort_array(collect_list(struct(digit.alias("digit"), "node", "proof")))
    is_below_root = col("depth") > level
    positions = sequence(lit(0), when(is_below_root, FANOUT - 1).otherwise(0))
    return (
        subtree_roots.groupBy(
            "tree", "depth", (col("partition") - digit * stride).alias("first")
        )
        .agg(siblings.alias("swapped"))
        .withColumn("run", array_join("swapped.node", ""))
        .withColumn("place", explode(positions))
        .withColumn("proof", get("swapped", col("place"))["proof"])
        .select(
            "tree",
            "depth",
            (col("first") + col("place").cast("long") * stride).alias("partition"),
            when(is_below_root, sha2("run", 256)).otherwise(col("run")).alias("node"),
            when(
                is_below_root,
                array_append("proof", _build_proof_step(col("run"), col("place"))),
            )
            .otherwise(col("proof"))
            .alias("proof"),
        )
    )


def build_merkle_trees(
    leaves: DataFrame, work_dir: str, levels: int
) -> tuple[DataFrame, DataFrame]:
    """Build one Merkle tree per ``tree`` value from (tree, entry) rows.

    Returns the output of `build_partition_subtrees` and a DataFrame with each partition's tree
    ``root`` and upper-level ``proof``. An entry is a struct with a ``leaf`` field, and its fields
    define the sort order within the tree.
    """
    spark = leaves.sparkSession
    partitions = build_partition_subtrees(index_leaves(leaves, work_dir), levels)
    max_depth = (
        spark.read.parquet(f"{work_dir}/offsets").agg(F.max("depth")).first()[0] or 0
    )

    empty_proof = array().cast(PROOF_TYPE)
    subtree_roots = partitions.select(
        "tree", "depth", "partition", "node", empty_proof.alias("proof")
    )
    for level in range(levels, max_depth):
        subtree_roots = merge_subtree_level(
            subtree_roots, FANOUT ** (level - levels), level
        )
    upper_proofs = subtree_roots.filter(col("proof").isNotNull()).select(
        "tree", "partition", col("node").alias("root"), "proof"
    )
    with shuffles_released(spark):
        upper_proofs.write.parquet(f"{work_dir}/tops")
    return partitions, spark.read.schema(upper_proofs.schema).parquet(
        f"{work_dir}/tops"
    )


def build_inclusion_proofs(partitions: DataFrame, upper_proofs: DataFrame) -> DataFrame:
    """Return one row per ``entry``, with its ``upper_proofs`` columns and its full ``proof``."""

    def attach_lower_proof(entry: Column, index: Column) -> Column:
        def build_step(groups: Column, level: Column) -> Column:
            node_index = floor(index / F.pow(FANOUT, level)).cast("int")
            return _build_proof_step(
                get(groups, _int_div(node_index, FANOUT).cast("int")),
                node_index % FANOUT,
            )

        return struct(
            entry.alias("entry"), transform("runs", build_step).alias("lower")
        )

    return (
        partitions.join(upper_proofs, ["tree", "partition"])
        .select(*upper_proofs.columns, inline(transform("entries", attach_lower_proof)))
        .withColumn("proof", concat("lower", "proof"))
        .drop("partition", "lower")
    )


def build_manifest(
    docs: DataFrame,
    passthrough: Column | None = None,
    partition_levels: int = PARTITION_LEVELS,
) -> DataFrame:
    """Return one row per document: doc_id, lang, ``leaf``, ``subroot``, ``root`` and ``proof``.

    The proof covers the path from leaf to subroot to root; see `compute_root_from_proof`.
    ``passthrough`` is an optional small value, computed in the same scan of the documents and
    returned as ``carried``. ``partition_levels`` tunes the work per task without affecting results.

    Languages are sorted by byte order, with null treated as a separate language that sorts first.
    Within a language, null ids sort first and ties on id are broken by leaf hash. Duplicate rows
    each get their own leaf. Null and empty fields hash differently, and texts are never truncated.
    A single-node tree has that node as its root. Other columns are not read, and empty input
    returns no rows.
    """
    if partition_levels < 1:
        raise ValueError("A partition must hold at least one level")
    work_dir = scratch_dir(docs.sparkSession, "manifest")

    # The "+" prefix distinguishes null from the empty string while preserving sort order.
    tree_key = coalesce(concat(lit("+"), "lang"), lit(""))
    extra_cols = [] if passthrough is None else [passthrough.alias("carried")]
    entry = struct("doc_id", leaf_hash().alias("leaf"), *extra_cols)
    leaves = docs.select(tree_key.alias("tree"), entry.alias("entry"))
    partitions, upper_proofs = build_merkle_trees(
        leaves, f"{work_dir}/languages", partition_levels
    )

    subroots = upper_proofs.filter(col("partition") == 0).select(
        lit("").alias("tree"), struct("tree", col("root").alias("leaf")).alias("entry")
    )
    subroot_proofs = build_inclusion_proofs(
        *build_merkle_trees(subroots, f"{work_dir}/crown", partition_levels)
    )
    subroot_proofs = subroot_proofs.select(
        "entry.tree", "root", col("proof").alias("crown_proof")
    )
    upper_proofs = (
        upper_proofs.withColumnRenamed("root", "subroot")
        .join(subroot_proofs, "tree")
        .withColumn("proof", concat("proof", "crown_proof"))
        .drop("crown_proof")
    )
    return build_inclusion_proofs(partitions, upper_proofs).select(
        "entry.doc_id",
        when(col("tree") != "", substr("tree", lit(2))).alias("lang"),
        "entry.leaf",
        "subroot",
        "root",
        "proof",
        *(["entry.carried"] if extra_cols else []),
    )


def verify_documents(docs: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Verify any subset of a corpus against a trusted root; return (doc_id, leaf, verified) per row.

    The manifest itself need not be trusted. A row is verified if the manifest has a valid proof
    from the row's recomputed leaf hash to the root, so modified or added rows fail verification.
    Duplicate rows get the same result.
    """
    verified_leaves = (
        manifest.filter(compute_root_from_proof(col("leaf"), col("proof")) == root)
        .select("leaf", lit(True).alias("verified"))
        .distinct()
    )
    return (
        docs.select("doc_id", leaf_hash().alias("leaf"))
        .join(verified_leaves.hint("rebalance"), "leaf", "left")
        .select("doc_id", "leaf", col("verified").isNotNull().alias("verified"))
    )


def compare_manifests(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two manifests of a corpus without reading any documents.

    Verification proves membership but cannot detect missing rows. This returns one row per doc_id
    that differs. ``n_removed`` and ``n_added`` count the leaves present on only one side, and
    ``change`` is "removed", "added" or, if both are nonzero, "changed". Duplicate rows are counted
    individually, null ids are grouped together, and other columns are not read. Identical
    manifests, including two empty ones, return no rows.
    """
    leaves = before.select("doc_id", "leaf", lit(-1).alias("gain")).unionByName(
        after.select("doc_id", "leaf", lit(1).alias("gain"))
    )
    delta = col("gain")
    change_type = when(col("n_added") == 0, "removed").when(
        col("n_removed") == 0, "added"
    )
    return (
        leaves.groupBy("doc_id", "leaf")
        .agg(F.sum(delta).alias("gain"))
        .filter(delta != 0)
        .groupBy("doc_id")
        .agg(
            F.sum(greatest(-delta, lit(0))).alias("n_removed"),
            F.sum(greatest(delta, lit(0))).alias("n_added"),
        )
        .withColumn("change", change_type.otherwise("changed"))
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Build a corpus's manifest, or check against one."
    )
    parser.add_argument("input_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="new folder for the manifest, or for the verdicts"
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument("--verify", nargs=2, metavar=("MANIFEST_DIR", "ROOT"))
    mode_group.add_argument(
        "--changes-since", metavar="MANIFEST_DIR", help="list the ids that differ"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("manifest").getOrCreate()
    docs = spark.read.parquet(f"{args.input_dir}/documents.parquet")
    if args.verify:
        result = verify_documents(
            docs, spark.read.parquet(args.verify[0]), args.verify[1]
        )
    elif args.changes_since:
        leaves = docs.select("doc_id", leaf_hash().alias("leaf"))
        result = compare_manifests(spark.read.parquet(args.changes_since), leaves)
    else:
        result = build_manifest(docs)
    result.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
