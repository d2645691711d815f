"""Convert message threads to chat transcripts, in reply order and with redundant quotes removed.

In email and forum threads, a message replies to the one it quotes, which is not always the previous
one. A line's ``>`` markers give its quote level. The passages at each level (sentences, lines and
word trigrams) are normalised and hashed, and quoted passages are joined to the earliest message in
the conversation that contains them. This determines the parent of each quoting message; all other
messages reply to their predecessor. The transcript is a depth-first traversal of the reply tree,
so that replies follow their parent.

A quote is removed only if all its words match earlier messages. Other quotes are kept, since they
may be the only copy of that text in the conversation.

The job uses only Column expressions and by default does not collect a long conversation in one task.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bool_and,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline_outer,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cabinetry.llm.running_sums import with_exclusive_prefix_sum
from cabinetry.sources.snapshots import scratch_dir, shuffles_released

# By default, longer conversations are split into multiple parts.
MESSAGES_PER_PART = 256

# Inside a fenced code block, ">" is a prompt rather than a quote marker.
CODE_BLOCK_PATTERN = r"^```(?s:.*?)^```"
# A quote is a run of quoted lines with an optional attribution, such as "On Monday, Kim wrote:".
QUOTE_ATTRIBUTION_PATTERN = (
    r"^.*(?:wrote|writes|schrieb|écrit|escribió) ?:[ \t\r]*\n\s*"
)
QUOTED_LINE_PATTERN = r"^[ \t]*>.*\n?"
SEGMENT_PATTERN = rf"(?md){CODE_BLOCK_PATTERN}|(?:{QUOTE_ATTRIBUTION_PATTERN})?(?:{QUOTED_LINE_PATTERN})++|.+\n?|\n"

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
WINDOW_WORDS = 3
# Full passages end at sentence or paragraph boundaries, which survive re-wrapping, or at line ends.
PASSAGE_DELIMITERS = {"sentence": r"(?<=[.!?])\s+|\n\s*\n", "line": r"(?<=[.!?])\s+|\n"}
# If no full passage matches, a quote is linked only if matched n-grams cover this ratio of words.
MIN_MATCHED_RATIO = 0.5

QUOTE_KEY = ["conversation", "message", "quote", "level"]

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def _split_segments(text: Column | str) -> Column:
    """Split text losslessly into quotes, code blocks and other lines."""
    return regexp_extract_all(text, lit(SEGMENT_PATTERN), 0)


def _is_quote(segment: Column) -> Column:
    return ~segment.startswith("```") & segment.rlike(r"(?md)^[ \t]*>")


def _quote_depth(line: Column) -> Column:
    return regexp_count(regexp_extract(line, r"^[ \t>]*", 0), lit(">"))


def extract_quote_levels(messages: DataFrame) -> DataFrame:
    """Return the ``level_text`` for each ``quote`` (a segment index) and nesting ``level``.

    A message's unquoted text is returned as quote -1 at level 0.
    """

    def strip_quoted_lines(segment: Column) -> Column:
        unquoted = regexp_replace(segment, f"(?md){QUOTED_LINE_PATTERN}", "\n")
        return when(_is_quote(segment), unquoted).otherwise(segment)

    def parse_line(line: Column) -> Column:
        level = when(col("quote") >= 0, _quote_depth(line)).otherwise(0)
        return struct(
            level.alias("level"), regexp_replace(line, r"^[ \t>]+", "").alias("body")
        )

    def get_body_at_level(line: Column) -> Column:
        return when(line["level"] == col("level"), line["body"]).otherwise("")

    unquoted_text = array_join(transform("segments", strip_quoted_lines), "")
    quotes = transform("segments", lambda segment: when(_is_quote(segment), segment))
    parts = posexplode(concat(array(unquoted_text), quotes)).alias("part_no", "part")
    return (
        messages.select(
            "conversation", "message", _split_segments("text").alias("segments")
        )
        .select("conversation", "message", parts)
        .filter(col("part").isNotNull())
        .withColumn("quote", col("part_no") - 1)
        .select(
            *QUOTE_KEY[:3], transform(split("part", "\n"), parse_line).alias("lines")
        )
        .withColumn("level", explode(array_distinct("lines.level")))
        .filter((col("level") > 0) | (col("quote") < 0))
        .withColumn(
            "level_text", array_join(transform("lines", get_body_at_level), "\n")
        )
        .drop("lines")
    )


def hash_passages(messages: DataFrame) -> DataFrame:
    """Return the ``kind``, hash and ``n_words`` of each passage in `extract_quote_levels` output.

    N-grams (kind ``window``) also have a ``start`` offset among the level's ``level_words`` words.
    """

    def tokenize(text: Column) -> Column:
        return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)

    def build_passage(kind: str, words: Column, start: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            xxhash64(words).alias("passage_hash"),
            size(words).alias("n_words"),
            start.cast("int").alias("start"),
        )

    def build_ngram(_: Column, start: Column) -> Column:
        words = array(*(get("words", start + offset) for offset in range(WINDOW_WORDS)))
        return build_passage("window", words, start)

    def build_full_passages(kind: str) -> Column:
        texts = array_distinct(split("level_text", PASSAGE_DELIMITERS[kind]))
        return transform(
            transform(texts, tokenize), lambda w: build_passage(kind, w, lit(None))
        )

    n_ngrams = greatest(size("words") - WINDOW_WORDS + 1, lit(0))
    ngrams = transform(F.slice("words", 1, n_ngrams), build_ngram)
    passages = concat(ngrams, *map(build_full_passages, PASSAGE_DELIMITERS))
    # Use inline_outer: with inline, Spark infers a filter that re-tokenizes the text per n-gram.
    return (
        extract_quote_levels(messages)
        .withColumn("words", tokenize(col("level_text")))
        .select(
            *QUOTE_KEY, size("words").alias("level_words"), passages.alias("passages")
        )
        .select(*QUOTE_KEY, "level_words", inline_outer("passages"))
        .filter(col("n_words") > 0)
    )


def resolve_quote_parents(passages: DataFrame) -> DataFrame:
    """Return each quoting message's ``parent`` and its fully matched (quote, level) as ``traced``.

    The parent is chosen from the earlier messages it quotes: outermost quote level first, then
    most matched words, then most recent.
    """
    first_occurrences = passages.groupBy("conversation", "passage_hash").agg(
        F.min("message").alias("parent")
    )
    # Deduplicate repeated messages before collecting their n-grams.
    quoted_passages = (
        passages.filter(col("level") > 0)
        .distinct()
        .join(first_occurrences.hint("rebalance"), ["conversation", "passage_hash"])
        .withColumn("is_found", col("parent") < col("message"))
    )

    kind, is_found = col("kind"), col("is_found")
    matched_starts = collect_list(when(is_found, col("start")))
    covered = transform(
        matched_starts, lambda start: sequence(start, start + WINDOW_WORDS - 1)
    )
    matched_ratio = size(array_distinct(flatten(covered))) / F.max("level_words")
    all_matched = [
        bool_and(when(kind == name, is_found)) for name in PASSAGE_DELIMITERS
    ]
    has_full_passage = bool_or(is_found & (kind != "window"))
    levels = quoted_passages.groupBy(*QUOTE_KEY).agg(
        greatest(matched_ratio == 1, *all_matched).alias("is_traced"),
        (has_full_passage | (matched_ratio >= MIN_MATCHED_RATIO)).alias("does_link"),
    )

    message_key = ["conversation", "message"]
    matched_quotes = collect_list(when(col("is_traced"), struct("quote", "level")))
    return (
        quoted_passages.filter(is_found)
        .groupBy(*QUOTE_KEY, "parent")
        .agg(F.sum("n_words").alias("n_words"))
        .join(levels.filter("does_link"), QUOTE_KEY, "left_semi")
        .groupBy(*message_key, "level", "parent")
        .agg(F.sum("n_words").alias("n_words"))
        .groupBy(*message_key)
        .agg(
            max_by("parent", struct(-col("level"), "n_words", "parent")).alias("parent")
        )
        .join(
            levels.groupBy(*message_key).agg(matched_quotes.alias("traced")),
            message_key,
        )
    )


def strip_matched_quotes(text: Column, matched_quotes: Column) -> Column:
    """Remove the lines of each (quote, level) in ``matched_quotes`` from the text.

    A quote's attribution and blank lines are also removed if none of its content remains. The text
    is unchanged if there are no matched quotes.
    """

    def strip_segment(segment: Column, index: Column) -> Column:
        levels = F.filter(matched_quotes, lambda match: match["quote"] == index)[
            "level"
        ]
        lines = split(segment, "(?<=\n)")
        remaining = array_join(
            F.filter(lines, lambda line: ~array_contains(levels, _quote_depth(line))),
            "",
        )
        is_fully_stripped = array_contains(
            matched_quotes["quote"], index
        ) & ~remaining.rlike(r"(?md)^[ \t]*>.*[^\s>]")
        return (
            when(~_is_quote(segment), segment)
            .when(is_fully_stripped, "")
            .otherwise(remaining)
        )

    unquoted = array_join(transform(_split_segments(text), strip_segment), "")
    cleaned = btrim(regexp_replace(unquoted, r"\n{3,}", "\n\n"), lit(" \t\r\n"))
    return when(size(matched_quotes) > 0, cleaned).otherwise(text)


def _compute_branch_offsets(branches: DataFrame, work_dir: str) -> DataFrame:
    """Compute the start offset in the transcript of each branch that has a parent (``above``).

    A branch comes after its parent and the full subtrees of its preceding siblings: those that fork
    later or, at the same fork, were written earlier. Subtree sizes and path sums both use pointer
    jumping, so the number of passes is logarithmic in the tree depth.
    """
    spark = branches.sparkSession
    branch_key = ["conversation", "branch"]

    jump_table = branches.select(*branch_key, "above").dropna(subset="above")
    jump_tables = []
    sizes = branches.select(*branch_key, col("n_messages").alias("size"))
    while not jump_table.isEmpty():
        jump_tables.append(jump_table)
        descendant_sizes = sizes.join(jump_table, branch_key).select(
            "conversation", col("above").alias("branch"), "size"
        )
        totals = (
            sizes.unionByName(descendant_sizes)
            .groupBy(*branch_key)
            .agg(F.sum("size").alias("size"))
        )
        totals.write.parquet(f"{work_dir}/sizes_{len(jump_tables)}")
        sizes = spark.read.parquet(f"{work_dir}/sizes_{len(jump_tables)}")

        next_hop = jump_table.withColumnRenamed("branch", "via")
        doubled = jump_table.withColumnRenamed("above", "via").join(
            next_hop, ["conversation", "via"]
        )
        doubled.drop("via").write.parquet(f"{work_dir}/jumps_{len(jump_tables)}")
        jump_table = spark.read.schema(jump_table.schema).parquet(
            f"{work_dir}/jumps_{len(jump_tables)}"
        )

    parent_sizes = branches.select(
        "conversation",
        col("branch").alias("above"),
        col("n_messages").alias("trunk_size"),
    )
    siblings = branches.join(sizes, branch_key).join(
        parent_sizes, ["conversation", "above"]
    )
    offsets = with_exclusive_prefix_sum(
        siblings,
        ["conversation", "above"],
        [desc("fork"), "branch"],
        col("size"),
        f"{work_dir}/siblings",
    ).select(*branch_key, (col("trunk_size") + col("before")).alias("start"))

    for iteration, jump_table in enumerate(jump_tables):
        ancestor_offsets = offsets.withColumnRenamed("branch", "above")
        inherited = jump_table.join(ancestor_offsets, ["conversation", "above"]).drop(
            "above"
        )
        grouped = offsets.unionByName(inherited).groupBy(*branch_key)
        grouped.agg(F.sum("start").alias("start")).write.parquet(
            f"{work_dir}/starts_{iteration}"
        )
        offsets = spark.read.parquet(f"{work_dir}/starts_{iteration}")
    return offsets


def with_thread_positions(reply_edges: DataFrame, work_dir: str) -> DataFrame:
    """Add each (conversation, message, parent) row's depth-first ``position`` in the reply tree.

    A *branch* is a run of messages that each reply to the previous one. Branches stay contiguous,
    so only the branches need to be ordered, and a conversation without forks keeps its order.
    """
    spark = reply_edges.sparkSession
    numbered = with_exclusive_prefix_sum(
        reply_edges, ["conversation"], ["message"], lit(1), f"{work_dir}/numbers"
    )
    numbered = numbered.withColumnRenamed("before", "number")
    parents = numbered.select(
        "conversation", col("message").alias("parent"), col("number").alias("fork")
    )
    forks = (
        numbered.join(parents, ["conversation", "parent"])
        .filter(col("fork") < col("number") - 1)
        .select("conversation", "number", "fork")
    )
    if forks.isEmpty():
        return numbered.withColumnRenamed("number", "position")

    is_branch_start = col("fork").isNotNull().cast("long")
    messages = with_exclusive_prefix_sum(
        numbered.join(forks, ["conversation", "number"], "left"),
        ["conversation"],
        ["number"],
        is_branch_start,
        f"{work_dir}/forks",
    ).withColumn("branch", col("before") + is_branch_start)
    fork_points = messages.select(
        "conversation", col("number").alias("fork"), col("branch").alias("above")
    )
    (
        messages.groupBy("conversation", "branch")
        .agg(
            F.min("number").alias("first_number"),
            count("*").alias("n_messages"),
            F.max("fork").alias("fork"),
        )
        .join(fork_points, ["conversation", "fork"], "left")
        .write.parquet(f"{work_dir}/branches")
    )
    branches = spark.read.parquet(f"{work_dir}/branches")

    position = coalesce("start", lit(0)) + col("number") - col("first_number")
    branch_offsets = branches.join(
        _compute_branch_offsets(branches, work_dir), ["conversation", "branch"], "left"
    )
    return messages.join(
        branch_offsets.hint("rebalance"), ["conversation", "branch"]
    ).select("conversation", "message", "parent", position.alias("position"))


def thread_messages(messages: DataFrame) -> DataFrame:
    """Put (conv_id, turn, role, text) rows in reply order and strip matched quotes from the text.

    Adds ``position`` (zero-based within each conversation), ``is_linked`` (whether a quote matched
    an earlier message) and ``reply_to_turn`` (the quoted turn). A quote that matches nothing
    earlier in the conversation is kept and creates no link. Text without matched quotes is
    unchanged.

    Duplicate rows are dropped. Distinct messages with the same turn are all kept, in deterministic
    order, and null turns sort last. Rows with a null ``conv_id`` form one conversation. A null text
    becomes an empty string and a null role becomes ``unknown``. Text is searched in full regardless
    of length. Other columns are ignored, and empty input produces empty output.
    """
    spark = messages.sparkSession
    work_dir = scratch_dir(spark, "threads")

    # Structs turn nullable ids into null-safe join keys and make messages sort chronologically.
    # Cast to the type read back from Parquet; a join key type mismatch would add a shuffle.
    message_id = struct(
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        xxhash64("role", "text").alias("content_hash"),
    ).cast("struct<is_unnumbered: boolean, turn: bigint, content_hash: bigint>")
    keyed_messages = (
        messages.select("conv_id", "turn", "role", "text")
        .fillna({"role": "unknown", "text": ""})
        .select(
            struct("conv_id").alias("conversation"),
            message_id.alias("message"),
            "role",
            "text",
        )
    )

    # Materialize the ids of conversations with quotes so that Spark knows their size. If there are
    # few, it can broadcast them instead of shuffling the text.
    ids_with_quotes = (
        keyed_messages.filter(col("text").rlike(r"(?md)^[ \t]*>"))
        .select("conversation")
        .distinct()
    )
    ids_with_quotes.write.parquet(f"{work_dir}/quoting")
    ids_with_quotes = spark.read.schema(ids_with_quotes.schema).parquet(
        f"{work_dir}/quoting"
    )
    passages = hash_passages(
        keyed_messages.join(ids_with_quotes, "conversation", "left_semi")
    )
    with shuffles_released(spark):
        passages.write.parquet(f"{work_dir}/passages")
    passages = spark.read.schema(passages.schema).parquet(f"{work_dir}/passages")

    links = resolve_quote_parents(passages)
    with shuffles_released(spark):
        links.write.parquet(f"{work_dir}/links")
    links = spark.read.schema(links.schema).parquet(f"{work_dir}/links")

    message_key = ["conversation", "message"]
    reply_edges = (
        keyed_messages.select(*message_key)
        .distinct()
        .join(links.drop("traced"), message_key, "left")
    )
    return (
        keyed_messages.dropDuplicates(message_key)
        .join(with_thread_positions(reply_edges, work_dir), message_key)
        .join(links.drop("parent"), message_key, "left")
        .select(
            "conversation.conv_id",
            "position",
            "message.turn",
            col("parent").isNotNull().alias("is_linked"),
            col("parent.turn").alias("reply_to_turn"),
            "role",
            strip_matched_quotes(col("text"), col("traced")).alias("text"),
        )
    )


def format_conversations(
    threaded_messages: DataFrame, messages_per_part: int | None = MESSAGES_PER_PART
) -> DataFrame:
    """Format the output of `thread_messages` as ChatML, with one ``transcript`` per numbered part.

    If ``messages_per_part`` is None, each conversation is a single part and must fit in one task.
    Any ``<|`` in a message is escaped as ``< |`` to prevent injection of turn delimiters.
    """
    content = replace(concat_ws("\n", "role", "text"), lit("<|"), lit("< |"))
    turn = concat(lit(TURN_START), content, lit(TURN_END))
    turns = sort_array(collect_list(struct("position", turn.alias("turn"))))
    part = floor(col("position") / (messages_per_part or float("inf")))
    return threaded_messages.groupBy("conv_id", part.alias("part")).agg(
        count("*").alias("n_messages"),
        count_if("is_linked").alias("n_linked"),
        array_join(turns["turn"], "\n").alias("transcript"),
    )


def chat_transcripts(
    spark: SparkSession,
    input_dir: str,
    messages_per_part: int | None = MESSAGES_PER_PART,
) -> DataFrame:
    """Read conversations and return their transcripts in reply order, without matched quotes."""
    messages = spark.read.parquet(f"{input_dir}/conversations.parquet")
    return format_conversations(thread_messages(messages), messages_per_part)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Format quoting threads as chat transcripts."
    )
    parser.add_argument("input_dir", help="folder that holds conversations.parquet")
    parser.add_argument("output_dir", help="new folder for the transcripts")
    parser.add_argument(
        "--messages-per-part",
        type=int,
        default=MESSAGES_PER_PART,
        help="0 for whole conversations",
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("chat_transcripts").getOrCreate()
    transcripts = chat_transcripts(
        spark, args.input_dir, args.messages_per_part or None
    )
    transcripts.write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
