"""Format reply trees as conversations with a loss mask.

Each turn is rendered as ``### role: text</turn>`` followed by a newline. Delimiters inside roles and
texts are escaped with XML-style entities, which prevents turn injection and keeps the format reversible.
Paths are built and ranked using only ids; texts are attached in the single shuffle that co-locates each
conversation. Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_first,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    desc,
    expr,
    first,
    length,
    lit,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from halfstar.functions.expressions import named_exprs
from halfstar.llm.corpus import extract_spans
from halfstar.operators.joins import get_hot_keys, lookup_join, salted_join
from halfstar.operators.ranking import with_running_totals, top_k
from halfstar.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_cleanup,
)

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
# Escape sequences for message text, applied in this order. Roles also escape colons.
TEXT_ESCAPES = {"&": "&amp;", "###": "&hashes;", "</turn>": "&lt;/turn>"}
ROLE_ESCAPES = {**TEXT_ESCAPES, ":": "&colon;"}

MESSAGE_KEY = ["conv_id", "message_id"]
BRANCH_KEY = ["conv_id", "leaf_id"]
CONTENT_KEY = ["conv_id", "content"]


def format_reply_trees(
    messages: DataFrame, max_branches: int | None = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Format the top-ranked root-to-leaf paths of each conversation tree.

    A message with a null or missing parent is a root. Paths that lead into a cycle have no root and are
    dropped. Branches are ranked by their mean non-null score; unscored branches rank last, and ties go
    to the smaller leaf id. Null roles and texts are treated as empty, and long texts are not truncated.
    Null ids are treated as regular ids. Rows that share a message id are deduplicated, keeping the
    smallest by parent, hash of role and text, and score. Empty input yields empty output.

    :param messages: ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
        Other columns are ignored.
    :param max_branches: maximum number of paths to format per conversation, or ``None`` for all.
    :return: one row per path with ``conv_id``, ``leaf_id``, 1-based ``rank``, ``score``, the formatted
        ``text``, and ``loss_spans``, which locates the ``trained_role`` texts as 0-based, end-exclusive
        code point offsets.
    """
    content_df = _with_content_key(
        messages, "message_id", "parent_id", col("score").cast("double")
    )
    deduped_df = content_df.groupBy(MESSAGE_KEY).agg(
        *named_exprs(first="min(struct(parent_id, content, score))")
    )
    return _format_trees(
        lambda: deduped_df.select(*MESSAGE_KEY, "first.*"),
        content_df,
        max_branches,
        trained_role,
    )


def format_conversations(
    conversations: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Format linear conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Every row, including duplicates, is a message that replies to the previous one. Null turns sort last,
    and ties are broken by role and text. Otherwise behaves like :func:`format_reply_trees`.
    """
    content_df = _with_content_key(conversations, "turn", col("role").alias("speaker"))

    def link_turns() -> DataFrame:
        turn_key = ["conv_id", "turn", "speaker"]
        turns_df = content_df.withColumn("tie_break", lit(""))
        ties_df = (
            content_df.groupBy(turn_key)
            .agg(*named_exprs(tied="min(content.hash) < max(content.hash)"))
            .where("tied")
        )
        ties_df, metrics = materialize_with_metrics(ties_df, slots="count(*)")
        if metrics["slots"]:
            turns_df = lookup_join(
                content_df, ties_df, turn_key, null_safe=True
            ).withColumn("tie_break", expr("if(tied, text, '')"))
        turn_window = Window.partitionBy("conv_id").orderBy(
            *map(asc_nulls_last, ["turn", "speaker", "tie_break"])
        )
        numbered_df = turns_df.select(
            "conv_id", "content", row_number().over(turn_window).alias("message_id")
        )
        return numbered_df.selectExpr(
            "*", "nullif(message_id - 1, 0) AS parent_id", "double(NULL) AS score"
        )

    return _format_trees(link_turns, content_df, 1, trained_role)


def parse_turns(text: Column) -> Column:
    """Parse a formatted conversation into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(TURN_START) + 1)), ROLE_END, 2)
        role = _unescape(parts[0], ROLE_ESCAPES)
        body = _unescape(parts[1], TEXT_ESCAPES)
        return struct(role.alias("role"), body.alias("text"))

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_trained_texts(text: Column, loss_spans: Column) -> Column:
    """Extract and unescape the texts covered by a formatted conversation's loss mask."""
    return transform(
        extract_spans(text, loss_spans),
        lambda span_text: _unescape(span_text, TEXT_ESCAPES),
    )


def _with_content_key(
    df: DataFrame, id_col: str, *extra_cols: Column | str
) -> DataFrame:
    """Fill null roles and texts, and add a compact ``content`` key that identifies them within a conversation."""
    filled_df = df.select(
        "conv_id",
        id_col,
        *extra_cols,
        *named_exprs(role="coalesce(role, '')", text="coalesce(text, '')"),
    )
    return filled_df.withColumn(
        "content", struct(id_col, xxhash64("role", "text").alias("hash"))
    )


def _format_trees(
    build_nodes: Callable[[], DataFrame],
    content_df: DataFrame,
    max_branches: int | None,
    trained_role: str,
) -> DataFrame:
    """Format the trees returned by ``build_nodes``, whose messages have a ``content`` key instead of role and text."""
    paths_df = materialize_and_cleanup(
        content_df.sparkSession,
        lambda: _select_best_paths(materialize(build_nodes()), max_branches),
    )
    content_df = content_df.select(*CONTENT_KEY, "role", "text")
    hot_keys_df = get_hot_keys(content_df, ["conv_id"])
    if hot_keys_df is None:
        return _format_turns(_attach_content(paths_df, content_df), trained_role)

    def filter_by_hot_keys(how: str) -> list[DataFrame]:
        return [
            lookup_join(
                df, hot_keys_df.select("conv_id"), "conv_id", how, null_safe=True
            )
            for df in (paths_df, content_df)
        ]

    # Trees too large for one task use a salted join per message, so only their selected paths are co-located.
    hot_paths_df, hot_content_df = filter_by_hot_keys("left_semi")
    hot_turns_df = salted_join(
        hot_paths_df, hot_content_df.distinct(), CONTENT_KEY, "inner", null_safe=True
    )
    return _format_turns(hot_turns_df, trained_role).union(
        _format_turns(_attach_content(*filter_by_hot_keys("left_anti")), trained_role)
    )


def _select_best_paths(messages: DataFrame, max_branches: int | None) -> DataFrame:
    """Return ``height`` and ``content`` for each message on the top paths, with the path's ``rank`` and ``score``."""
    paths_df = materialize_and_cleanup(
        messages.sparkSession,
        lambda: _join_on_message(_paths(messages), messages.drop("parent_id")),
    )
    scored_df = paths_df.groupBy(BRANCH_KEY).agg(
        *named_exprs(score="avg(nanvl(score, NULL))", rooted="bool_or(is_root)")
    )
    scored_df = scored_df.where("rooted")
    order_by = [F.round("score", 9).desc_nulls_last(), col("leaf_id")]
    if max_branches is None:
        ranked_df = with_running_totals(
            scored_df.withColumn("tree", struct("conv_id")),
            order_by,
            ["tree"],
            rank="1",
        )
    else:
        ranked_df = top_k(scored_df, ["conv_id"], order_by, max_branches)
    selected_df = materialize(
        ranked_df.selectExpr(*BRANCH_KEY, "bigint(rank) AS rank", "score")
    )
    return salted_join(
        paths_df.select(*BRANCH_KEY, "height", "content"),
        selected_df,
        BRANCH_KEY,
        "inner",
        null_safe=True,
    )


def _attach_content(paths_df: DataFrame, content_df: DataFrame) -> DataFrame:
    """Add role and text to each path row. Unlike a join, this keeps rows partitioned by conversation for formatting."""
    combined_df = paths_df.unionByName(
        content_df, allowMissingColumns=True
    ).repartition("conv_id")
    content_first_window = Window.partitionBy(CONTENT_KEY).orderBy(
        asc_nulls_first("height")
    )
    turns_df = combined_df.withColumns(
        {name: first(name).over(content_first_window) for name in ("role", "text")}
    )
    return turns_df.where("height IS NOT NULL")


def _paths(messages: DataFrame) -> DataFrame:
    """Return one row per leaf and message on its path to the root, with ``height`` above the leaf and ``is_root``.

    Uses pointer jumping: ``jumps_df`` maps each message to its ancestor ``stride`` levels up. Each self-join
    doubles both the stride and the resolved length of every path, so a depth of a million takes twenty joins.
    """
    ids_df = messages.select(MESSAGE_KEY)
    edges_df = messages.selectExpr(
        "conv_id", "message_id AS origin", "parent_id AS message_id"
    )
    edges_df = edges_df.where("message_id IS NOT NULL")
    jumps_df, metrics = materialize_with_metrics(
        salted_join(edges_df, ids_df, MESSAGE_KEY, "left_semi", null_safe=True),
        jumps="count(*)",
    )
    non_roots_df = jumps_df.selectExpr(
        "conv_id", "origin AS message_id", "false AS is_root"
    )
    leaves_df = salted_join(
        ids_df,
        jumps_df.select(MESSAGE_KEY).distinct(),
        MESSAGE_KEY,
        "left_anti",
        null_safe=True,
    )
    paths_df = materialize(
        leaves_df.selectExpr(
            "conv_id", "message_id AS origin", "message_id", "0L AS height"
        )
    )

    stride, prev_jump_count = 1, None
    # Cycles keep the jump count from reaching zero, so also stop once it no longer decreases.
    while metrics["jumps"] not in (0, prev_jump_count):
        ancestors_df = jumps_df.selectExpr(
            "conv_id", "origin AS message_id", "message_id AS ancestor"
        )
        advanced_df = _join_on_message(
            paths_df.unionByName(jumps_df, allowMissingColumns=True), ancestors_df
        )
        advanced_df = advanced_df.selectExpr(
            "conv_id",
            "origin",
            "ancestor AS message_id",
            f"height + {stride} AS height",
        )
        stride = 2 * stride
        prev_jump_count = metrics["jumps"]
        advanced_df, metrics = materialize_with_metrics(
            advanced_df, jumps="count_if(height IS NULL)"
        )
        paths_df = paths_df.unionByName(advanced_df.where("height IS NOT NULL"))
        jumps_df = advanced_df.where("height IS NULL")
    paths_df = salted_join(paths_df, non_roots_df, MESSAGE_KEY, null_safe=True).fillna(
        {"is_root": True}
    )
    return paths_df.withColumnRenamed("origin", "leaf_id")


def _join_on_message(paths_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join on the message key, salted because messages near a root appear on many paths and cause skew."""
    return salted_join(paths_df, lookup_df, MESSAGE_KEY, "inner", null_safe=True)


def _format_turns(turns_df: DataFrame, trained_role: str) -> DataFrame:
    body = _escape(col("text"), TEXT_ESCAPES)
    header = concat(lit(TURN_START), _escape(col("role"), ROLE_ESCAPES), lit(ROLE_END))
    turns_df = turns_df.withColumns(
        {"head_chars": length(header), "written": concat(header, body, lit(TURN_END))}
    )
    end_offset = F.sum(length("written")).over(
        Window.partitionBy(BRANCH_KEY).orderBy(desc("height"))
    )
    span_sql = f"struct(end - length(written) + head_chars AS start, end - {len(TURN_END)} AS end)"
    return (
        turns_df.withColumn("end", end_offset)
        .groupBy(*BRANCH_KEY, "rank", "score")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(end, written))).written, '')"
            ).alias("text"),
            sort_array(
                collect_list(when(col("role") == trained_role, expr(span_sql)))
            ).alias("loss_spans"),
        )
    )


def _escape(text: Column, escapes: dict[str, str]) -> Column:
    return reduce(
        lambda acc, raw: replace(acc, lit(raw), lit(escapes[raw])), escapes, text
    )


def _unescape(text: Column, escapes: dict[str, str]) -> Column:
    return reduce(
        lambda acc, raw: replace(acc, lit(escapes[raw]), lit(raw)),
        reversed(escapes),
        text,
    )
