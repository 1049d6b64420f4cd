"""Views of stored chat messages, deduplicated and ordered only by ``turn``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    element_at,
    flatten,
    floor,
    lit,
    posexplode,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from lakelore.functions.text import or_empty, preview
from lakelore.operators.ordering import top_n_per_group

MESSAGE_KEY = ["session_id", "turn"]
RECENT_MESSAGES = 6
PREVIEW_WIDTH = 100
TURNS_PER_PAGE = 128

DIGEST_SCHEMA = """
    session_id bigint, messages bigint,
    recent array<struct<turn:int, role:string, preview:string>>"""


def _paginate_messages(messages_df: DataFrame, line_col: Column) -> DataFrame:
    """Group each session's distinct messages into sorted pages of ``TURNS_PER_PAGE`` turns."""
    page = floor(col("turn") / TURNS_PER_PAGE).alias("page")
    entries = sort_array(collect_set(struct("turn", "role", line_col.alias("line"))))
    return messages_df.groupBy("session_id", page).agg(entries.alias("entries"))


def conversation_history(messages_df: DataFrame) -> DataFrame:
    """For each message, return all earlier messages in its session as ``role: content`` lines.

    Output size is quadratic in session length, so the session window builds only one history per
    page. Pages are then repartitioned before being exploded into per-message histories.
    """
    line_col = concat("role", lit(": "), or_empty("content"))
    window = Window.partitionBy("session_id").orderBy("page")
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_page_lines = F.slice("entries.line", 1, col("place"))
    return (
        _paginate_messages(messages_df, line_col)
        .withColumns(
            {
                "earlier": collect_list(array_join("entries.line", "\n")).over(window),
                "earlier_count": zeroifnull(F.sum(size("entries")).over(window)),
            }
        )
        .repartition("session_id", "page")
        .select("*", posexplode("entries").alias("place", "entry"))
        .select(
            "session_id",
            "entry.turn",
            "entry.role",
            (col("earlier_count") + col("place")).alias("history_count"),
            concat_ws("\n", "earlier", preceding_page_lines).alias("history"),
        )
    )


def build_transcripts(messages_df: DataFrame) -> DataFrame:
    """Return each session's concatenated ``history``, ``memory_size`` and ``last_turn``."""
    page = struct("page", array_join("entries.line", "\n").alias("text"))
    return (
        _paginate_messages(messages_df, or_empty("content"))
        .groupBy("session_id")
        .agg(
            array_join(sort_array(collect_list(page))["text"], "\n").alias("history"),
            F.sum(size("entries")).alias("memory_size"),
            F.max(array_max("entries.turn")).cast("long").alias("last_turn"),
        )
    )


def _last_messages(messages_df: DataFrame, n: int, width: int) -> DataFrame:
    """Collect each session's last ``n`` messages into the ``recent`` array, oldest first."""
    preview_col = preview(or_empty("content"), width).alias("preview")
    deduplicated_df = messages_df.select(*MESSAGE_KEY, "role", preview_col).distinct()
    return (
        top_n_per_group(deduplicated_df, ["session_id"], [desc("turn")], n)
        .groupBy("session_id")
        .agg(
            sort_array(collect_list(struct("turn", "role", "preview"))).alias("recent")
        )
    )


def recent_messages(
    messages_df: DataFrame, n: int = RECENT_MESSAGES, width: int = PREVIEW_WIDTH
) -> DataFrame:
    """Return each session's last ``n`` messages, truncated and numbered from oldest to newest."""
    return (
        _last_messages(messages_df, n, width)
        .select("session_id", posexplode("recent").alias("place", "message"))
        .select("session_id", (col("place") + 1).alias("position"), "message.*")
    )


def digests(new_messages: DataFrame) -> DataFrame:
    """Return each session's message count and most recent messages as ``DIGEST_SCHEMA``.

    The input must already be deduplicated.
    """
    counts = new_messages.groupBy("session_id").agg(count("*").alias("messages"))
    return counts.join(
        _last_messages(new_messages, RECENT_MESSAGES, PREVIEW_WIDTH), "session_id"
    )


def merge_digests(parts: DataFrame) -> DataFrame:
    """Merge the digests of a small number of disjoint message batches."""
    newest_first = sort_array(flatten(collect_list("recent")), asc=False)
    return parts.groupBy("session_id").agg(
        F.sum("messages").alias("messages"),
        reverse(F.slice(newest_first, 1, RECENT_MESSAGES)).alias("recent"),
    )


def format_digests(digests_df: DataFrame) -> DataFrame:
    """Format digests for display, with the last turn and role and one line per recent message."""
    last_message = element_at("recent", -1)
    lines = transform(
        "recent", lambda msg: concat(msg["role"], lit(": "), msg["preview"])
    )
    return digests_df.select(
        "session_id",
        "messages",
        last_message["turn"].alias("last_turn"),
        last_message["role"].alias("last_role"),
        array_join(lines, "\n").alias("recent"),
    )
