"""Conversations as training texts of a limited length.

Running sums of the turns' tokens cut a conversation where a turn ends. Every
window begins with the conversation's system turn and repeats a few turns
from the window before it, so that a reply keeps its context. Only the assistant's turns
that are new in a window are learned from, so each counts once.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break. Text that looks like such a mark gets a
backslash after its ``<`` (one more if it has some), which reading takes away again.

Turns are rows and windows are short lists of rows: no step holds a whole
conversation at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_TOKENS = 2048
HISTORY_TOKENS = 512

START, END, BREAK = "<|im_start|>", "<|im_end|>\n", "<|br|>"
# Start mark, role, two line breaks and end mark.
_MARK_TOKENS = 5
# A turn's own characters besides those of role and text.
_MARK_CHARS = len(START) + 1 + len(END)


def text_tokens(text: str) -> Column:
    """An estimate of a text's tokens: one for every four characters of a word, and one for every other sign."""
    return F.expr(rf"regexp_count({text}, '[\\p{{L}}\\p{{M}}\\p{{N}}]{{1,4}}|[^\\s\\p{{L}}\\p{{M}}\\p{{N}}]')")


def escaped(text: str) -> Column:
    """SQL text column whose marks can no longer be taken for the template's."""
    return F.expr(rf"regexp_replace({text}, '<(\\\\*)\\|', '<\\\\$1|')")


_ESCAPED = r"'<\\\\(\\\\*)\\|', '<$1|'"


def unescaped(text: str) -> Column:
    """The inverse of :func:`escaped`."""
    return F.expr(f"regexp_replace({text}, {_ESCAPED})")


def unescaped_parts(texts: str) -> Column:
    """Escaped texts of an array, each read back on its own and then joined."""
    return F.expr(f"array_join(transform({texts}, x -> regexp_replace(x, {_ESCAPED})), '')")


def format_windows(turns: DataFrame, tokens: Column | None = None, size: int = WINDOW_TOKENS, history: int = HISTORY_TOKENS) -> DataFrame:
    r"""Cut conversations (conv_id, turn, role, text) into formatted windows.

    Columns: conv_id, window (0, 1, ...), text, repeated (leading characters
    that stand in an earlier window), loss (start and length, in characters,
    of each text to learn from) and tokens. ``tokens`` counts those of column
    ``text``; a few are added for a turn's marks.

    A window holds at most ``size`` tokens, unless the system turn and one more turn
    alone exceed it; a turn is never cut, however long. A system turn counts as one
    only where it comes first. At most ``history`` tokens are repeated besides it.
    Turns follow each other by turn (nulls first), then role and text; rows that repeat
    are turns of their own. Null roles and texts are empty. Rows without a conv_id
    form one conversation. An empty table gives no windows.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    until = by_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("tokens", (tokens if tokens is not None else text_tokens("text")).cast("long") + _MARK_TOKENS)
    rows = rows.select(
        "*",
        F.sum("tokens").over(until).alias("stop"),
        F.first(F.expr("if(role = 'system', tokens, 0L)")).over(until).alias("system"),
    )
    # New turns share what the system turn and the history leave; a turn belongs where it ends.
    rows = rows.withColumn("room", F.greatest(F.lit(1), size - history - F.col("system")))
    said = F.struct(
        (F.col("stop") - F.col("tokens")).alias("start"),
        "stop",
        (F.col("role") == "assistant").alias("learned"),
        F.replace(escaped("role"), F.lit("\n"), F.lit(BREAK)).alias("role"),
        escaped("text").alias("text"),
    )
    cells = rows.select("conv_id", "turn", "system", "room", F.expr("(stop - 1) div room").alias("cell"), said.alias("said"))
    cells = cells.groupBy("conv_id", "cell").agg(F.first("system").alias("system"), F.first("room").alias("room"), F.sort_array(F.collect_list("said")).alias("new"))
    # The first turn of a cell may begin before it; where it leaves too little room, it stands alone.
    alone = "size(new) > 1 and element_at(new, -1).stop - new[0].start > room"
    windows = cells.select("conv_id", "cell", "system", F.posexplode(F.expr(f"if({alone}, array(slice(new, 1, 1), slice(new, 2, size(new))), array(new))")).alias("half", "new"))

    in_order = Window.partitionBy("conv_id").orderBy("cell", "half")
    windows = windows.select(
        "conv_id",
        "new",
        (F.row_number().over(in_order) - 1).alias("window"),
        F.lag("new").over(in_order).alias("before"),
        F.first(F.expr("if(system > 0, slice(new, 1, 1), slice(new, 1, 0))")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("head"),
        "system",
    )
    left = f"least({history}, {size} - system - (element_at(new, -1).stop - new[0].start))"
    windows = windows.withColumn(
        "old", F.expr(f"if(window = 0, slice(new, 1, 0), concat(head, filter(before, x -> x.start >= greatest(system, new[0].start - {left}))))")
    )
    written = f"x -> concat('{START}', x.role, '\\n', x.text, '<|im_end|>\\n')"
    windows = windows.withColumn("said", F.expr(f"array_join(transform(old, {written}), '')")).withColumn("says", F.expr(f"array_join(transform(new, {written}), '')"))
    # A turn's text begins after those before it, its start mark and its role.
    length = f"{_MARK_CHARS} + char_length(x.role) + char_length(x.text)"
    begins = f"aggregate(slice(new, 1, i), char_length(said), (n, x) -> n + {length})"
    places = f"transform(new, (y, i) -> if(y.learned, struct({begins} + {len(START) + 1} + char_length(y.role) as start, char_length(y.text) as length), null))"
    return windows.select(
        "conv_id",
        "window",
        F.concat("said", "says").alias("text"),
        F.char_length("said").alias("repeated"),
        F.expr(f"filter({places}, x -> x is not null)").alias("loss"),
        F.expr("aggregate(concat(old, new), 0L, (n, x) -> n + x.stop - x.start)").alias("tokens"),
    )


def read_new_turns(windows: DataFrame) -> DataFrame:
    """What each window adds, read back from its text.

    Columns: conv_id, window, n_turns, turns (role, line break, text and line
    break for each new turn), learned (the texts under the loss mask, joined) and
    chars (those of the whole window).
    """
    read = windows.select(
        "conv_id",
        "window",
        F.expr("substring(text, repeated + 1)").alias("new"),
        unescaped_parts("transform(loss, x -> substring(text, x.start + 1, x.length))").alias("learned"),
        F.char_length("text").alias("chars"),
    )
    marked = read.withColumn("marked", F.expr(f"replace(replace(replace(new, '{START}', ''), '<|im_end|>\\n', '\\n'), '{BREAK}', '\\n')"))
    n_turns = F.expr(f"(char_length(new) - char_length(replace(new, '{START}', ''))) div {len(START)}")
    return marked.select("conv_id", "window", n_turns.alias("n_turns"), unescaped("marked").alias("turns"), "learned", "chars")
