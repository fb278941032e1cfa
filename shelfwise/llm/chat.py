"""Chat conversations as training text in windows of a token budget.

Every turn is rendered between control strings. Prefix sums of the turns' token counts choose where a
conversation is cut: always between turns, each span as long as the budget allows. A window is the
conversation's leading system turn, as much of the turns before the span as fits (at most
``history_turns``), and the span. The loss mask covers the assistants' texts in the span and
leaves out the repeated ones, so every assistant text is a target exactly once.

Control strings inside roles and texts, this template's and those of other common ones, get a
backslash after their first character; ``unescaped`` takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What may follow the first character, "<" or "[", of a control string.
REST = r"(\|(?:im_start|im_sep|im_end|endoftext|startoftext)\|>|/?s>|/?INST\]|</?SYS>>)"
TOKEN = r"[\p{L}\p{M}]+|\p{N}|[^\s\p{L}\p{M}\p{N}]"


def escaped(text: Column) -> Column:
    """``text`` without control strings: one more backslash after the first character of each."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + REST, r"$1$2$3")


def chat_windows(turns: DataFrame, budget: int = 1024, history_turns: int = 4, tokens: Column | None = None,
                 conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row per window: ``(conversation, window, text, n_turns, n_repeated, n_tokens, loss)``.

    ``n_repeated`` turns at the start of the text stand in an earlier window already; ``loss`` is an
    array of ``(start, length)`` in characters, ``start`` from 0. A window exceeds the budget only
    where its system turn and a single turn do. ``tokens`` counts a turn's tokens and defaults to its words,
    digits and symbols.

    Null roles and texts count as empty. Turns are ordered by number, null first, then by role and
    text; repeated rows are turns of their own. A null conversation id is an id like any other,
    other columns are left out, and an empty table gives an empty result. A conversation is one
    training record and must fit a task's memory; nothing else is gathered.
    """
    body = escaped(F.coalesce(text, F.lit("")))
    count = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(TOKEN)) if tokens is None else tokens
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("at"),
                        escaped(F.coalesce(role, F.lit(""))).alias("role"), body.alias("body"),
                        (count + 3).cast("long").alias("tokens"))
    head = F.concat(F.lit(START), "role", F.lit(BODY))
    rows = rows.withColumn("head", F.length(head)).withColumn("shown", F.concat(head, "body", F.lit(END)))
    order = Window.partitionBy("id").orderBy("at", "role", "body")
    rows = rows.withColumn("n", F.row_number().over(order))
    system = (F.col("n") == 1) & (F.col("role") == "system")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("system", system)
            .withColumn("tokens_upto", F.sum(F.when(F.col("system"), 0).otherwise(F.col("tokens"))).over(upto))
            .withColumn("chars_upto", F.sum(F.length("shown")).over(upto)))
    fields = ["n", "system", "role", "shown", "head", "tokens", "tokens_upto", "chars_upto"]
    talks = rows.groupBy("id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("turns"))
    talks = talks.select("id", F.filter("turns", lambda t: t["system"]).alias("system"),
                         F.filter("turns", lambda t: ~t["system"]).alias("turns"))
    room = F.lit(budget) - F.coalesce(F.get(F.transform("system", lambda t: t["tokens"]), F.lit(0)), F.lit(0))
    talks = talks.withColumn("room", room).withColumn("starts", _span_starts(F.col("turns"), F.col("room")))
    spans = talks.select("*", F.posexplode("starts").alias("window", "start"))
    length = F.coalesce(F.get("starts", F.col("window") + 1), F.size("turns") + 1) - F.col("start")
    spans = (spans.withColumn("span", F.slice("turns", F.col("start"), length))
             .withColumn("history", _history(history_turns)).drop("turns", "starts"))
    return _rendered(spans).withColumnRenamed("id", conversation)


def _span_starts(turns: Column, room: Column) -> Column:
    """Positions, from 1, of the turns that open a span: those whose prefix sum would overflow the open one."""
    opening = F.struct(F.lit(0).cast("long").alias("before"), F.array(F.lit(1)).alias("starts"),
                       F.lit(1).alias("at"))

    def step(state: Column, turn: Column) -> Column:
        before = turn["tokens_upto"] - turn["tokens"]
        full = (turn["tokens_upto"] - state["before"] > room) & (before > state["before"])
        return F.struct(F.when(full, before).otherwise(state["before"]).alias("before"),
                        F.when(full, F.array_append(state["starts"], state["at"])).otherwise(state["starts"]).alias("starts"),
                        (state["at"] + 1).alias("at"))
    return F.aggregate(turns, opening, step)["starts"]


def _history(most: int) -> Column:
    """The last turns before the span that fit beside it, at most ``most``."""
    count = F.least(F.lit(most), F.col("start") - 1)
    recent = F.slice("turns", F.col("start") - count, count)
    last = F.try_element_at("span", F.lit(-1))["tokens_upto"]
    return F.filter(recent, lambda t: last - t["tokens_upto"] + t["tokens"] <= F.col("room"))


def _rendered(spans: DataFrame) -> DataFrame:
    """Windows as text with their loss spans."""
    turns = F.concat("system", "history", "span")
    again = F.size("history") + F.when(F.col("window") > 0, F.size("system")).otherwise(0)
    lead = F.coalesce(F.get(F.transform("system", lambda t: F.length(t["shown"])), F.lit(0)), F.lit(0))
    shown = F.concat("history", "span")
    first = F.get(shown, F.lit(0))
    origin = first["chars_upto"] - F.length(first["shown"])
    targets = F.filter("span", lambda t: t["role"] == "assistant")
    loss = F.transform(targets, lambda t: F.struct(
        (lead + t["chars_upto"] - F.length(t["shown"]) - origin + t["head"]).cast("long").alias("start"),
        (F.length(t["shown"]) - t["head"] - len(END)).cast("long").alias("length")))
    total = F.aggregate(turns, F.lit(0).cast("long"), lambda s, t: s + t["tokens"])
    return spans.select("id", "window", F.array_join(F.transform(turns, lambda t: t["shown"]), "").alias("text"),
                        F.size(turns).alias("n_turns"), again.alias("n_repeated"), total.alias("n_tokens"),
                        loss.alias("loss"))


def read_back(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``(conversation, turns, targets, formatted_chars)`` from the windows' texts and loss spans alone.

    ``turns`` holds each turn's ``(role, text)`` once and ``targets`` the texts under the loss mask, both
    unescaped and in order.
    """
    parts = F.slice(F.split("text", r"<\|im_end\|>", -1), F.col("n_repeated") + 1, F.col("n_turns") - F.col("n_repeated"))
    turns = F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, len(START) + 1, 2**31 - 1), BODY, 1)).alias("role"),
        unescaped(F.substring_index(p, BODY, -1)).alias("text")))
    targets = F.transform("loss", lambda s: unescaped(F.col("text").substr((s["start"] + 1).cast("int"),
                                                                        s["length"].cast("int"))))
    read = windows.select(F.col(conversation), F.struct("window", turns.alias("turns"), targets.alias("targets"),
                                                        F.length("text").alias("chars")).alias("part"))
    whole = read.groupBy(conversation).agg(F.array_sort(F.collect_list("part")).alias("parts"))
    return whole.select(conversation, F.flatten("parts.turns").alias("turns"),
                        F.flatten("parts.targets").alias("targets"),
                        F.aggregate("parts.chars", F.lit(0).cast("long"), lambda s, n: s + n).alias("formatted_chars"))
