"""Chat formatting: conversations as training texts of bounded length with a loss mask.

A conversation becomes one or more windows of whole turns. Prefix sums of the turns' lengths
tell where the budget is full; the next window then starts with the system turn and the last
few turns before it, so the model sees what the reply refers to. Only assistant texts carry
loss, and each only where it is new: repeated turns are context. A turn that exceeds the budget
gets a window of its own and is never cut.

Turns are marked with control strings. Where a text or role contains the start of one, it is
escaped with a further bar, so no text can pretend to be markup and reading back gives the
original. Tokens are estimated from characters.

A null text or role counts as empty. Turns are ordered by number, then role and text, so
repeated ones stay, side by side. Rows without a conversation id form one conversation. All
turns of a conversation meet in one row, as its text requires; conversations are dealt by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.llm.columns import let, running_sums

START, END = "<|im_start|>", "<|im_end|>\n"
CHARS_PER_TOKEN = 4
BUDGET_TOKENS = 2048
#: What a window may repeat of the turns before it.
HISTORY_TOKENS, HISTORY_TURNS = 512, 6


def escape(text: Column) -> Column:
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n")))


def _windows(ends: Column, system: Column) -> Column:
    """The windows of a conversation, from the ends of its turns in characters.

    ``system`` is 1 if the first turn goes into every window, else 0. Each window has the first
    turn it shows beside that one, and the first that is new.
    """
    budget, history = BUDGET_TOKENS * CHARS_PER_TOKEN, HISTORY_TOKENS * CHARS_PER_TOKEN
    fixed = F.when(system == 1, F.get(ends, F.lit(0))).otherwise(0)

    def begin(i: Column) -> Column:  # of turn i
        return F.coalesce(F.get(ends, i - 1), F.lit(0))

    def add(cuts: Column, i: Column) -> Column:
        last, end = F.get(cuts, F.size(cuts) - 1), F.get(ends, i)
        room = F.least(F.lit(history), F.lit(budget) - fixed - (end - begin(i)))
        earlier = F.filter(F.sequence(F.greatest(system, i - HISTORY_TURNS), i), lambda j: (j == i) | (begin(i) - begin(j) <= room))
        cut = F.struct(F.array_min(earlier).alias("first"), i.alias("new"))
        full = (fixed + end - begin(last["first"]) > budget) & (i > F.greatest(last["new"], system))
        return F.when(full, F.concat(cuts, F.array(cut))).otherwise(cuts)

    whole = F.array(F.struct(system.alias("first"), F.lit(0).alias("new")))
    return F.aggregate(F.sequence(F.lit(0), F.size(ends) - 1), whole, add)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per window: the conversation, the number of the ``window``, its ``text``, the
    places under ``loss`` in it (``start`` and ``end``, exclusive) and how many of its turns are ``repeated``."""
    empty = F.lit("")
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role).cast("string"), empty).alias("role"),
                   F.coalesce(F.col(text), empty).alias("text"))
    talks = turns.groupBy(F.col(conversation).alias(conversation)).agg(F.sort_array(F.collect_list(one)).alias("turns"))
    marked = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")).alias("head"), escape(t["text"]).alias("body"),
        (t["role"] == "assistant").alias("target")))
    talks = talks.select(conversation, marked.alias("turns"), (F.get("turns", F.lit(0))["role"] == "system").cast("int").alias("system"))

    def size(t: Column) -> Column:
        return F.length(t["head"]) + F.length(t["body"]) + len(END)

    talks = talks.withColumn("ends", running_sums(F.transform("turns", size)))
    talks = talks.withColumn("cuts", _windows(F.col("ends"), F.col("system")))
    cut, until = F.col("cut"), F.coalesce(F.get("cuts", F.col("window") + 1)["new"], F.size("turns"))
    shown = F.concat(F.slice("turns", F.lit(1), F.col("system")), F.slice("turns", cut["first"] + 1, until - cut["first"]))

    def places(fixed: Column) -> Column:
        """Assistant texts from the first new turn on, by their places in the window."""
        new = F.greatest(cut["new"], F.col("system"))
        shift = fixed - F.coalesce(F.get("ends", cut["first"] - 1), F.lit(0))
        spans = F.transform(F.slice("turns", new + 1, until - new), lambda t, i: F.struct(
            t["target"].alias("target"), (F.get("ends", new + i) + shift - len(END) - F.length(t["body"])).alias("start"),
            (F.get("ends", new + i) + shift - len(END)).alias("end")))
        return F.transform(F.filter(spans, lambda s: s["target"]), lambda s: F.struct(s["start"], s["end"]))

    # No conversation lacks a cut. The outer form keeps Spark from filtering on that, which would compute the sums anew for each turn.
    return talks.select("*", F.posexplode_outer("cuts").alias("window", "cut")).select(
        conversation, "window",
        F.array_join(F.transform(shown, lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("text"),
        let(F.when(F.col("system") == 1, F.get("ends", F.lit(0))).otherwise(0), places).alias("loss"),
        F.when(F.col("window") == 0, 0).otherwise(F.col("system") + cut["new"] - cut["first"]).alias("repeated"))


def read_windows(windows: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation, read back from its windows: its ``turns`` (role and text), each
    once, the texts under ``loss``, and the length of all windows, ``formatted_chars``."""
    parts = F.split("text", r"<\|im_end\|>\n", -1)
    turns = F.transform(F.slice(parts, F.col("repeated") + 1, F.size(parts) - 1 - F.col("repeated")), lambda p: let(
        F.locate("\n", p), lambda line: F.struct(
            _unescape_role(F.substr(p, F.lit(len(START) + 1), line - len(START) - 1)).alias("role"),
            unescape(F.substr(p, line + 1)).alias("text"))))
    loss = F.transform("loss", lambda s: unescape(F.substr("text", s["start"] + 1, s["end"] - s["start"])))
    read = windows.select(conversation, F.struct("window", turns.alias("turns"), loss.alias("loss")).alias("part"), F.length("text").alias("chars"))
    talks = read.groupBy(conversation).agg(F.sort_array(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    return talks.select(conversation, F.flatten("parts.turns").alias("turns"), F.flatten("parts.loss").alias("loss"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations, read them back, and give what was read as counts and digests."""

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join("loss", "")
    return read_windows(format_conversations(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(lines).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), digest(loss).alias("loss_sha256"), "formatted_chars")
