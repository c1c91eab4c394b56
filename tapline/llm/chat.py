"""Conversations as training samples of limited length.

A turn is written as ``<|start|>role``, a line break, its text and
``<|end|>``.  Control strings inside a text, of this template or of other
common ones, get a backslash before their last character, so that no text can
open or close a turn; reading removes it again.

A conversation longer than the budget is cut between turns: a running sum of
turn lengths tells where the next sample has to start.  Every sample starts
with the conversation's system turn and repeats the last turns before its own,
as far as :data:`HISTORY` words and the budget go.  The loss covers what the
assistant says in the sample's own turns, so each answer is learned once.

Lengths are counted in words: built-in functions can't run a tokenizer.  Set
the budget to the model's tokens divided by its usual tokens per word.

Only built-in functions run.  A conversation's turns meet in one task, as they
do in the samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapline.llm.text import word_count

#: Words of the turns of one sample, and of the turns repeated before them.
BUDGET, HISTORY = 256, 64

START, END = "<|start|>", "<|end|>"
CONTROL = r"(</?s|\[/?INST|<</?SYS>|<\|[A-Za-z_]*\|)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL + r"(\\*)([>\]])", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL + r"(\\*)\\([>\]])", "$1$2$3")


def cut_windows(turns: Column, reserved: Column, budget: int, history: int) -> Column:
    """Where the samples of a conversation start (from 1): each takes turns as
    long as they fit beside the reserved words."""
    room = F.lit(budget - history) - reserved

    def take(state: Column, turn: Column) -> Column:
        fits = (state["words"] == 0) | (state["words"] + turn["words"] <= room)
        return F.struct(
            (state["place"] + 1).alias("place"),
            F.when(fits, state["words"] + turn["words"]).otherwise(turn["words"]).alias("words"),
            F.when(fits, state["starts"]).otherwise(F.array_append(state["starts"], state["place"])).alias("starts"),
        )

    first = F.struct(F.lit(1).alias("place"), F.lit(0).cast("long").alias("words"), F.array(F.lit(1)).alias("starts"))
    return F.aggregate(turns, first, take, lambda state: state["starts"])


def recent_turns(turns: Column, limit: Column) -> Column:
    """How many of the last turns have at most ``limit`` words together."""

    def take(state: Column, turn: Column) -> Column:
        words = state["words"] + turn["words"]
        return F.struct(words.alias("words"), (state["count"] + (words <= limit).cast("int")).alias("count"))

    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("count"))
    return F.aggregate(F.reverse(turns), start, take, lambda state: state["count"])


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conv_id, sample, formatted, repeated, loss``: one row per sample.

    ``repeated`` is the number of leading turns that an earlier sample has,
    ``loss`` the ``start`` and ``length`` (code points, from 0) of what is
    learned.  A sample has at most ``budget`` words, the system turn and the
    history included, unless a single turn beside the system turn has more.
    Every turn counts one word more than its text, for its role.

    Turns are ordered by ``turn`` (null first), then role and text; repeated
    rows are turns of their own.  Null texts and roles are empty, a line break
    in a role becomes a blank.  A null ``conv_id`` is a conversation, too.
    Extra columns are ignored.
    """
    role, text = F.translate(F.coalesce("role", F.lit("")), "\n", " "), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", role.alias("role"), text.alias("text"), (word_count(text) + 1).alias("words"))
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    said = F.col("turns")
    chats = chats.withColumn("system", F.array_position(F.transform(said, lambda t: t["role"]), "system").cast("int"))
    chats = chats.withColumn("reserved", F.coalesce(F.get(said, F.col("system") - 1)["words"], F.lit(0)))
    chats = chats.withColumn("starts", cut_windows(said, F.col("reserved"), budget, history))

    def sample(start: Column, number: Column) -> Column:
        end = F.coalesce(F.get("starts", number + 1), F.size(said) + 1)
        own = F.slice(said, start, end - start)
        words = F.aggregate(own, F.lit(0).cast("long"), lambda total, t: total + t["words"])
        has_system = (F.col("system") > 0) & (F.col("system") < start)
        # Every turn has a word at least, so no more turns than words are looked at.
        back = F.greatest(start - history, F.when(has_system, F.col("system") + 1).otherwise(1))
        limit = F.least(F.lit(history), F.lit(budget) - F.col("reserved") - words)
        count = recent_turns(F.slice(said, back, start - back), limit)
        again = F.concat(F.slice(said, F.greatest("system", F.lit(1)), has_system.cast("int")), F.slice(said, start - count, count))
        return F.struct(number.cast("long").alias("sample"), again.alias("again"), own.alias("own"))

    samples = chats.select("conv_id", F.explode(F.transform("starts", sample)).alias("s")).select("conv_id", "s.*")

    def written(own: bool):
        def write(t: Column) -> Column:
            head = F.concat(F.lit(START), escape(t["role"]), F.lit("\n"))
            learned = (t["role"] == "assistant") & F.lit(own)
            return F.struct(F.length(head).alias("head"), learned.alias("learned"), F.concat(head, escape(t["text"]), F.lit(END)).alias("written"))

        return write

    parts = F.concat(F.transform("again", written(False)), F.transform("own", written(True)))
    samples = samples.select("conv_id", "sample", F.size("again").alias("repeated"), parts.alias("parts"))

    def step(state: Column, part: Column) -> Column:
        span = F.struct((state["at"] + part["head"]).alias("start"), (F.length(part["written"]) - part["head"] - len(END)).alias("length"))
        loss = F.when(part["learned"], F.array_append(state["loss"], span)).otherwise(state["loss"])
        return F.struct((state["at"] + F.length(part["written"])).alias("at"), loss.alias("loss"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    return samples.select(
        "conv_id",
        "sample",
        F.array_join(F.transform("parts", lambda p: p["written"]), "").alias("formatted"),
        "repeated",
        F.aggregate("parts", start, step, lambda s: s["loss"]).alias("loss"),
    )


def read_chats(samples: DataFrame) -> DataFrame:
    """What :func:`format_chats` wrote, read back from its samples:
    ``conv_id, turns, learned, formatted_chars`` with every turn
    (``role, text``) once and in order, and the text under the loss."""
    pieces = F.filter(F.split("formatted", r"<\|end\|>"), lambda p: p != "")
    own = F.slice(pieces, F.col("repeated") + 1, F.greatest(F.size(pieces) - F.col("repeated"), F.lit(0)))

    def turn(piece: Column) -> Column:
        body = F.substring(piece, F.lit(len(START) + 1), F.length(piece))
        role = F.substring_index(body, "\n", 1)
        text = F.substring(body, F.length(role) + 2, F.length(body))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    read = samples.select(
        "conv_id",
        F.length("formatted").cast("long").alias("chars"),
        F.struct("sample", F.transform(own, turn).alias("turns"), learned.alias("learned")).alias("part"),
    )
    whole = read.groupBy("conv_id").agg(F.array_sort(F.collect_list("part")).alias("parts"), F.sum("chars").alias("formatted_chars"))
    return whole.select(
        "conv_id",
        F.flatten(F.transform("parts", lambda p: p["turns"])).alias("turns"),
        F.array_join(F.flatten(F.transform("parts", lambda p: p["learned"])), "").alias("learned"),
        "formatted_chars",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars`` of the formatted conversations, to compare them with
    their source without keeping a second copy of the texts."""
    read = read_chats(format_chats(turns))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
