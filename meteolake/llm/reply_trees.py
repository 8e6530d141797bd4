r"""Training conversations from trees of replies.

Messages point to the one they answer. Every path from a tree's first message to a last
reply is a branch, and branches are ranked by the sum of their messages' scores. Each
branch that is kept becomes one conversation.

Paths are found by self-joins in which every step doubles its reach: a message first knows
its parent, then the message two above it, then four. A branch collects its messages the
same way, so a thousand turns take ten steps, not a thousand.

A turn is written as ``<|turn|>role<|text|>text<|end|>`` and a line feed. Control strings
start with ``<|``. Where a role or text holds that, or the same with backslashes between,
one backslash more is put in, and reading takes it out again. Nothing else is changed, so
ordinary text, code included, stays as it is.

``loss_spans`` are the byte ranges of the answers in the UTF-8 conversation.

Messages without a parent, or with one that isn't in the tree, start their tree's branches.
Messages that answer each other in a circle have no start and are in no branch. Null roles
and texts are read as empty ones, null scores as 0. Messages without an id can't be placed
and are left out, and of several with one id in a tree, one stays. Extra columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.llm.storage import stored

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNT_ROLE = "assistant"
KEY = ["tree", "id"]


def escaped(text: Column) -> Column:
    """The text with one backslash more in everything that could be read as a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text as it was before ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def linked_turns(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each answering the turn before it.

    Turns with equal numbers follow each other by role and text; turns without a number come first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return turns.select(F.col("conv_id").alias("tree"), place.alias("id"), (place - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def _one_each(messages: DataFrame) -> DataFrame:
    """One message for each id of a tree: the first by parent, role, text and score."""
    row = F.min(F.struct("parent", "role", "text", "score")).alias("own")
    return messages.filter(F.col("id").isNotNull()).groupBy(*KEY).agg(row).select(*KEY, "own.*")


def ancestors(messages: DataFrame) -> list[DataFrame]:
    """Tables that name, for every message, the one 1, 2, 4, ... above it (``up``, null beyond the start).

    ``total`` is the sum of scores from the message to just below ``up``. In the last
    table no message has anything above it, so it holds the sums of whole paths.
    Messages that hang from a circle are missing from it.
    """
    own = messages.select(*KEY, "parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    ids = messages.select(F.col("tree").alias("t"), F.col("id").alias("up"))
    known = own.join(ids, own["tree"].eqNullSafe(ids["t"]) & (own["parent"] == ids["up"]), "left")
    tables = [stored(known.select(*KEY, "up", "total"), "ancestors")]
    limit = tables[0].count()
    while not tables[-1].filter("up IS NOT NULL").isEmpty():
        if 1 << len(tables) - 1 > limit:  # no path is this long, so what is left goes round in circles
            tables.append(tables[-1].filter("up IS NULL"))
            break
        low = tables[-1]
        high = low.select(F.col("tree").alias("t"), F.col("id").alias("i"), F.col("up").alias("above"), F.col("total").alias("more"))
        # Messages that have reached their start stay out of the join.
        climbing = low.filter("up IS NOT NULL")
        moved = climbing.join(high, climbing["tree"].eqNullSafe(high["t"]) & (climbing["up"] == high["i"]))
        done = low.filter("up IS NULL")
        tables.append(stored(moved.select(*KEY, F.col("above").alias("up"), (F.col("total") + F.col("more")).alias("total")).union(done), "ancestors"))
    return tables


def branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """The messages of every branch: tree, leaf, rank (by score, from 1), id and height above the leaf.

    ``best`` keeps that many branches of each tree; equal scores go by the leaf's id.
    """
    tables = ancestors(messages)
    answered = tables[0].filter("up IS NOT NULL").select(F.col("tree").alias("t"), F.col("up").alias("i")).distinct()
    paths = tables[-1]
    leaves = paths.join(answered, paths["tree"].eqNullSafe(answered["t"]) & (paths["id"] == answered["i"]), "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), "id"))
    found = leaves.select("tree", F.col("id").alias("leaf"), "total", rank.alias("rank"))
    found = found.filter(F.col("rank") <= best) if best else found
    found = found.select("tree", "leaf", "rank", F.col("leaf").alias("id"), F.lit(0).cast("long").alias("height"))
    for k in reversed(range(len(tables) - 1)):
        jumps = tables[k].filter("up IS NOT NULL").select(F.col("tree").alias("t"), F.col("id").alias("i"), "up")
        both = found.join(jumps, found["tree"].eqNullSafe(jumps["t"]) & (found["id"] == jumps["i"]), "left")
        stay, jump = F.struct("id", "height"), F.struct(F.col("up").alias("id"), (F.col("height") + (1 << k)).alias("height"))
        steps = F.explode(F.when(F.col("up").isNull(), F.array(stay)).otherwise(F.array(stay, jump)))
        found = both.select("tree", "leaf", "rank", steps.alias("at")).select("tree", "leaf", "rank", "at.*")
    return found


def conversations(messages: DataFrame, best: int | None = None, learnt_role: str = LEARNT_ROLE) -> DataFrame:
    """One row per branch: tree, leaf, rank, conversation and loss_spans (first byte, byte after the last)."""
    messages = _one_each(messages)
    own = messages.select(F.col("tree").alias("t"), F.col("id").alias("i"), F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    found = branches(messages, best)
    turns = found.join(own, found["tree"].eqNullSafe(own["t"]) & (found["id"] == own["i"]))
    head, text = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT)), escaped(F.col("text"))
    turns = turns.select("tree", "leaf", "rank", "height", head.alias("head"), text.alias("text"), (F.col("role") == learnt_role).alias("learnt"))
    turns = turns.withColumn("turn", F.concat("head", "text", F.lit(END + "\n")))
    before = Window.partitionBy("tree", "leaf").orderBy(F.desc("height")).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.octet_length("turn").cast("long")).over(before), F.lit(0)) + F.octet_length("head")
    placed = turns.withColumn("start", start).withColumn("stop", F.col("start") + F.octet_length("text"))
    row = F.struct(F.col("start"), F.col("stop"), "turn", "learnt")
    whole = placed.groupBy("tree", "leaf", "rank").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    spans = F.transform(F.filter("turns", lambda t: t.learnt), lambda t: F.struct(t.start, t.stop))
    return whole.select("tree", "leaf", "rank", F.array_join(F.transform("turns", lambda t: t.turn), "").alias("conversation"), spans.alias("loss_spans"))


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    turns = F.filter(F.split(conversation, r"<\|end\|>\n"), lambda t: t != "")

    def parts(turn):
        both = F.split(F.substring(turn, len(TURN) + 1, 1 << 30), r"<\|text\|>")
        return F.struct(unescaped(both[0]).alias("role"), unescaped(both[1]).alias("text"))

    return F.transform(turns, parts)


def read_spans(conversation: Column, spans: Column) -> Column:
    """The texts that byte ranges of a formatted conversation hold, as they were before formatting."""
    data = F.encode(conversation, "UTF-8")
    return F.transform(spans, lambda s: unescaped(F.decode(F.substring(data, s.start.cast("int") + 1, (s.stop - s.start).cast("int")), "UTF-8")))


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Formats plain conversations and sums up what can be read back from them: turns and learnt text."""
    whole = conversations(linked_turns(turns))
    read = whole.select(F.col("tree").alias("conv_id"), "conversation", read_turns(F.col("conversation")).alias("turns"),
                        F.array_join(read_spans(F.col("conversation"), F.col("loss_spans")), "").alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("conversation").cast("long").alias("formatted_chars"))
