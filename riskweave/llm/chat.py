"""Training text from conversations that may branch.

A conversation is a tree of messages, each a reply to another.  Self-joins
that double their reach every round find, for all messages at once, the sum
of scores up to the root.  The best leaves of each tree are chosen by their
path's mean score, and the same joins in reverse order gather the messages of
the chosen paths.  Each path becomes one text whose assistant messages are
marked for the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskweave.llm.batches import map_batches
from riskweave.operators.ordering import positions
from riskweave.session import checkpoint_root

START, END = "<|im_start|>", "<|im_end|>"

#: Control strings of this and other chat templates, without their first
#: character.  A backslash after that character makes them ordinary text; text
#: that has backslashes there gets one more.
_CONTROL = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_ESCAPE, _UNESCAPE = re.compile(rf"([<\[])(\\*){_CONTROL}"), re.compile(rf"([<\[])\\(\\*){_CONTROL}")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def render(turns: Iterable[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the spans of it that the loss covers.

    ``turns`` are (role, text); null counts as empty.  A span is (start, end)
    in code points and holds one assistant text, escaped.
    """
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = START + escape(role or "").replace("\\", "\\\\").replace("\n", "\\n") + "\n"
        body = escape(text or "")
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END + "\n"
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns = []
    for part in text.split(START)[1:]:
        role, body = part.removesuffix(END + "\n").split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((unescape(role), unescape(body)))
    return turns


def replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id, turn, role, text``) as trees without branches.

    Every message replies to the one before it.  Equal turns are ordered by
    role and text, repeated rows stay.
    """
    ordered = conversations.select("conv_id", "turn", "role", "text", F.xxhash64("text").alias("_hash"))
    at = positions(ordered, ["conv_id"], ["turn", "role", "_hash"], out="message_id")
    return at.select(F.col("conv_id").alias("tree_id"), "message_id",
                     F.when(F.col("message_id") > 0, F.col("message_id") - 1).alias("parent_id"),
                     "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` root-to-leaf paths of each tree, one row for each message on them.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``.
    Returns ``tree_id, leaf_id, path_rank, height, role, text``; ``height``
    counts messages up from the leaf.  Paths rank by mean score, then by leaf.
    A null score counts 0.  A message whose parent is missing is a root.
    Messages that reply to each other in a circle have no root, so no path.
    """
    checkpoint_root(messages.sparkSession)
    messages = messages.checkpoint()
    known = messages.select("tree_id", F.col("message_id").alias("up"), F.lit(True).alias("_known"))
    step = (messages.select("tree_id", "message_id", F.col("parent_id").alias("up"),
                            F.coalesce("score", F.lit(0.0)).cast("double").alias("total"), F.lit(1).cast("long").alias("depth"))
            .join(known.dropDuplicates(["tree_id", "up"]), ["tree_id", "up"], "left")
            .select("tree_id", "message_id", F.when(F.col("_known"), F.col("up")).alias("up"), "total", "depth")).checkpoint()
    steps, rounds = [], messages.count().bit_length()
    # After k rounds, ``up`` is the message 2^k replies above and ``total`` the scores below it.
    while len(steps) < rounds and step.where("up IS NOT NULL").limit(1).count():
        steps.append(step.where("up IS NOT NULL").select("tree_id", "message_id", "up"))
        above = step.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("_up"),
                            F.col("total").alias("_total"), F.col("depth").alias("_depth"))
        step = step.join(above, ["tree_id", "up"], "left").select(
            "tree_id", "message_id", F.col("_up").alias("up"), (F.col("total") + F.coalesce("_total", F.lit(0.0))).alias("total"),
            (F.col("depth") + F.coalesce("_depth", F.lit(0))).alias("depth")).checkpoint()

    parents = messages.select("tree_id", F.col("parent_id").alias("message_id"))
    leaves = step.where("up IS NULL").join(parents, ["tree_id", "message_id"], "left_anti")
    order = Window.partitionBy("tree_id").orderBy((F.col("total") / F.col("depth")).desc(), "message_id")
    chosen = leaves.withColumn("path_rank", F.row_number().over(order)).where(F.col("path_rank") <= best)
    path = chosen.select("tree_id", F.col("message_id").alias("leaf_id"), "path_rank", "message_id", F.lit(0).cast("long").alias("height"))
    # Every height is a sum of different powers of two, so each message is reached once.
    for k in reversed(range(len(steps))):
        higher = path.join(steps[k], ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", "path_rank", F.col("up").alias("message_id"), (F.col("height") + (1 << k)).alias("height"))
        path = path.unionByName(higher).checkpoint()
    return path.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"]).select(
        "tree_id", "leaf_id", "path_rank", "height", "role", "text")


def format_paths(paths: DataFrame) -> DataFrame:
    """One text per path: ``tree_id, leaf_id, path_rank, text, loss_spans``."""
    turns = F.reverse(F.array_sort(F.collect_list(F.struct("height", "role", "text"))))
    whole = paths.groupBy("tree_id", "leaf_id", "path_rank").agg(turns.alias("turns"))

    def convert(columns: dict[str, list]) -> dict[str, list]:
        done = [render((turn["role"], turn["text"]) for turn in turns) for turns in columns.pop("turns")]
        spans = [[{"start": a, "end": b} for a, b in spans] for _, spans in done]
        return columns | {"text": [text for text, _ in done], "loss_spans": spans}

    return map_batches(whole, "tree_id long, leaf_id long, path_rank int, text string, "
                              "loss_spans array<struct<start: int, end: int>>", convert)


def digest(formatted: DataFrame) -> DataFrame:
    """What the formatted texts hold, read back from them.

    Per text: ``conv_id``, the number of turns, the hash of all roles and
    texts, and the length and hash of the text under the loss, unescaped.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def convert(columns: dict[str, list]) -> dict[str, list]:
        rows = []
        for tree_id, text, spans in zip(columns["tree_id"], columns["text"], columns["loss_spans"], strict=True):
            turns = parse(text)
            under = "".join(unescape(text[span["start"]:span["end"]]) for span in spans)
            rows.append((tree_id, len(turns), _sha256("".join(f"{role}\n{body}\n" for role, body in turns)),
                         len(under), _sha256(under), len(text)))
        names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        return dict(zip(names, map(list, zip(*rows)), strict=True)) if rows else {name: [] for name in names}

    return map_batches(formatted.select("tree_id", "text", "loss_spans"), schema, convert)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
