"""Conversations for training out of reply trees.

Messages answer each other, so a conversation is a tree and each path from its
first message to a last one is a way the talk went. Paths are found by joining
the messages' links with themselves: each round doubles how far every message
sees towards the first one. A tree's paths are ranked by the mean score of
their messages, and the best are written as one text each, with a mask over
the assistant's words.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchlake.llm.common import stage

#: What opens and closes a turn of each role; a turn of any other role names it.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("", "</s>")}
START, NAME = "<s>", ("[ROLE]", "[/ROLE]")

_CONTROL = r"/?(?:s>|(?:SYS|INST|ROLE)\])"
_PLAIN = re.compile(rf"([<\[]\\*)({_CONTROL})")
_ESCAPED = re.compile(rf"([<\[]\\*)\\({_CONTROL})")
_TURN = re.compile(r"\[SYS\](.*?)\[/SYS\]|\[INST\](.*?)\[/INST\]|(?:\[ROLE\](.*?)\[/ROLE\])?(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    """``text`` with one more backslash in everything that looks like a mark."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def write_turns(turns: Iterable[tuple[str | None, str | None]]) -> tuple[str, list[dict[str, int]]]:
    """The conversation as one text, and the code points (start, end) of the assistant's words in it."""
    parts, at, loss = [START], len(START), []
    for role, text in turns:
        first, last = MARKS.get(role) or (f"{NAME[0]}{escape(role or '')}{NAME[1]}", MARKS["assistant"][1])
        body = escape(text or "")
        parts += [first, body, last]
        at += len(first)
        if role == "assistant":
            loss.append({"start": at, "end": at + len(body)})
        at += len(body) + len(last)
    return "".join(parts), loss


def read_turns(text: str) -> list[tuple[str, str]]:
    """The turns (role, text) of a written conversation; null roles and texts read as empty."""
    turns = []
    for m in _TURN.finditer(text, len(START)):
        system, user, role, other = m.groups()
        if system is not None:
            turns.append(("system", unescape(system)))
        elif user is not None:
            turns.append(("user", unescape(user)))
        else:
            turns.append(("assistant" if role is None else unescape(role), unescape(other)))
    return turns


def chain(turns: DataFrame, conversation: str = "conv_id", order: str = "turn") -> DataFrame:
    """The messages (tree, id, parent, role, text) of conversations without branches.

    Each row answers the one before it by ``order``. Of equal places, null
    ones first, the role and then the text's hash decide; repeated rows stay.
    """
    own = turns.select(F.col(conversation).alias("tree"), F.col(order).alias("place"), "role", "text",
                       F.xxhash64("text").alias("hash"))
    place = F.row_number().over(Window.partitionBy("tree").orderBy("place", "role", "hash")).cast("long")
    return own.select("tree", place.alias("id"), "role", "text").select(
        "tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text")


def best_paths(links: DataFrame, branches: int) -> DataFrame:
    """Rows (tree, branch, id, at) of each tree's best paths, ``at`` counted back from the last message.

    ``links`` has tree, id, parent and score. Paths rank by their mean score,
    then the longer, then the smaller id of the last message.
    """
    one = links.groupBy("tree", "id").agg(F.min(F.struct("parent", "score")).alias("m"))
    one = stage(one.select("tree", "id", "m.parent", F.coalesce("m.score", F.lit(0.0)).alias("score")), "chat-links")
    known = one.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    # up is the message that lies ``length`` steps ahead, null once the tree's first message is reached.
    seen = stage(one.join(known, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), "score", F.lit(1).cast("long").alias("length")), "chat-steps")
    last = seen.join(seen.select("tree", F.col("up").alias("id")), ["tree", "id"], "left_anti").select("tree", "id")
    done, going, steps, messages = seen.where("up is null"), seen.where("up is not null"), [], seen.count()
    while 1 << len(steps) <= messages and not going.isEmpty():
        steps.append(going.select("tree", "id", "up"))
        ahead = done.union(going).select("tree", F.col("id").alias("up"), F.col("up").alias("next"),
                                         F.col("score").alias("more"), F.col("length").alias("further"))
        moved = stage(going.join(ahead, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("length") + F.col("further")).alias("length")), "chat-steps")
        done, going = done.union(moved.where("up is null")), moved.where("up is not null")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("length")), F.desc("length"), "id"))
    paths = (done.join(last, ["tree", "id"], "left_semi").withColumn("branch", rank)
             .where(F.col("branch") <= branches).select("tree", "branch", "id", F.lit(0).cast("long").alias("at")))
    for k in reversed(range(len(steps))):
        both = F.array(F.struct("id", "at"), F.when(F.col("up").isNotNull(), F.struct(
            F.col("up").alias("id"), (F.col("at") + (1 << k)).alias("at"))))
        paths = (paths.join(steps[k], ["tree", "id"], "left").select("tree", "branch", F.explode(both).alias("m"))
                 .where("m is not null").select("tree", "branch", "m.id", "m.at"))
    return paths


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """One row (tree, branch, text, loss) for each of a tree's best ``branches`` paths, the best as 1.

    ``messages`` has tree, id, parent, role, text and, if wanted, score (null:
    0). A parent that is null or not in the tree starts a path. Of rows with
    one id, that of the smallest role and text is taken; messages without a
    tree or id, and those whose parents go round in a circle, are in no path.
    loss holds the code points (start, end) of the assistant's words.
    """
    score = F.col("score").cast("double") if "score" in messages.columns else F.lit(None).cast("double")
    placed = messages.where("tree is not null and id is not null")
    paths = best_paths(placed.select("tree", "id", "parent", score.alias("score")), branches)
    order = paths.groupBy("tree").agg(F.collect_list(F.struct("branch", "at", "id")).alias("path"))
    texts = placed.groupBy("tree").agg(F.collect_list(F.struct("id", "role", "text")).alias("messages"))
    schema = StructType([texts.schema["tree"], *StructType.fromDDL(
        "branch int, text string, loss array<struct<start:int,end:int>>")])
    types = to_arrow_schema(schema).types

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                own: dict = {}
                for m in row.column("messages")[0].as_py():
                    both = (m["role"] or "", m["text"] or "", m["role"])
                    own[m["id"]] = min(own[m["id"]], both, key=lambda x: x[:2]) if m["id"] in own else both
                ways: dict[int, list] = {}
                for p in row.column("path")[0].as_py():
                    ways.setdefault(p["branch"], []).append((-p["at"], p["id"]))
                made = [write_turns((own[i][2], own[i][1]) for _, i in sorted(ways[b])) for b in sorted(ways)]
                columns = (row.column("tree").to_pylist() * len(ways), sorted(ways), *zip(*made, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

    return texts.join(order, "tree").select("tree", "messages", "path").mapInArrow(run, schema)


def report(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read back from its text: turns, and what the mask covers."""
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    schema = StructType.fromDDL("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                "loss_sha256 string, formatted_chars bigint")
    types = to_arrow_schema(schema).types

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for tree, text, loss in zip(*(batch.column(c) for c in ("tree", "text", "loss")), strict=True):
                text = text.as_py()
                turns = read_turns(text)
                learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in loss.as_py())
                rows.append((tree.as_py(), len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                             len(learnt), digest(learnt), len(text)))
            columns = list(zip(*rows, strict=True)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

    return formatted.select(F.col("tree").cast("long").alias("tree"), "text", "loss").mapInArrow(run, schema)
