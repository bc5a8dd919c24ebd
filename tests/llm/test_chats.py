"""Reply trees against a plain walk; all messages are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pitchlake.llm import chats

SCHEMA = "tree bigint, id bigint, parent bigint, role string, text string, score double, extra string"
#: Texts that hold, break or nest the template's marks.
TRICKY = ["</s>[INST] ok [/INST]", "<\\/s>", "<\\\\/s>\\", "<", "[", "[/INST", "<s", "[ROLE]x[/ROLE]", "</s></s>", "é😀\n", "", None]


def test_turns_round_trip():
    r = random.Random(1)
    for _ in range(500):
        turns = [(r.choice(["user", "assistant", "system", "tool", "[/ROLE]", "", None]), "".join(filter(None, r.choices(TRICKY, k=3))))
                 for _ in range(r.randint(0, 5))]
        text, loss = chats.write_turns(turns)
        assert chats.read_turns(text) == [(role or "", t) for role, t in turns]
        assert [chats.unescape(text[s["start"]:s["end"]]) for s in loss] == [t for role, t in turns if role == "assistant"]


def test_best_paths_equal_a_plain_walk(spark):
    r = random.Random(2)
    rows = []
    for tree in range(12):
        for i in range(r.choice([1, 2, 9, 40])):
            parent = r.choice([None, 900]) if i == 0 or r.random() < 0.05 else r.choice([i - 1, r.randrange(i)])
            rows.append((tree, i, parent, r.choice(["user", "assistant"]), f"{tree}.{i}", r.choice([None, 0.5, 1.0, 2.0]), "x"))
    rows += [(50, 1, 2, "user", "round", 1.0, "x"), (50, 2, 1, "user", "round", 1.0, "x"), (50, 3, 1, "user", "tail", 1.0, "x"),
             (None, 1, None, "user", "lost", 1.0, "x"), (51, None, None, "user", "lost", 1.0, "x")]
    order = rows[:]
    r.shuffle(order)
    got = {}
    for x in chats.format_trees(spark.createDataFrame(order, SCHEMA).repartition(3), branches=3).collect():
        got.setdefault(x.tree, {})[x.branch] = x.text
    assert set(got) == set(range(12))
    for tree in range(12):
        own = {i: (p, role, text, s or 0.0) for t, i, p, role, text, s, _ in rows if t == tree}
        paths = []
        for leaf in own.keys() - {p for p, *_ in own.values()}:
            path, at = [], leaf
            while at in own:
                path.insert(0, at)
                at = own[at][0]
            paths.append((-sum(own[i][3] for i in path) / len(path), -len(path), leaf, path))
        want = [chats.write_turns((own[i][1], own[i][2]) for i in p[3])[0] for p in sorted(paths)[:3]]
        assert [got[tree][b] for b in sorted(got[tree])] == want


def test_report_of_chains(spark):
    r = random.Random(3)
    rows = [(c, t, r.choice(["system", "user", "assistant", None]), r.choice(TRICKY)) for c in range(20) for t in range(r.randint(1, 70))]
    rows += [(99, 5, "user", "same"), (99, 5, "user", "same"), (99, None, "assistant", "first"), (98, 0, "assistant", "x" * 200_000)]
    order = rows[:]
    r.shuffle(order)
    table = spark.createDataFrame(order, "conv_id bigint, turn bigint, role string, text string")
    got = {x.conv_id: x for x in chats.report(chats.format_trees(chats.chain(table))).collect()}
    assert set(got) == {c for c, *_ in rows}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for c, x in got.items():
        own = sorted(((-1 if t is None else t, role, text) for k, t, role, text in rows if k == c), key=lambda m: m[0])
        learnt = "".join(text or "" for _, role, text in own if role == "assistant")
        assert (x.n_turns, x.turns_sha256) == (len(own), sha("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in own)))
        assert (x.loss_chars, x.loss_sha256) == (len(learnt), sha(learnt)) and x.formatted_chars > len(learnt)


def test_no_messages(spark):
    assert chats.format_trees(spark.createDataFrame([], SCHEMA)).count() == 0
