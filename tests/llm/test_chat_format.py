"""Chat formatting read back exactly. All turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from reviewlens.llm.chat_format import canonical_turns, chat_digests


def test_round_trip_of_texts_full_of_marks(spark):
    rng = random.Random(1)
    parts = ["<|start|>", "<|message|>", "<|end|>", "<", "\\", "|", "<\\|", "</s>", "é", "\n", "$1", "[INST]", " a"]
    rows = [(c, t, rng.choice(["user", "assistant", "system", "a<|end|>\n"]), "".join(rng.choice(parts) for _ in range(rng.randrange(9))))
            for c in range(60) for t in range(rng.randrange(1, 7))]
    rows += [(90, 0, None, None), (90, 0, "assistant", "x"), (90, 0, "assistant", "x"), (91, None, "user", ""), (92, 1, "assistant", "long" * 50_000)]
    chats = {}
    for c, t, role, text in rows:
        chats.setdefault(c, []).append((-1 if t is None else t, role or "", text or ""))
    want = {}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c, turns in chats.items():
        turns.sort()
        loss = "".join(text for _, role, text in turns if role == "assistant")
        want[c] = (len(turns), digest("".join(f"{r}\n{x}\n" for _, r, x in turns)), len(loss), digest(loss))
    frame = spark.createDataFrame([(*r, "c") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    assert {r[0]: tuple(r)[1:5] for r in chat_digests(frame.repartition(4)).collect()} == want
    assert chat_digests(frame.limit(0)).collect() == []


@pytest.mark.parametrize("kind, value", [
    ("messages array<struct<role:string,content:string>>", [("user", "q"), ("assistant", "a")]),
    ("conversations array<struct<`from`:string,value:string>>", [("human", "q"), ("gpt", "a")]),
    ("prompt string, completion string", ("q", "a")),
    ("instruction string, input string, output string", ("q", "", "a")),
    ("question string, answer string, note string", ("q", "a", "extra")),
    ("instruction string, input string, output string, text string", ("q", "", "a", "both")),
    ("instruction string, context string, response string, category string", ("q", "", "a", "open")),
])
def test_layouts_give_the_same_turns(spark, kind, value):
    row = (1, *value) if isinstance(value, tuple) else (1, value)
    got = canonical_turns(spark.createDataFrame([row], f"conv_id long, {kind}")).collect()
    assert [tuple(r) for r in got] == [(1, 0, "user", "q"), (1, 1, "assistant", "a")]


def test_stored_roles_stay_as_they_are(spark):
    rows = spark.createDataFrame([(1, 0, "human", "q"), (1, 1, "model", "a")], "conv_id long, turn int, role string, text string")
    assert [r.role for r in canonical_turns(rows).orderBy("turn").collect()] == ["human", "model"]


def test_unknown_layout(spark):
    with pytest.raises(ValueError):
        canonical_turns(spark.createDataFrame([(1, "x")], "conv_id long, body string"))
