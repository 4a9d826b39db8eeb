"""Personal data: fixed rules against plain regular expressions, context rules on made-up sentences."""

from __future__ import annotations

import random
import re

from reviewlens.llm.personal_data import _luhn, base_spans, find_personal_data, redact

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for kind, rule in RULES.items():
        for m in re.finditer(rule, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def test_base_spans_equal_plain_rules():
    """Random strings of the characters that the rules turn on."""
    rng = random.Random(2)
    for alphabet in ("a1.@-_ ", "0123456789 -.", "+12 ().-5", "é@b.c+1 4"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(60)))
            assert base_spans(text) == plain(text), text
    assert base_spans("x 4111 1111 1111 1111 y") == [("card", 2, 21)]


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000 + "@", "1" * 2_000_000, "1." * 1_000_000, "a@" * 500_000, "+" * 1_000_000, "+1" + "(" * 1_000_000):
        base_spans(text)


def test_contexts_find_unseen_identifiers(spark):
    """Made-up sentences: numbers behind 'reach me' are phones, here one without its country code."""
    rows = [(i, f"note {i}: please reach me +1 555 01{i:02d} 77{i:02d} soon") for i in range(20)]
    rows += [(100, "you can reach me 555 0134 771 soon"), (101, "the count was 555 0134 771 soon"), (102, None), (103, ""),
             (104, "one@example.org wrote")]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, kind int").repartition(3)
    found = find_personal_data(docs)
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in found.collect()}
    assert got[100] == [("phone", 17, 29)] and got[101] == got[102] == got[103] == []
    assert all(len(got[i]) == 1 for i in range(20))
    clean = {r.doc_id: r.text for r in redact(docs, found).collect()}
    assert clean[100] == "you can reach me [phone] soon" and clean[104] == "[email] wrote"
    assert clean[101] == rows[21][1] and clean[102] is None and clean[103] == ""


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert redact(docs, find_personal_data(docs)).collect() == []
