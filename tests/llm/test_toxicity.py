"""Severity grades: held-out accuracy and odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

from reviewlens.llm.toxicity import fit_severity, severity


def made_up(n, start):
    """Texts of neutral words; insults of two strengths set the grade."""
    rng = random.Random(start)
    neutral = [f"word{k}" for k in range(300)]
    rows = []
    for i in range(start, start + n):
        grade = rng.choice([0, 0, 0, 0, 1, 2])
        text = [rng.choice(neutral) for _ in range(40)]
        if grade:
            text[rng.randrange(40)] = rng.choice([["dolt", "oaf"], ["vermin", "filth"]][grade - 1]).title() + "!"
        rows.append((i, " ".join(text), grade))
    return rows


def test_held_out_documents_get_their_grade(spark):
    train, test = made_up(600, 0), made_up(300, 10_000)
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_severity(frame(train).select("doc_id", "text"), frame(train).select("doc_id", "grade"))
    got = {r[0]: r for r in severity(frame(test), model).collect()}
    right = sum(round(got[i].expected_severity) == grade for i, _, grade in test)
    assert right >= 0.95 * len(test)
    assert sum(got[i].toxic == (grade > 0) for i, _, grade in test) >= 0.98 * len(test)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a " * 100_000), (3, "x")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, grade int")
    got = severity(docs, fit_severity(docs, none)).collect()
    assert [r.toxic for r in got] == [False] * 4
    assert severity(docs.limit(0), fit_severity(docs, none)).collect() == []
