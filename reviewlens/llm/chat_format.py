"""Chat records of different layouts as canonical turns and training text.

A table's layout is known by a fingerprint, the hash of its nested field paths.
It selects a declarative mapping to ``role, text`` turns. Turns are formatted
with marks around each; a text that holds such marks is escaped and can be
read back unchanged. All steps are Spark SQL expressions.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"

# Field paths of each layout, and its turns as an array of (role, text).
LAYOUTS = {
    ("turn", "role", "text"): "array(struct(role, text))",
    ("messages.role", "messages.content"): "transform(messages, m -> struct(m.role, m.content))",
    ("conversations.from", "conversations.value"): "transform(conversations, m -> struct(m.`from`, m.value))",
    ("prompt", "completion"): "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', completion))",
    ("prompt", "response"): "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', response))",
    ("question", "answer"): "array(named_struct('role', 'user', 'text', question), named_struct('role', 'assistant', 'text', answer))",
    ("instruction", "output"): "array(named_struct('role', 'user', 'text', instruction), named_struct('role', 'assistant', 'text', output))",
    ("instruction", "context", "response"):
        "array(named_struct('role', 'user', 'text', concat_ws('\n\n', instruction, nullif(context, ''))), named_struct('role', 'assistant', 'text', response))",
    ("instruction", "input", "output"):
        "array(named_struct('role', 'user', 'text', concat_ws('\n\n', instruction, nullif(input, ''))), named_struct('role', 'assistant', 'text', output))",
    ("system", "prompt", "response"):
        "array(named_struct('role', 'system', 'text', system), named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', response))",
}
# Layouts with role names of their own, and these in canonical form.
RENAMED = {("conversations.from", "conversations.value")}
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """Dotted paths of all leaf fields; array elements add no level of their own."""
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, prefix)
    if isinstance(schema, T.StructType):
        return [p for f in schema.fields for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    return [prefix]


def fingerprint(paths: tuple[str, ...] | list[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


_MAPPINGS = {fingerprint(paths): paths for paths in LAYOUTS}


def layout_of(schema: T.StructType) -> tuple[str, ...]:
    """The layout that fits a table: the one with the most fields, if the table has those of several."""
    paths = set(field_paths(schema))
    whole = _MAPPINGS.get(fingerprint(list(paths)))
    fitting = [whole] if whole else [layout for layout in LAYOUTS if paths >= set(layout)]
    if not fitting:
        raise ValueError(f"no layout has the fields {sorted(paths)}")
    return max(fitting, key=len)


def canonical_turns(records: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` rows of a table in any known layout.

    ``records`` has ``conv_id`` and the fields of one of ``LAYOUTS``; more
    fields do no harm. Of several layouts that fit, the one with the most fields
    counts. A table that fits none is an error. Null texts and roles become
    empty, a null list has no turns.
    """
    layout = layout_of(T.StructType([f for f in records.schema if f.name != "conv_id"]))
    turns = LAYOUTS[layout]
    first = F.col("turn").cast("long") if "turn" in layout else F.lit(0).cast("long")
    role = F.coalesce(F.col("m.role"), F.lit(""))
    for name, canonical in ROLES.items() if layout in RENAMED else ():
        role = F.when(F.col("m.role") == name, canonical).otherwise(role)
    return (records.select("conv_id", first.alias("first"), F.posexplode(F.expr(
        f"cast({turns} as array<struct<role:string,text:string>>)")).alias("at", "m"))
        .select("conv_id", (F.col("first") + F.col("at")).alias("turn"), role.alias("role"),
                F.coalesce("m.text", F.lit("")).alias("text")))


def escape(text: Column) -> Column:
    """Put a backslash between ``<`` and ``|``, one more where some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` of canonical turns.

    Turns follow each other by ``turn``, ties by role and text. ``loss_spans``
    holds ``(start, length)`` in characters of each assistant text. A
    conversation becomes one string, so it has to fit a task's memory.
    """
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(MESSAGE))
    pieces = turns.select("conv_id", "turn", "role", "text", head.alias("head"), escape(F.col("text")).alias("body"))
    pieces = pieces.withColumn("size", (F.length("head") + F.length("body") + len(END)).cast("long"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    pieces = pieces.select(
        "conv_id", F.row_number().over(order).alias("at"), F.concat("head", "body", F.lit(END)).alias("piece"),
        (F.sum("size").over(order) - F.length("body") - len(END)).alias("start"), F.length("body").cast("long").alias("length"),
        (F.col("role") == "assistant").alias("loss"))
    return (pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", "piece", "start", "length", "loss"))).alias("p"))
            .select("conv_id", F.array_join("p.piece", "").alias("formatted"), F.expr(
                "transform(filter(p, x -> x.loss), x -> struct(x.start as start, x.length as length))").alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|start\|>|<\|end\|>"), lambda p: p != "")
    halves = F.transform(parts, lambda p: F.split(p, r"<\|message\|>"))
    return F.transform(halves, lambda h: F.struct(unescape(h[0]).alias("role"), unescape(h[1]).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(spans, lambda s: unescape(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def chat_digests(records: DataFrame) -> DataFrame:
    """Format the conversations of ``records`` and read them back from the output.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``; the digests cover ``role\\ntext\\n`` per turn and the
    text under the loss mask.
    """
    chats = format_chats(canonical_turns(records))
    read = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                        loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"), F.length("formatted").cast("long").alias("size"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.col("size").alias("formatted_chars"))
