"""Bring chat data of many layouts into one list of turns, and format it for training.

A record's layout is its set of nested field names. Its fingerprint, a hash of them,
selects a mapping to turns, so a new layout needs one more entry in LAYOUTS.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

def _list(field: str, role: str, text: str):
    """Turns from an array of records with these fields."""
    names = {"human": "user", "gpt": "assistant"}

    def turn(m: Column) -> Column:
        who = m[role]
        for name, known in names.items():
            who = F.when(m[role] == name, known).otherwise(who)
        return F.struct(who.alias("role"), m[text].alias("text"))

    return lambda r: F.transform(r[field], turn)


def _pair(answer: str, *question: str):
    """A user turn from the question's fields that are not empty, and an assistant turn."""

    def turns(r: Column) -> Column:
        asked = F.concat_ws("\n\n", *[F.nullif(r[q], F.lit("")) for q in question])
        return F.array(F.struct(F.lit("user").alias("role"), asked.alias("text")), F.struct(F.lit("assistant").alias("role"), r[answer].alias("text")))

    return turns


#: The nested field names of each known layout, its Spark type, and its mapping to turns.
LAYOUTS = {
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": ("messages array<struct<role string, content string>>", _list("messages", "role", "content")),
    "OBJECT<turns: ARRAY<OBJECT<role, text>>>": ("turns array<struct<role string, text string>>", _list("turns", "role", "text")),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": ("conversations array<struct<`from` string, value string>>", _list("conversations", "from", "value")),
    "OBJECT<input, instruction, output>": ("instruction string, input string, output string", _pair("output", "instruction", "input")),
    "OBJECT<instruction, output>": ("instruction string, output string", _pair("output", "instruction")),
    "OBJECT<completion, prompt>": ("prompt string, completion string", _pair("completion", "prompt")),
    "OBJECT<prompt, response>": ("prompt string, response string", _pair("response", "prompt")),
}

#: Control strings of this and other common templates. A backslash after the first sign disarms one in a text.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_TAILS = r"(\||/?s>|/?INST\])"


def _shape(kind: DataType) -> str:
    if isinstance(kind, StructType):
        fields = sorted(kind.fields, key=lambda f: f.name)
        return f"OBJECT<{', '.join(f.name + (': ' + s if (s := _shape(f.dataType)) else '') for f in fields)}>"
    return f"ARRAY<{_shape(kind.elementType)}>" if isinstance(kind, ArrayType) else ""


def fingerprint(shape: str) -> str:
    return hashlib.md5(shape.encode()).hexdigest()


def json_fingerprint(record: Column) -> Column:
    """Fingerprint of the nested field names of a JSON text; null if it is no valid JSON."""
    schema = F.schema_of_variant(F.try_parse_json(record))
    return F.md5(F.regexp_replace(schema, r": [A-Z ]+(\(\d+,\s*\d+\))?(?=[,>])", ""))


def canonical_turns(records: DataFrame, record: str, out: str = "turns") -> DataFrame:
    """``records`` with ``out``: the turns of the column ``record`` as an array of (role, text).

    ``record`` is a struct, whose layout holds for all rows, or JSON text, whose
    layout may differ from row to row. An unknown layout, invalid JSON and null give
    null. Null roles and texts become empty. An existing column ``out`` is replaced.
    """
    kind = records.schema[record].dataType
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    if isinstance(kind, StructType):
        known = {fingerprint(shape): mapping for shape, (_, mapping) in LAYOUTS.items()}
        mapping = known.get(fingerprint(_shape(kind)))
        turns = mapping(F.col(record)) if mapping else turns
    else:
        own = json_fingerprint(F.col(record))
        for shape, (ddl, mapping) in LAYOUTS.items():
            turns = F.when(own == fingerprint(shape), mapping(F.from_json(record, ddl))).otherwise(turns)
    filled = F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    return records.withColumn(out, filled)


def disarm(text: Column) -> Column:
    """Put a backslash after the first sign of each control string; one more where some are there already."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAILS, r"$1\\$2$3")


def restore(text: Column) -> Column:
    """Undo ``disarm``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAILS, "$1$2$3")


def format_turns(records: DataFrame, turns: str = "turns") -> DataFrame:
    """``records`` with ``formatted`` and ``loss_mask``.

    ``formatted`` is one text: per turn its mark, role and text, with the control
    strings inside them disarmed. ``loss_mask`` says per turn whether its text is
    trained on, which holds for the assistant's. Null turns give null; columns that
    already have these names are replaced.
    """
    parts = F.transform(turns, lambda t: F.concat(F.lit(TURN), disarm(t["role"]), F.lit(TEXT), disarm(t["text"]), F.lit(END)))
    made = {"formatted": F.array_join(parts, ""), "loss_mask": F.transform(turns, lambda t: t["role"] == "assistant")}
    return records.withColumns(made)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, with its texts as they were before formatting."""
    pieces = F.split(formatted, r"<\|turn\|>")

    def turn(piece: Column) -> Column:
        text = F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)
        return F.struct(restore(F.substring_index(piece, TEXT, 1)).alias("role"), restore(text).alias("text"))

    return F.transform(F.filter(pieces, lambda p: p != ""), turn)


def conversation_records(rows: DataFrame) -> DataFrame:
    """One record per ``conv_id`` from rows of conv_id, turn, role and text.

    Turns are in the order of ``turn``, null first; rows with the same turn are all
    kept, in the order of role and text. Rows with a null conv_id form one record.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    turns = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy("conv_id").agg(F.struct(turns.alias("turns")).alias("record"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations given as rows, and describe what can be read back from the output.

    Returns per conv_id: n_turns, turns_sha256 (over role, line break, text and line
    break of every turn), loss_chars and loss_sha256 (all text under the loss mask),
    and formatted_chars.
    """
    made = format_turns(canonical_turns(conversation_records(rows), "record")).select("conv_id", "formatted", "loss_mask")
    made = made.withColumn("read", read_turns(F.col("formatted")))
    every = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.zip_with("read", "loss_mask", lambda t, on: F.when(on, t["text"]).otherwise("")), "")
    made = made.withColumns({"every": every, "trained": trained})
    return made.select(
        "conv_id",
        F.size("read").cast("bigint").alias("n_turns"),
        F.sha2("every", 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
