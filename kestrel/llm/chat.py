"""Chat records of mixed layouts as training text with a loss mask.

Records come as JSON objects in the layouts that data sets use: lists of
messages, prompt and answer pairs, or instructions with an input.  The nested
field paths of each record are hashed into a fingerprint, and the fingerprint
selects a declarative mapping to canonical turns of (role, text).  Everything
is built from DataFrame functions.

The template marks turns with control strings.  A control string inside a role
or text is escaped by one backslash more than it already has, so any text can be
read back exactly.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.spans import quoted

TURN = "array<struct<role:string,text:string>>"
START, END, NEW_LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"
GROUP = 512  # turns whose spans are listed together

# Layouts: the JSON shape that a record has, and how its fields become turns.  A
# list is mapped element by element; the other layouts name (role, field) pairs.
LAYOUTS = (
    ({"messages": [{"role": "", "text": ""}]}, ("messages", "role", "text")),
    ({"messages": [{"role": "", "content": ""}]}, ("messages", "role", "content")),
    ({"conversations": [{"from": "", "value": ""}]}, ("conversations", "from", "value")),
    ({"prompt": "", "response": ""}, (("user", "prompt"), ("assistant", "response"))),
    ({"prompt": "", "completion": ""}, (("user", "prompt"), ("assistant", "completion"))),
    ({"question": "", "answer": ""}, (("user", "question"), ("assistant", "answer"))),
    ({"instruction": "", "output": ""}, (("user", "instruction"), ("assistant", "output"))),
    ({"instruction": "", "input": "", "output": ""}, (("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# Variants hold 128 MB and strings of 20 million characters.  Longer records than this are parsed without their string values.
LONG_RECORD = 10_000_000
_INSIDE = r'(?:[^"\\\x00-\x1f]++|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+'
_STRINGS = rf'("{_INSIDE}"\s*+:)|("){_INSIDE}(")'  # a field name, or the quotes of a value
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def fingerprint(record: Column) -> Column:
    """A hash of the record's nested field paths, whatever its values; null for text that is no JSON.

    An object that is too large to parse even without its string values is an error.
    """
    short = F.when(F.length(record) > LONG_RECORD, F.regexp_replace(record, _STRINGS, "$1$2$3")).otherwise(record)
    parsed = F.try_parse_json(short)
    paths = F.regexp_replace(F.schema_of_variant(parsed), r": (?!ARRAY|OBJECT)[A-Z]+(\([0-9,]+\))?", "")
    unread = (F.length(short) > LONG_RECORD) & parsed.isNull() & F.json_object_keys(short).isNotNull()
    return F.when(unread, F.raise_error("A chat record is too large to parse").cast("long")).otherwise(F.xxhash64(paths))


def _mapped(record: Column, mapping: tuple) -> Column:
    if isinstance(mapping[0], str):
        field, role, text = mapping
        turns = F.from_json(record, f"`{field}` array<struct<`{role}`:string,`{text}`:string>>", ANY_LENGTH)[field]
        return F.transform(turns, lambda x: F.struct(x[role].alias("role"), x[text].alias("text")))
    values = F.from_json(record, ", ".join(f"`{field}` string" for _, field in mapping), ANY_LENGTH)
    return F.array(*(F.struct(F.lit(role).alias("role"), values[field].alias("text")) for role, field in mapping))


def canonical_turns(records: DataFrame, record_column: str = "record", layouts: tuple = LAYOUTS) -> DataFrame:
    """Adds ``turns``, an array of (role, text), to every row.

    Null roles and texts become empty.  Text that is no JSON, an unknown layout
    and a null record have null turns.
    """
    record = quoted(record_column)
    turns = F.lit(None).cast(TURN)
    for shape, mapping in layouts:
        turns = F.when(F.col("_layout") == fingerprint(F.lit(json.dumps(shape))), _mapped(record, mapping)).otherwise(turns)
    names = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    role = lambda x: F.coalesce(x["role"], F.lit(""))
    return (records.withColumn("_layout", fingerprint(record)).withColumn("_turns", turns)
            .withColumn("turns", F.transform("_turns", lambda x: F.struct(
                F.coalesce(names[role(x)], role(x)).alias("role"), F.coalesce(x["text"], F.lit("")).alias("text"))))
            .drop("_layout", "_turns"))


def escaped(text: Column) -> Column:
    """Text in which no control string can begin."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_chats(records: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Adds ``formatted`` and ``loss`` to rows with ``turns``.

    ``loss`` lists the (start, length) spans, in characters of ``formatted``, of
    the texts that training learns from: those of ``trained_role``.  No turns
    give an empty text and no spans; null turns give nulls.
    """
    parts = F.transform("turns", lambda x: F.struct(
        F.concat(F.lit(START), F.replace(escaped(x["role"]), F.lit("\n"), F.lit(NEW_LINE)), F.lit("\n")).alias("head"),
        escaped(x["text"]).alias("body"), (x["role"] == trained_role).alias("trained")))
    span = "array<struct<start:bigint,length:bigint>>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(span).alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["head"])
        size = F.length(x["body"]).cast("long")
        own = F.array(F.struct(begin.alias("start"), size.alias("length")))
        return F.struct((begin + size + len(END) + 1).alias("at"),
                        F.when(x["trained"], F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    # Adding to a list copies it, so spans are listed for a few hundred turns at a time and then moved to their place.
    last = F.greatest(F.floor((F.size("_parts") - 1) / GROUP), F.lit(0))
    groups = F.transform(F.sequence(F.lit(0).cast("long"), last),
                         lambda i: F.aggregate(F.slice("_parts", (i * GROUP + 1).cast("int"), F.lit(GROUP)), start, add))
    places = F.aggregate("_groups", F.array(F.lit(0).cast("long")), lambda at, x: F.concat(at, F.array(F.element_at(at, -1) + x["at"])))
    moved = F.zip_with("_groups", F.slice("_places", F.lit(1), F.size("_groups")), lambda x, at: F.transform(
        x["spans"], lambda s: F.struct((s["start"] + at).alias("start"), s["length"].alias("length"))))
    return (records.withColumn("_parts", parts)
            .withColumn("formatted", F.array_join(F.transform(
                "_parts", lambda x: F.concat(x["head"], x["body"], F.lit(END + "\n"))), ""))
            .withColumn("_groups", groups).withColumn("_places", places)
            .withColumn("loss", F.when(F.col("_parts").isNotNull(), F.flatten(moved))).drop("_parts", "_groups", "_places"))


def read_chats(formatted: Column) -> Column:
    """The turns of a formatted text, exactly as they were before formatting."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda x: x != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substr(piece, F.length(role) + 2, F.length(piece) - F.length(role) - len(END) - 2)
        return F.struct(unescaped(F.replace(role, F.lit(NEW_LINE), F.lit("\n"))).alias("role"), unescaped(body).alias("text"))

    return F.transform(pieces, turn)


def trained_text(formatted: Column, loss: Column) -> Column:
    """The unescaped text under the loss mask, spans joined without anything between.

    Spans are read from pieces of the text, because finding a character in a string means reading all before it.
    """
    size = 1 << 16
    pieces = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))

    def span(pieces: Column, x: Column) -> Column:
        first, last = (F.floor(at / size).cast("int") for at in (x["start"], x["start"] + x["length"]))
        near = F.array_join(F.slice(pieces, first + 1, last - first + 1), "")
        return unescaped(F.substr(near, (x["start"] % size + 1).cast("int"), x["length"].cast("int")))

    # The outer list of one element makes the pieces once for all spans.
    return F.array_join(F.transform(F.array(pieces), lambda p: F.transform(loss, lambda x: span(p, x)))[0], "")


def conversations(rows: DataFrame) -> DataFrame:
    """``turns`` of each conversation in order, from rows (conv_id, turn, role, text).

    Each row is a record of one message, so no record grows with its conversation.
    """
    message = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    single = canonical_turns(rows.select("conv_id", "turn", message["role"].alias("given"),
                                         F.to_json(F.struct(F.array(message).alias("messages"))).alias("record")))
    ordered = F.array_sort(F.collect_list(F.struct("turn", "given", F.col("turns")[0]["text"].alias("text"),
                                                   F.col("turns")[0]["role"].alias("role"))))
    return single.groupBy("conv_id").agg(F.transform(ordered, lambda x: F.struct(x["role"], x["text"])).alias("turns"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Formats every conversation and sums up what reads back from the formatted text.

    One row for each conv_id: n_turns, turns_sha256 (each role and text followed
    by a line feed), loss_chars, loss_sha256 and formatted_chars.
    """
    chats = format_chats(conversations(rows)).select(
        "conv_id", "formatted", read_chats(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss")).alias("trained"))
    lines = F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
