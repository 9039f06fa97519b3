"""One chat template for conversations that arrive in different layouts.

A record's nested field names, hashed, are its layout's fingerprint. The fingerprint selects a declarative mapping that
says where the turns, their roles and their texts are; a new layout needs one more entry in LAYOUTS and no code. Turns
are then written as `<|turn|>role<|text|>text<|end|>`, with the character range that training loss applies to.

Control strings inside roles and texts (this template's and those of common chat models) get one backslash after their
first character, and one more if they had some, so that reading back restores every text exactly.

Defined results: null roles and texts count as empty; turns without a number come first; turns with equal numbers are ordered by their formatted text, and
repeated turns stay; a record that no mapping fits becomes one turn of role `unknown` that holds the record itself; a record over
MOST_BYTES, which can't be parsed, fails the job.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"
MOST_BYTES = 128 << 20  #: of a record; Spark's parsed JSON values hold no more
#: What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_CONTROL_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are. each: a list of turns, if any; turns: (role, text) in order, both as paths from
    there, or the role in quotes if the field's name implies it."""

    turns: tuple[tuple[str, str], ...]
    each: str | None = None

    def shape(self) -> str:
        """The nested field names of such a record, in order of name."""
        fields = "OBJECT<" + ", ".join(sorted(p for turn in self.turns for p in turn if not p.startswith("'"))) + ">"
        return fields if self.each is None else f"OBJECT<{self.each}: ARRAY<{fields}>>"

    def read(self, record: Column) -> Column:
        """The turns of a parsed record of this layout."""
        def turns(value: Column, get) -> list[Column]:
            return [F.struct(*[(F.lit(p.strip("'")) if p.startswith("'") else get(value, p)).alias(name)
                               for p, name in zip(turn, ("role", "text"))]) for turn in self.turns]

        if self.each is None:
            return F.array(*turns(record, lambda v, p: F.try_variant_get(v, f"$.{p}", "string")))
        fields = ", ".join(f"{p}: string" for turn in self.turns for p in turn if not p.startswith("'"))
        items = F.try_variant_get(record, f"$.{self.each}", f"array<struct<{fields}>>")
        return F.flatten(F.transform(items, lambda item: F.array(*turns(item, lambda v, p: v[p]))))


LAYOUTS = (
    Layout((("role", "text"),)),
    Layout((("from", "value"),)),
    Layout((("role", "content"),), each="messages"),
    Layout((("from", "value"),), each="conversations"),
    Layout((("'user'", "prompt"),)),
    Layout((("'assistant'", "response"),)),
    Layout((("'user'", "prompt"), ("'assistant'", "response"))),
    Layout((("'system'", "instruction"),)),
    Layout((("'system'", "instruction"), ("'user'", "input"), ("'assistant'", "output"))),
)


def fingerprint(record: Column) -> Column:
    """A hash of the nested field names of a parsed record, whatever the types of its values."""
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT<|ARRAY<)[A-Z]+(\(\d+, ?\d+\))?", ""))


def _escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[])(\\*)" + _CONTROL_REST, r"$1\\$2")


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)" + _CONTROL_REST, r"\1\2", text)


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """One row per turn of the JSON records, with the record's other columns, the turn's place in it, role and text."""
    records = records.drop("_parsed", "_turns")
    shapes = records.sparkSession.range(1).select(*[F.xxhash64(F.lit(x.shape())) for x in LAYOUTS]).first()
    parsed = F.col("_parsed")
    turns = F.when(F.lit(False), LAYOUTS[0].read(parsed))
    for layout, known in zip(LAYOUTS, shapes):
        turns = turns.when(fingerprint(parsed) == known, layout.read(parsed))
    unknown = F.array(F.struct(F.lit("unknown").alias("role"), F.col(record).alias("text")))
    others = [F.col(f"`{c}`") for c in records.columns if c not in (record, "place", "role", "text")]
    read = F.from_json(record, "variant", {"maxStringLen": str(2**31 - 1)})  # else texts of over 20 million characters fail
    too_long = F.when(F.octet_length(record) > MOST_BYTES, F.raise_error(F.lit("a conversation record is too long to be parsed")).cast("variant"))
    return (records.withColumn("_parsed", F.coalesce(read, too_long))
            .select(*others, F.posexplode(F.coalesce(turns, unknown)).alias("place", "_turn"))
            .select(*others, "place", "_turn.role", "_turn.text"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Add `formatted`, the turn in the template, and the range of its characters that loss applies to: loss_from and
    loss_to, equal where none does. A conversation's text is that of its turns end to end."""
    role, text = _escape(F.col("role")), _escape(F.col("text"))
    head = F.concat(F.lit(TURN), role, F.lit(TEXT))
    end = F.length(head) + F.when(F.col("role") == TRAINED_ROLE, F.length(text)).otherwise(0)
    return turns.withColumns({"formatted": F.concat(head, text, F.lit(END)), "loss_from": F.length(head), "loss_to": end})


def read_turn(formatted: str) -> tuple[str, str]:
    """(role, text) of a formatted turn."""
    role, text = formatted.removeprefix(TURN).removesuffix(END).split(TEXT)
    return unescape(role), unescape(text)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What reading each formatted conversation back gives: turns, text under the loss range, and their checksums.

    formatted has conv_id, turn, place and the columns of format_turns. Conversations are dealt out whole and in order of
    turns; a task takes one turn at a time and keeps only running checksums, so a conversation may have any length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, conv, state = False, None, None

        def row():
            return [[conv], [state[0]], [state[1].hexdigest()], [state[2]], [state[3].hexdigest()], [state[4]]]

        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        for batch in batches:
            done = []
            for c, text, a, b in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "formatted", "loss_from", "loss_to"))):
                if not started or c != conv:
                    if started:
                        done.append(row())
                    started, conv, state = True, c, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update("{}\n{}\n".format(*read_turn(text)).encode())
                trained = unescape(text[a:b])
                state[2] += len(trained)
                state[3].update(trained.encode())
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([r[k][0] for r in done], t) for k, t in enumerate(kinds)], names=names)
        if started:
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row(), kinds)], names=names)

    return (formatted.select(F.col("conv_id").cast("long"), "turn", "place", "formatted", "loss_from", "loss_to").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "place", "formatted")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
