"""Chat formatting of differently shaped records.

A record's nested field paths are hashed to a fingerprint, which selects the
declared mapping that reads its turns.  Every turn then gets the same template
and a loss mask over what the assistant says.  Only DataFrame functions are
used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Stands for a line break inside a role.
BREAK = "<|nl|>"


@dataclass(frozen=True)
class Layout:
    """How records of one shape hold their turns.

    ``shape`` is the record's schema without scalar types.  ``turns`` has a
    pair for each turn: the role, or a path to it, and the path to the text.
    With ``each``, the paths hold for every element of the list there.
    """

    shape: str
    turns: tuple[tuple[str, str], ...]
    each: str | None = None


LAYOUTS = (
    Layout("OBJECT<role, text>", (("$.role", "$.text"),)),
    Layout("OBJECT<content, role>", (("$.role", "$.content"),)),
    Layout("OBJECT<completion, prompt>", (("user", "$.prompt"), ("assistant", "$.completion"))),
    Layout("OBJECT<prompt, response>", (("user", "$.prompt"), ("assistant", "$.response"))),
    Layout("OBJECT<answer, question>", (("user", "$.question"), ("assistant", "$.answer"))),
    Layout("OBJECT<instruction, output>", (("user", "$.instruction"), ("assistant", "$.output"))),
    Layout("OBJECT<input, instruction, output>",
           (("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output"))),
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", (("$.role", "$.content"),), "$.messages"),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", (("$.from", "$.value"),), "$.conversations"),
)

#: Other names of the canonical roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(record) -> F.Column:
    """A hash of a variant record's nested field names, whatever their scalar types."""
    scalar = r": (?:STRING|VOID|BOOLEAN|BIGINT|DOUBLE|FLOAT|DATE|TIMESTAMP(?:_NTZ)?|BINARY|VARIANT|DECIMAL\(\d+,\d+\))"
    return F.xxhash64(F.regexp_replace(F.schema_of_variant(record), scalar, ""))


def _turn(record, role: str, text: str) -> F.Column:
    role = F.variant_get(record, role, "string") if role.startswith("$") else F.lit(role)
    return F.struct(role.alias("role"), F.variant_get(record, text, "string").alias("text"))


def _turns(record, layout: Layout) -> F.Column:
    return F.array(*(_turn(record, role, text) for role, text in layout.turns))


def canonical_turns(record, layouts: tuple[Layout, ...] = LAYOUTS) -> F.Column:
    """The record's turns as structs of role and text; null for an unknown shape."""
    mark, found = fingerprint(record), F.lit(None)
    for layout in layouts:
        if layout.each is None:
            turns = _turns(record, layout)
        else:
            turns = F.flatten(F.transform(F.variant_get(record, layout.each, "array<variant>"),
                                          lambda one: _turns(one, layout)))
        found = F.when(mark == F.xxhash64(F.lit(layout.shape)), turns).otherwise(found)
    return found


def escape(text) -> F.Column:
    """``text`` without control strings: ``<|`` gets a backslash, ``<\\|`` one more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text) -> F.Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_chats(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """One formatted conversation per ``conv_id``.

    ``records`` has ``conv_id``, a ``turn`` that orders a conversation's records
    and the variant ``record``.  Returns ``segments``, whose texts joined are
    the formatted conversation; ``loss`` marks those to learn from.  Records
    of an unknown shape add no turn and are counted in ``n_unknown``.  Null
    roles and texts are empty; turns with equal numbers are ordered by role
    and text, turns without a number come last; records without a ``conv_id`` form one conversation.
    """
    turns = (records.select("conv_id", "turn", canonical_turns("record", layouts).alias("turns"))
             .select("conv_id", "turn", F.col("turns").isNull().alias("unknown"), F.posexplode_outer("turns")))
    name = F.coalesce(F.col("col.role"), F.lit(""))
    role = F.coalesce(F.element_at(F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair)), name), name)
    shown = F.replace(escape(role), F.lit("\n"), F.lit(BREAK))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.array(part(F.concat(F.lit(OPEN), shown, F.lit("\n")), F.lit(False)),
                       part(escape(F.coalesce(F.col("col.text"), F.lit(""))), role == "assistant"),
                       part(F.lit(CLOSE), F.lit(False)))
    ordered = F.sort_array(F.collect_list(F.when(~F.col("unknown"), F.struct(
        F.col("turn").isNull(), "turn", "pos", segments.alias("segments")))))
    return turns.groupBy("conv_id").agg(F.flatten(F.transform(ordered, lambda t: t["segments"])).alias("segments"),
                                        F.count_if("unknown").alias("n_unknown"))


def parse_chat(formatted) -> F.Column:
    """Roles and texts read back from a formatted conversation."""
    turns = F.split(formatted, r"<\|im_end\|>\n")
    head = lambda t: F.substring_index(t, "\n", 1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.replace(F.substr(head(t), F.lit(len(OPEN) + 1)), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substr(t, F.char_length(head(t)) + 2)).alias("text")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations stored by turn and describe what can be read back from the result."""
    record = F.to_variant_object(F.struct("role", "text"))
    chats = format_chats(conversations.select("conv_id", "turn", record.alias("record")))
    joined = F.array_join(F.col("segments.text"), "")
    learnt = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    chats = chats.select("conv_id", joined.alias("formatted"), learnt.alias("learnt")).withColumn(
        "turns", parse_chat("formatted"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                        F.char_length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))
