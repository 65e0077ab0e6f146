"""Chat formatting: conversations to marked text segments with a loss flag per segment.

A declarative ``ChatTemplate`` names the marks around a turn, the roles whose text is trained on
and the allowed role changes. ``format_conversations`` checks each conversation's turn order with
that finite-state machine (the state is the previous turn's role) and emits the text segments;
``read_conversations`` parses the formatted text back.

Control strings inside a text are escaped reversibly: a backslash is doubled and ``\\_`` is put
behind the first character of any control string, so a mark never occurs inside a turn's text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

START = "start"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, trained roles and allowed role changes of a chat format."""

    open_mark: str = "### "
    role_end: str = ": "
    close_mark: str = " </turn>\n"
    # strings that must not occur inside a role or a text
    control: tuple[str, ...] = ("###", "</turn>")
    trained_roles: tuple[str, ...] = ("assistant",)
    # state -> roles that may follow; a conversation must end in one of final_roles
    transitions: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })
    final_roles: tuple[str, ...] = ("assistant",)


def escape(value: Column, control: tuple[str, ...]) -> Column:
    """``value`` with backslashes doubled and every control string broken up by ``\\_``."""
    out = F.regexp_replace(value, r"\\", r"\\\\")
    for mark in control:
        out = F.regexp_replace(out, f"{re.escape(mark[0])}(?={re.escape(mark[1:])})",
                               re.sub(r"([\\$])", r"\\\1", mark[0]) + r"\\_")
    return out


def unescape(value: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(value, r"\\(\\)|\\_", "$1")


def format_conversations(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Segments of every conversation, three per turn: opening mark, text, closing mark.

    Args:
        rows: ``conv_id, turn, role, text`` and any other columns, which are ignored. Rows of a
            conversation are ordered by turn; ties by role, then text; a null turn comes first. A
            null role or text counts as empty. Repeated rows are turns of their own.

    Returns:
        conv_id, turn_index (from 0), part (0 to 2), text, loss (true for the texts of trained
        roles) and violation: null, or why the turn breaks the template's turn order. Turns that
        break it are still formatted, so a caller chooses between mending and dropping.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = (rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("turn_index", F.row_number().over(order) - 1)
             .withColumn("state", F.coalesce(F.lag("role").over(order), F.lit(START)))
             .withColumn("last", F.lead("role").over(order).isNull()))
    allowed = F.lit(False)
    for state, following in template.transitions.items():
        before = (F.col("turn_index") == 0) if state == START else \
            (F.col("turn_index") > 0) & (F.col("state") == state)
        allowed = allowed | (before & F.col("role").isin(*following))
    violation = (F.when(~allowed, F.concat(F.lit("'"), "role", F.lit("' may not follow '"), "state", F.lit("'")))
                 .when(F.col("last") & ~F.col("role").isin(*template.final_roles),
                       F.concat(F.lit("ends with '"), "role", F.lit("'"))))
    role = escape(F.col("role"), template.control + (template.role_end,))
    part = lambda k, text, loss: F.struct(F.lit(k).alias("part"), text.alias("text"), loss.alias("loss"))
    segments = F.array(
        part(0, F.concat(F.lit(template.open_mark), role, F.lit(template.role_end)), F.lit(False)),
        part(1, escape(F.col("text"), template.control), F.col("role").isin(*template.trained_roles)),
        part(2, F.lit(template.close_mark), F.lit(False)))
    return (turns.select("conv_id", "turn_index", violation.alias("violation"), F.explode(segments).alias("s"))
            .select("conv_id", "turn_index", "s.part", "s.text", "s.loss", "violation"))


DIGESTS = T.StructType([
    T.StructField("conv_id", T.LongType()), T.StructField("n_turns", T.LongType()),
    T.StructField("turns_sha256", T.StringType()), T.StructField("loss_chars", T.LongType()),
    T.StructField("loss_sha256", T.StringType()), T.StructField("formatted_chars", T.LongType()),
    T.StructField("n_violations", T.LongType())])


def read_conversations(segments: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """The turns parsed back out of formatted segments: conv_id, turn_index, role, text, and for
    each turn the unescaped text under the loss mask, its formatted length and its violation."""
    # segments of a turn meet again by key; a turn is bounded by the length of one row's text
    turns = segments.groupBy("conv_id", "turn_index").agg(
        F.array_sort(F.collect_list(F.struct("part", "text", "loss"))).alias("parts"),
        F.max("violation").alias("violation"))
    whole = F.array_join(F.transform("parts", lambda p: p["text"]), "")
    loss = F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: p["text"]), "")
    body = F.col("whole").substr(F.lit(len(template.open_mark) + 1),
                                 F.length("whole") - len(template.open_mark) - len(template.close_mark))
    cut = F.instr(F.col("body"), template.role_end)
    return (turns.select("conv_id", "turn_index", "violation", whole.alias("whole"), loss.alias("loss"))
            .withColumn("body", body)
            .select("conv_id", "turn_index",
                    unescape(F.col("body").substr(F.lit(1), cut - 1)).alias("role"),
                    unescape(F.col("body").substr(cut + len(template.role_end), F.length("body"))).alias("text"),
                    unescape(F.col("loss")).alias("loss_text"),
                    F.length("whole").cast("long").alias("formatted_chars"), "violation"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation: its counts and SHA-256 digests over all turns in order.

    The turns stream through in order with a running digest, so a conversation of any length needs
    constant memory.
    """
    names = ["conv_id", "role", "text", "loss_text", "formatted_chars", "violation"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def close():
            conv, n, turns_hash, chars, loss_hash, formatted, bad = current
            done.append((conv, n, turns_hash.hexdigest(), chars, loss_hash.hexdigest(), formatted, bad))

        def flush():
            columns = list(zip(*done)) or [()] * len(DIGESTS)
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], DIGESTS.names)
            done.clear()
            return out

        for batch in batches:
            for conv, role, text, loss, formatted, bad in zip(*(batch.column(n).to_pylist() for n in names)):
                if current is None or current[0] != conv:
                    if current is not None:
                        close()
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                current[3] += len(loss)
                current[4].update(loss.encode())
                current[5] += formatted
                current[6] += bad is not None
            yield flush()
        if current is not None:
            close()
            yield flush()

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn_index")
            .select(*names).mapInArrow(digest, DIGESTS))


def conversation_report(rows: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format conversations, read them back and report each one's counts and digests."""
    return conversation_digests(read_conversations(format_conversations(rows, template), template))
