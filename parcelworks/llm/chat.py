"""Chat logs folded into final messages and rendered for training.

A log holds one row per event: conv_id, seq (the order within the conversation),
message (which message it belongs to), event, role and text.  ``start`` opens a message
with a role, ``delta`` adds text to it, ``edit`` replaces its text and ``regenerate``
clears it.  Events are folded message by message, so one endless conversation spreads
over many tasks.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
TRAINED_ROLE = "assistant"
#: Control strings of this and other common templates, with any backslashes already in them.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
_RENDERED = re.compile(re.escape(TURN) + "(.*)" + re.escape(TEXT) + "(.*)" + re.escape(END), re.DOTALL)


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, so that none is left; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"$1\\$2$3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, position, role, text), ``position`` being a message's first seq.

    Null texts add nothing.  Ties in seq are folded in order of event, role and text, so an
    edit replaces what a delta of the same seq added.
    """
    steps = F.array_sort(F.collect_list(F.struct("seq", "event", "role", F.coalesce("text", F.lit("")).alias("text"))))
    last = F.array_max(F.transform("steps", lambda s, k: F.when(s["event"] != "delta", k)))
    return (events.groupBy("conv_id", "message").agg(steps.alias("steps")).withColumn("last", last)
            .select("conv_id", F.col("steps")[0]["seq"].alias("position"),
                    F.try_element_at(F.filter("steps", lambda s: s["role"].isNotNull()), F.lit(1))["role"].alias("role"),
                    F.array_join(F.transform(F.filter("steps", lambda s, k: k >= F.coalesce("last", F.lit(0))),
                                             lambda s: s["text"]), "").alias("text")))


def render_messages(messages: DataFrame) -> DataFrame:
    """Each message as ``formatted`` text, and the span of it that a model is trained to write.

    A conversation's training text is its messages' texts in order of ``position``.  Spans
    are in code points and empty for roles other than the assistant.
    """
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT))
    body = escape(F.col("text"))
    trained = F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False))
    return messages.select("conv_id", "position", F.concat(head, body, F.lit(END)).alias("formatted"),
                           F.length(head).alias("loss_start"),
                           (F.length(head) + F.when(trained, F.length(body)).otherwise(0)).alias("loss_end"))


def read_back(rendered: DataFrame) -> DataFrame:
    """Per conversation: turns, characters and digests of what its rendered messages hold.

    Messages are read in order as they stream by, so a conversation of any length takes no
    more memory than one message.  Messages without a conv_id form one conversation.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, all_turns, rows = None, None, []
        for batch in batches:
            for own, text, start, end in zip(*(batch[c].to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if own != conv or not all_turns:
                    if all_turns:
                        rows.append((conv, turns, all_turns.hexdigest(), trained, loss.hexdigest(), size))
                    conv, turns, trained, size = own, 0, 0, 0
                    all_turns, loss = hashlib.sha256(), hashlib.sha256()
                role, said = map(unescape, _RENDERED.fullmatch(text).groups())
                learned = unescape(text[start:end])
                all_turns.update(f"{role}\n{said}\n".encode())
                loss.update(learned.encode())
                turns, trained, size = turns + 1, trained + len(learned), size + len(text)
            if rows:
                yield pa.record_batch([*map(pa.array, zip(*rows))], schema=schema)
                rows = []
        if all_turns:
            yield pa.record_batch([[conv], [turns], [all_turns.hexdigest()], [trained], [loss.hexdigest()], [size]], schema=schema)

    return (rendered.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def conversation_digests(events: DataFrame) -> DataFrame:
    """What the rendered conversations of a log hold, read back from the rendered text."""
    return read_back(render_messages(fold_events(events)))
