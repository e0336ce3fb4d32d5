"""Chat logs rebuilt from events and rendered for training.

A log holds what happened to each message of a conversation: it was opened, streamed in
pieces, edited, or generated anew. The events of a message are folded in the order of
their sequence numbers. Work is dealt by conversation and message, so a conversation of
any length is spread over many tasks; only the digests at the end read one in order.

A rendered turn is ``<turn>role``, the text, and ``</turn>``, each on lines of their own.
A text that holds one of these marks gets a backslash before it, after any backslashes
already there, and loses exactly that one when read back; other text stays as it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LEARNED_ROLE = "assistant"
MARK = r"(</?turn>)"
# Event kinds that replace the text so far; a "delta" adds to it, other kinds are ignored.
NEW_TEXT = ("message", "edit", "regenerate")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into messages: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``; ``message``, which names and orders the messages and may
    have any type that sorts; ``seq``, the order of events; ``kind``; ``role``; ``text``.
    A message has the text of its last ``message``, ``edit`` or ``regenerate`` event and
    the ``delta`` events after it. Its role is the last one given. Null texts are empty.
    Events with equal ``seq`` are taken with new texts first, then by text.
    """
    known = events.filter(F.col("kind").isin(*NEW_TEXT, "delta"))
    event = F.struct("seq", (F.col("kind") == "delta").alias("adds"), F.coalesce("text", F.lit("")).alias("text"), "role")
    folded = known.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    start = F.coalesce(F.array_max(F.transform("log", lambda e, i: F.when(~e["adds"], i))), F.lit(0))
    text = F.array_join(F.transform(F.filter("log", lambda e, i: i >= start), lambda e: e["text"]), "")
    roles = F.filter("log", lambda e: e["role"].isNotNull())
    return folded.select("conv_id", "message", F.coalesce(F.try_element_at(roles, F.lit(-1))["role"], F.lit("")).alias("role"), text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``message`` and its ``rendered`` turn; ``loss_start`` and
    ``loss_length`` give the characters of it that a model should learn, none but the
    assistant's text. The turns of a conversation in order, joined, are its training text.
    """
    role = F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    header = F.concat(F.lit("<turn>"), role, F.lit("\n"))
    text = F.regexp_replace("text", MARK, r"\\$1")
    return messages.select(
        "conv_id",
        "message",
        F.concat(header, text, F.lit("\n</turn>\n")).alias("rendered"),
        F.length(header).alias("loss_start"),
        F.when(F.col("role") == LEARNED_ROLE, F.length(text)).otherwise(0).alias("loss_length"),
    )


def plain_text(rendered: str) -> str:
    """Take the added backslashes out of a rendered text."""
    return re.sub(r"\\" + MARK, r"\1", rendered)


def read_turns(rendered: str) -> list[tuple[str, str]]:
    """The (role, text) turns that a training text was rendered from."""
    turns = re.findall(r"<turn>([^\n]*)\n(.*?)\n(?<!\\)</turn>\n", rendered, re.DOTALL)
    unescape = {"\\\\": "\\", "\\n": "\n"}
    return [(re.sub(r"\\[\\n]", lambda m: unescape[m[0]], role), plain_text(text)) for role, text in turns]


DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def rendered_digests(rendered: DataFrame) -> DataFrame:
    """Digests of each conversation, read back from its rendered turns.

    ``turns_sha256`` is over role and text of every turn, a line break after each;
    ``loss_sha256`` and ``loss_chars`` are over the text under the loss mask. Turns stream
    through in order, so memory doesn't grow with a conversation. Rows without a
    conversation id count as one conversation.
    """
    ordered = rendered.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    kept = ordered.select("conv_id", "rendered", "loss_start", "loss_length")
    schema = StructType([kept.schema["conv_id"], *StructType.fromDDL(DIGESTS).fields])

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def batch(rows):
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=arrow_schema)

        done, current, n, turns, loss, chars, size = [], None, 0, None, None, 0, 0
        for columns in batches:
            for conv_id, text, start, length in zip(*(c.to_pylist() for c in columns.columns), strict=True):
                if turns is None or conv_id != current:
                    if turns is not None:
                        done.append((current, n, turns.hexdigest(), chars, loss.hexdigest(), size))
                    current, n, turns, loss, chars, size = conv_id, 0, hashlib.sha256(), hashlib.sha256(), 0, 0
                for role, said in read_turns(text):
                    n += 1
                    turns.update(f"{role}\n{said}\n".encode())
                learned = plain_text(text[start : start + length])
                loss.update(learned.encode())
                chars += len(learned)
                size += len(text)
            if len(done) > 1000:
                yield batch(done)
                done = []
        if turns is not None:
            done.append((current, n, turns.hexdigest(), chars, loss.hexdigest(), size))
        yield batch(done)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(schema)
    return kept.mapInArrow(run, schema)
