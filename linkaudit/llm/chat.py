"""Conversations as training text, with the spans that a model learns from.

Control strings such as ``<|im_end|>`` inside a message are escaped by one
backslash after the ``<``, one more if backslashes stand there already, so
that messages can neither end their turn nor open another, and every message
can be read back as it was.

Turns stand in the order of ``turn``; equal ones by role, then text, nulls
first.  A null role or text counts as empty.  Messages of a null conversation
id form one conversation.  A conversation becomes one string, so all of it
meets in one task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkaudit.llm.template import compile_template

CHAT_TEMPLATE = r"""{% for message in messages %}{{ '<|im_start|>' + message.role | header + '\n' }}
{%- if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}
{%- else %}{{ message.text | escape }}{% endif %}{{ '<|im_end|>' + '\n' }}{% endfor %}""".replace("\n{%-", "{%")

_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)
_HEADER = {"\\": "\\\\", "\n": "\\n", "|": "\\p"}


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_header(text: str) -> str:
    """A role on one line without control strings."""
    return re.sub(r"[\\\n|]", lambda m: _HEADER[m[0]], text)


def unescape_header(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "p": "|"}.get(m[1], m[1]), text)


def format_conversations(conversations: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """(conv_id, formatted, spans): the text of every conversation, and the
    character spans of its generation blocks."""
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), F.col("role"), F.col("text")))).alias("messages"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = compile_template(template, {"escape": escape, "header": escape_header})
        for batch in batches:
            found = [run(messages=[m if isinstance(m, dict) else m.asDict() for m in messages])
                     for messages in batch["messages"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "formatted": [text for text, _ in found],
                                "spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in found]})
    return turns.mapInPandas(render, "conv_id long, formatted string, spans array<struct<start: int, end: int>>")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of every turn of a text in the default template."""
    return [(unescape_header(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Turn counts, digests and loss sizes, read back from formatted texts."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv, text, spans in zip(batch["conv_id"], batch["formatted"], batch["spans"]):
                turns = read_turns(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                sums = [hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest()
                        for x in ("".join(f"{role}\n{said}\n" for role, said in turns), loss)]
                rows.append((conv, len(turns), sums[0], len(loss), sums[1], len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                              "formatted_chars"])
    return format_conversations(conversations).mapInPandas(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")
