"""Chat transcripts as training text, with typed content parts.

A turn's content is a list of text, image, audio and document parts.  A visitor
flattens it: text is kept, every other part leaves a placeholder in its place and
an attachment record with its reference and the tokens that it will expand to.

The template puts learned turns between ``<s>`` and ``</s>`` and all others
between ``[INST]`` and ``[/INST]``, each with its role on a line of its own.  Such
strings inside a text get a backslash after their first character, and one more
if they have some already, so the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import cycle, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from itemweave.llm.common import vectorized

PARTS = "array<struct<type:string,text:string,ref:string,units:bigint>>"
FORMATTED = (
    "formatted string, n_turns long, loss array<struct<start:bigint,end:bigint>>, "
    "attachments array<struct<turn:bigint,type:string,ref:string,tokens:bigint>>"
)
LEARNED_ROLE = "assistant"
#: Tokens that one unit of an attachment expands to: an image tile, a second of audio, a document page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 600}

_CONTROL = r"(?=(?:/?INST|IMAGE|AUDIO|DOCUMENT)\]|/?s>)"
_ESCAPE, _UNESCAPE = re.compile(rf"([\[<])(\\*){_CONTROL}"), re.compile(rf"([\[<])\\(\\*){_CONTROL}")
_PLACEHOLDER = re.compile(r"\[(IMAGE|AUDIO|DOCUMENT)\]")
_TURN = re.compile(r"\[INST\]([^\n]*)\n(.*?)\[/INST\]|<s>([^\n]*)\n(.*?)</s>", re.DOTALL)


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def joined_texts(parts: list[dict]) -> Iterator[dict]:
    """The parts of a turn with neighbouring texts made one, as a control string may be spread over them."""
    for attached, same in groupby(parts, key=lambda part: part["type"] in UNIT_TOKENS):
        if attached:
            yield from same
        else:
            yield {"type": "text", "text": "".join(part["text"] or "" for part in same)}


class PartVisitor:
    """Flattens the parts of a conversation's turns, in order."""

    def __init__(self):
        self.attachments: list[dict] = []

    def visit(self, turn: int, part: dict) -> str:
        """A part's text in the transcript.  A type that isn't known counts as text."""
        kind = part["type"] if part["type"] in UNIT_TOKENS else "text"
        return getattr(self, f"visit_{kind}")(turn, part)

    def visit_text(self, turn: int, part: dict) -> str:
        return escape(part["text"] or "")

    def visit_image(self, turn: int, part: dict) -> str:
        return self._attach(turn, part)

    def visit_audio(self, turn: int, part: dict) -> str:
        return self._attach(turn, part)

    def visit_document(self, turn: int, part: dict) -> str:
        return self._attach(turn, part)

    def _attach(self, turn: int, part: dict) -> str:
        kind = part["type"]
        units = 1 if pd.isna(part["units"]) else int(part["units"])
        self.attachments.append({"turn": turn, "type": kind, "ref": part["ref"], "tokens": units * UNIT_TOKENS[kind]})
        return f"[{kind.upper()}]"


def format_turns(turns: list[dict]) -> tuple[str, int, list[dict], list[dict]]:
    """A conversation's text, its turns, the spans to learn and its attachments."""
    visitor, pieces, loss, length = PartVisitor(), [], [], 0
    for number, turn in enumerate(turns):
        role = turn["role"] or ""
        parts = turn["parts"] if turn["parts"] is not None else []
        content = "".join(visitor.visit(number, part) for part in joined_texts(parts))
        start, end = ("<s>", "</s>") if role == LEARNED_ROLE else ("[INST]", "[/INST]")
        head = start + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        if role == LEARNED_ROLE:
            loss.append({"start": length + len(head), "end": length + len(head) + len(content)})
        pieces.append(head + content + end)
        length += len(pieces[-1])
    return "".join(pieces), len(turns), loss, visitor.attachments


def read_parts(formatted: str) -> list[tuple[str, list[tuple[str, str]]]]:
    """Role and parts of each turn of a formatted conversation: type and text, which attachments lack."""
    turns = []
    for match in _TURN.finditer(formatted):
        role, text = match.group(1, 2) if match[1] is not None else match.group(3, 4)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
        # Placeholders that a text imitates are escaped, so these are real ones.
        pieces = _PLACEHOLDER.split(text)
        parts = [(kind, piece) for kind, piece in zip(cycle(["text", "attachment"]), pieces) if piece or kind != "text"]
        turns.append((role, [(k, unescape(p)) if k == "text" else (p.lower(), "") for k, p in parts]))
    return turns


def read_back(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation, as they were; attachments leave their placeholder."""
    return [
        (role, "".join(text if kind == "text" else f"[{kind.upper()}]" for kind, text in parts))
        for role, parts in read_parts(formatted)
    ]


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``formatted``, ``n_turns``, ``loss`` and ``attachments``.

    Input rows are turns with ``conv_id``, ``turn``, ``role`` and ``text``, or
    ``parts`` (see ``PARTS``) where they hold more than text.  Turns follow
    ``turn``, nulls first, and equal numbers follow role and text.  A null role,
    text or list of parts is empty.  Repeated rows are turns of their own, and a
    null ``conv_id`` is a conversation.  Other columns are ignored.  ``loss`` has
    the spans of assistant texts, in characters of ``formatted``.
    """
    text = F.array(F.struct(
        F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("bigint").alias("units"),
    )).cast(PARTS)
    parts: Column = text
    if "parts" in turns.columns:
        parts = F.coalesce(F.col("parts").cast(PARTS), text) if "text" in turns.columns else F.col("parts").cast(PARTS)

    @F.pandas_udf(FORMATTED)
    def format_all(conversations: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(format_turns, conversations), columns=["formatted", "n_turns", "loss", "attachments"])

    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", parts.alias("parts")))).alias("t"))
    return gathered.select("conv_id", format_all("t").alias("f")).select("conv_id", "f.*")


@vectorized("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
def _digests(formatted: pd.Series, loss: pd.Series) -> pd.DataFrame:
    rows = []
    for text, spans in zip(formatted, loss):
        turns = read_back(text)
        learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
        whole = "".join(f"{role}\n{said}\n" for role, said in turns)
        digests = [sha256(t.encode("utf-8", "replace")).hexdigest() for t in (whole, learned)]
        rows.append((len(turns), digests[0], len(learned), digests[1]))
    return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"])


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the result."""
    formatted = format_conversations(turns).withColumn("d", _digests("formatted", "loss"))
    return formatted.select("conv_id", "d.*", F.length("formatted").cast("long").alias("formatted_chars"))
