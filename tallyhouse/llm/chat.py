"""Conversations as training text with a mask over the assistant's words.

A conversation is written as one string, each turn as

    <s>[INST]role[/INST]text</s>

Where a text itself contains such a control string, a backslash goes after the
control string's first character (``</s>`` becomes ``<\\/s>``; one more for each
that is there already), so :func:`read_turns` gives back exactly what was said.

The whole string is encoded once. No token reaches across a control string's edge, so
each belongs to the template or to a text. Those of an assistant's text count for the
loss; they are found by binary search in the token offsets.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers, processors

_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\])")
_EDGES = r"<s>\[INST\]|\[/INST\]|</s>"
_TURN = re.compile(r"<s>\[INST\](.*?)\[/INST\](.*?)</s>", re.S)
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def render(roles: list[str], texts: list[str]) -> tuple[str, np.ndarray]:
    """The conversation as one string, and the bounds of the texts to learn in it."""
    parts, spans, at = [], [], 0
    for role, text in zip(roles, texts):
        head, text = f"<s>[INST]{escape(role)}[/INST]", escape(text)
        parts += [head, text, "</s>"]
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(text)))
        at += len(head) + len(text) + len("</s>")
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def align(spans: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark the tokens that overlap a span, and bound what those tokens cover.

    Spans and token offsets are in order of their place in the text.
    """
    mask = np.zeros(len(offsets), bool)
    covered = []
    first = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    for (start, end), a, b in zip(spans, first, last):
        if start < end and a < b:
            mask[a:b] = True
            covered.append((offsets[a, 0], offsets[b - 1, 1]))
    return mask, np.array(covered, np.int64).reshape(-1, 2)


@cache
def _tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True  # their strings are ordinary text here
    if isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
        tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    edges = pre_tokenizers.Split(Regex(_EDGES), "isolated")
    tokenizer.pre_tokenizer = (pre_tokenizers.Sequence([edges, tokenizer.pre_tokenizer])
                               if tokenizer.pre_tokenizer else edges)
    return tokenizer


def format_conversations(rows: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row for each conversation, from rows with conv_id, turn, role and text.

    Returns conv_id, n_turns, formatted, token_ids, loss_mask (for each token) and
    loss_starts and loss_ends: what the masked tokens of each assistant text cover,
    as places in ``formatted``. Turns without a number come first, equal
    ones in order of role and text; a null role or text is empty. Rows without a
    conversation id form one conversation. ``tokenizer_path`` is a definition
    for the tokenizers library, read where the job is started.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = rows.sparkSession.sparkContext.broadcast(file.read())
    kind = ("formatted string, token_ids array<int>, loss_mask array<boolean>, "
            "loss_starts array<int>, loss_ends array<int>")

    @F.pandas_udf(kind)
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tokenizer = _tokenizer(definition.value)
        for roles, texts in batches:
            rendered = [render(list(r), list(t)) for r, t in zip(roles, texts)]
            out = []
            for formatted, spans in rendered:
                encoded = tokenizer.encode(formatted, add_special_tokens=False)
                mask, covered = align(spans, np.array(encoded.offsets).reshape(-1, 2))
                out.append((formatted, encoded.ids, mask, covered[:, 0], covered[:, 1]))
            yield pd.DataFrame(out, columns=["formatted", "token_ids", "loss_mask",
                                             "loss_starts", "loss_ends"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("_encoded", encode(F.col("turns.role"), F.col("turns.text")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), "_encoded.*"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say and teach, read back from them.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break
    for each turn), loss_chars and loss_sha256 (of all text under the mask,
    unescaped) and formatted_chars.
    """
    kind = "turns string, learned string"

    @F.pandas_udf(kind)
    def read(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({
            "turns": ["".join(f"{role}\n{text}\n" for role, text in read_turns(t))
                      for t in texts],
            "learned": ["".join(unescape(t[a:b]) for a, b in zip(x, y))
                        for t, x, y in zip(texts, starts, ends)]})

    return formatted.withColumn("_read", read("formatted", "loss_starts", "loss_ends")).select(
        "conv_id", "n_turns", F.sha2("_read.turns", 256).alias("turns_sha256"),
        F.length("_read.learned").cast("long").alias("loss_chars"),
        F.sha2("_read.learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
