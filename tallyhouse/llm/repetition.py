"""Counts that show how repetitive or symbol-laden a text is."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd

from tallyhouse.llm.hashing import blocks, mix

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Word hashes of whole texts are looked at together up to about this many.
_TOGETHER = 1 << 19

_WHITE = " \t\n\v\f\r"
_WORD_START = np.ones(256, bool)  # bytes that begin a character of a word
_WORD_START[[*map(ord, _WHITE), *range(0x80, 0xC0)]] = False
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*map(ord, SYMBOLS)]] = True


def repeated_windows(words: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Mark the words of every 3-word window that its text holds twice or more."""
    marked = np.zeros(len(words), bool)
    if len(words) < 3:
        return marked
    inside = np.flatnonzero(owners[2:] == owners[:-2])
    if not len(inside):
        return marked
    keys = mix(words[:-2] + np.uint64(3) * mix(words[1:-1]) + np.uint64(7) * mix(
        words[2:] + np.uint64(1)))[inside]
    keys = mix(keys + owners[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = inside[order[np.append(same, False) | np.insert(same, 0, False)]]
    for k in range(3):
        marked[twice + k] = True
    return marked


def duplicate_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line of the text."""
    if not isinstance(text, str) or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(_WHITE)]
    return len(lines) - len(set(lines))


def text_counts(texts: Iterable[str | None]) -> pd.DataFrame:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words of each text."""
    texts = list(texts)
    n = len(texts)
    out = {k: np.zeros(n) for k in ("n_words", "word_chars", "n_symbols")}
    repeated = np.zeros(n)
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def settle() -> None:
        if held:
            words, owners = (np.concatenate(x) for x in zip(*held))
            repeated[:] += np.bincount(owners[repeated_windows(words, owners)], minlength=n)
            held.clear()

    last = -1
    for block in blocks(texts):
        if block.owners[0] != last and sum(len(w) for w, _ in held) > _TOGETHER:
            settle()
        last = block.owners[-1]
        words = block.words()
        counts = words.last - words.first
        np.add.at(out["n_words"], block.owners, counts)
        for name, table in (("word_chars", _WORD_START), ("n_symbols", _SYMBOL)):
            out[name] += block.add_up(table[block.data], block.starts, block.ends, n)
        held.append((words.hashes(), np.repeat(block.owners, counts)))
    settle()
    frame = pd.DataFrame(out).astype("int64")
    frame["n_dup_lines"] = np.array([duplicate_lines(t) for t in texts], np.int64)
    frame["n_repeat_words"] = repeated.astype(np.int64)
    return frame
