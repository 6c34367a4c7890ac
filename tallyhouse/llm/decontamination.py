"""Finding benchmark items in training documents, small changes included.

An item may occur with a budget of edits, one for every ``CHARS_PER_EDIT``
characters. Split into one piece more than that budget, at least one piece of
any such occurrence is unchanged. All pieces are searched at once in the whole
text, and around each hit the smallest edit distance of the item to any part of
the text is computed bit-parallel (Myers).

Both sides are compared in lower case, with one space for each run of
characters that aren't letters or digits.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHARS_PER_EDIT = 20
#: Items shorter than this have no budget: their words must occur as they are.
MIN_CHARS = 25
#: Characters of benchmark text that one pass over the documents searches for.
PASS_CHARS = 4_000_000

_BREAK = re.compile(r"[\W_]+")
_HITS = "array<struct<item_id: bigint, edits: int>>"


def plain(text: str | None) -> str:
    """Lower-case words with single spaces."""
    return _BREAK.sub(" ", text.lower()).strip() if isinstance(text, str) else ""


def least_edits(item: str, text: str) -> int:
    """The smallest edit distance of ``item`` to any part of ``text``."""
    places: dict[str, int] = defaultdict(int)
    for i, char in enumerate(item):
        places[char] |= 1 << i
    every = (1 << len(item)) - 1
    last = 1 << (len(item) - 1)
    up, down, edits = every, 0, len(item)  # vertical differences of +1 and -1
    least = edits
    for char in text:
        equal = places.get(char, 0)
        level = (((equal & up) + up) ^ up) | equal | down
        right_up = down | (every & ~(level | up))
        right_down = up & level
        if right_up & last:
            edits += 1
        elif right_down & last:
            edits -= 1
            least = min(least, edits)
        right_up = right_up << 1 & every
        right_down = right_down << 1 & every
        up = right_down | (every & ~(equal | down | right_up))
        down = right_up & (equal | down)
    return least


class ItemSearch:
    """Searches texts for all items at once."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.items = [(key, plain(text)) for key, text in items]
        pieces: dict[str, list[tuple[int, int | None]]] = defaultdict(list)
        for n, (key, text) in enumerate(self.items):
            if len(text) < MIN_CHARS:
                if text:
                    pieces[f" {text} "].append((n, None))
                continue
            parts = self.budget(text) + 1
            cuts = [len(text) * k // parts for k in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[text[a:b]].append((n, a))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        if pieces:
            self.pieces.make_automaton()
        else:
            self.pieces = None

    @staticmethod
    def budget(text: str) -> int:
        return len(text) // CHARS_PER_EDIT

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """(item id, edits) of each item in the text."""
        text = f" {plain(text)} "
        short, starts = set(), defaultdict(list)
        if self.pieces is not None:
            for end, (size, places) in self.pieces.iter(text):
                for n, offset in places:
                    if offset is None:
                        short.add(n)
                    else:
                        starts[n].append(end + 1 - size - offset)
        found = [(self.items[n][0], 0) for n in sorted(short)]
        for n, where in starts.items():
            key, item = self.items[n]
            budget = self.budget(item)
            # Starts close together share one window, so no part of the text is compared twice.
            windows: list[list[int]] = []
            for start in sorted(where):
                low, high = max(0, start - budget), start + len(item) + budget
                if windows and low <= windows[-1][1] - len(item):
                    windows[-1][1] = high
                else:
                    windows.append([low, high])
            edits = min(0 if item in text[a:b] else least_edits(item, text[a:b])
                        for a, b in windows)
            if edits <= budget:
                found.append((key, edits))
        return found


def _searcher(items: list[tuple[int, str | None]]):
    """A function of a text column that finds ``items``."""

    @F.pandas_udf(_HITS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        every = ItemSearch(items)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "edits": e} for i, e in every.find(t)]
                             for t in texts], dtype=object)

    return search


def with_benchmark_items(docs: DataFrame, benchmark: DataFrame, column: str = "benchmark_items"
                         ) -> DataFrame:
    """Add an array of (item_id, edits): the items that each whole text contains.

    Null and empty texts and items match nothing. Items under ``MIN_CHARS`` characters
    match wherever their words stand in a row, even a single word: leave out of
    ``benchmark`` what is too common to tell anything. ``benchmark`` has item_id and
    text; it is searched for in passes of a bounded number of characters.
    """
    items = benchmark.select("item_id", "text").filter("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = total // PASS_CHARS + 1
    found = []
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        found.append(_searcher([(r["item_id"], r["text"]) for r in part])("text"))
    return docs.withColumn(column, found[0] if len(found) == 1 else F.concat(*found))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """(doc_id, item_id, edits): every benchmark item that a document contains."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return with_benchmark_items(docs, benchmark).select(
        "doc_id", F.inline("benchmark_items"))
