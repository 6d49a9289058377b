"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A text is cut between units, which are words with the white space before them;
white space at the end is a unit too. Where the n-th unit ends is found in an
index over the text's UTF-8 bytes: they are taken in blocks of fixed size, and a
Fenwick tree holds how many units end and how many characters begin in each. A
descent by halving steps leads to the block, and only that one is searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 4096
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
# Percent of texts that are cut, and percent of those whose suffix comes first.
CUT_PERCENT = 50
SUFFIX_FIRST_PERCENT = 80
SEED = 42


class UnitIndex:
    """Counts of unit ends and characters in the blocks of one text."""

    def __init__(self, text: bytes, block_bytes: int = BLOCK_BYTES) -> None:
        data = np.frombuffer(text, np.uint8)
        space = IS_SPACE[data]
        # A unit ends with the last byte of a word, and with the text.
        self.ends = ~space
        self.ends[:-1] &= space[1:]
        self.ends[-1:] = True
        self.begins = (data & 0xC0) != 0x80  # first bytes of characters
        self.block_bytes = block_bytes
        starts = np.arange(0, len(data), block_bytes)
        self.blocks = len(starts)
        self.units, self.chars = [0], [0]
        for flags, tree in ((self.ends, self.units), (self.begins, self.chars)):
            if self.blocks:
                tree.extend(np.add.reduceat(flags, starts, dtype=np.int64).tolist())
            for node in range(1, self.blocks + 1):
                above = node + (node & -node)
                if above <= self.blocks:
                    tree[above] += tree[node]
        self.n_units = int(np.count_nonzero(self.ends))

    def chars_before(self, units: int) -> int:
        """Number of characters in the first ``units`` units."""
        if not units:
            return 0
        block, units_left, chars = 0, units, 0
        step = 1 << self.blocks.bit_length()
        while step := step >> 1:
            if block + step <= self.blocks and self.units[block + step] < units_left:
                block += step
                units_left -= self.units[block]
                chars += self.chars[block]
        start = block * self.block_bytes
        end = start + int(np.flatnonzero(self.ends[start:start + self.block_bytes])[units_left - 1]) + 1
        return chars + int(np.count_nonzero(self.begins[start:end]))


def cut_places(text: Column, first: Column, second: Column) -> Column:
    """Struct of a text's number of units n and the characters before two cuts, the draws modulo n + 1 (low, high)."""
    def places(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, one, two in batches:
            rows = []
            for text, a, b in zip(texts, one.tolist(), two.tolist()):
                index = UnitIndex(text)
                n = index.n_units
                rows.append((n, index.chars_before(min(a % (n + 1), b % (n + 1))),
                             index.chars_before(max(a % (n + 1), b % (n + 1)))))
            yield pd.DataFrame(rows, columns=["n", "low", "high"], dtype="int64")

    return F.pandas_udf(places, "n long, low long, high long")(text.cast("binary"), first, second)


def fill_in_middle(docs: DataFrame, cut_percent: int = CUT_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
                   seed: int = SEED) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output of every document.

    n: units of the text. form: plain (output is the text), psm (prefix, suffix,
    middle) or spm (suffix, prefix, middle), each part behind its marker. The cuts
    and the form are drawn from seed and doc_id alone, so a row gets the same ones
    in every run. Null counts as empty; empty texts and texts that hold a marker
    stay plain, and plain texts have no lengths. Rows without an id draw as if it
    were empty text; repeated rows come out alike.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *(d.alias(f"_{k}") for k, d in enumerate(draws)))
    whole = (F.col("text") == "") | (F.col("_2") % 100 >= cut_percent)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        whole |= F.contains("text", F.lit(marker))
    form = F.when(whole, "plain").when(F.col("_3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", form.alias("form"), cut_places(F.col("text"), F.col("_0"), F.col("_1")).alias("cut"))
    low, high = F.col("cut.low").cast("int"), F.col("cut.high").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), low))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", low + 1, high - low))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", high + 1, F.length("text")))
    cut = F.col("form") != "plain"
    return rows.select(
        "doc_id", F.col("cut.n").alias("n"), "form", F.when(cut, F.col("cut.low")).alias("prefix_chars"),
        F.when(cut, F.col("cut.high") - F.col("cut.low")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from; exact, as no text that was cut holds a marker."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    part = lambda at: F.get(parts, F.lit(at))
    return F.when(form == "psm", F.concat(part(1), part(3), part(2))).when(
        form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output)
