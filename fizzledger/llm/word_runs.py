"""Finds stretches of text that repeat a short sequence of words many times over.

A run is a stretch of words with period q (words q apart are equal) that holds at
least four periods and cannot be extended.  They are found by internal pattern
matching on the suffix array of each text's words:

* Blocks of 2**k words are taken at every 2**(k-1)-th place.  A run whose period
  lies between half a block and a block holds such a block and, exactly one period
  later, its next occurrence.
* All occurrences of a block are one interval of the suffix array.  A wavelet tree
  over the array answers range successor: the first occurrence within the window
  of one block's length after it.  The distance is the candidate period.
* Blocks in a row with the same distance form a progression.  It covers its run but
  for less than half a block at either end, where words are compared.

Many texts are handled at once.  Each word's number tells its text as well, so that
no block occurs outside its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fizzledger.llm.words import BYTE_VALUES, hash_spans, mix, slices, text_buffer, word_spans

SLICE_BYTES = 4 << 20
PERIODS = 4
SHORTEST_RUN = 6
SHORTEST_BLOCK = 4


class WaveletTree:
    """Answers range queries on a sequence of numbers, for many ranges at once.

    Level by level, from the highest bit down, the numbers are parted stably by
    that bit, zeros first; per level only the running count of zeros is kept.
    """

    def __init__(self, values: np.ndarray, bits: int):
        self.zeros = []
        for bit in range(bits - 1, -1, -1):
            zero = (values >> bit & 1) == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero, dtype=np.int32)]).astype(np.int32))
            values = np.concatenate([values[zero], values[~zero]])

    def count_below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many numbers of places ``low`` to ``high - 1`` are less than ``bound``."""
        below = np.zeros(len(low), dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            a, b = zeros[low], zeros[high]
            one = (bound >> len(self.zeros) - 1 - level & 1) == 1
            below += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return below

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The number with ``rank`` smaller ones among places ``low`` to ``high - 1``."""
        found = np.zeros(len(low), dtype=np.int64)
        for zeros in self.zeros:
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            rank = np.where(one, rank - (b - a), rank)
            found = found << 1 | one
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return found


def repeated_blocks(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of all places whose next four words occur again, and the blocks that occur again.

    Suffixes are sorted by their first word, then by two, four and so on up to
    ``longest`` words, each time only those that still share all words so far
    with another.  A row of the second result is a block: its length, its place,
    and where the interval of its occurrences begins and ends in the array.
    """
    n = len(words)
    part = np.argsort(words)
    new = np.ones(n, dtype=bool)  # the first of those that share their first words
    new[1:] = words[part][1:] != words[part][:-1]
    rank = np.full(n + 1, -1)
    rank[part] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) if n else 0
    width, blocks = 1, [np.zeros((4, 0), dtype=np.int64)]
    while True:
        tied = ~(new & np.append(new[1:], True))[:len(new)]
        if width <= SHORTEST_BLOCK:
            array = part[tied]
            places = np.arange(len(array))
        else:
            array[places] = part
            places = places[tied]
        part, new = part[tied], new[tied]
        if not len(part):
            break
        heads = np.flatnonzero(new)
        sizes = np.diff(np.append(heads, len(new)))
        head = np.repeat(heads, sizes)
        if width >= SHORTEST_BLOCK:
            low, high = places[head], places[head] + np.repeat(sizes, sizes)
            asked = part % (width // 2) == 0
            blocks.append(np.stack([np.full(asked.sum(), width), part[asked], low[asked], high[asked]]))
        if 2 * width > longest:
            break
        classes, after = rank[part], rank[np.minimum(part + width, n)]
        order = np.argsort(classes * (n + 1) + after + 1)
        part, after = part[order], after[order]
        new[1:] |= after[1:] != after[:-1]
        rank[part] = classes + np.maximum.accumulate(np.where(new, np.arange(len(new)), 0)) - head
        width *= 2
    return array, np.concatenate(blocks, axis=1)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and period of every run, ordered by start and period; no run is longer than ``longest``."""
    array, (width, place, low, high) = repeated_blocks(words, max(longest // 2, SHORTEST_BLOCK))
    tree = WaveletTree(array, len(words).bit_length())
    earlier = tree.count_below(low, high, place + 1)
    again = earlier < high - low
    width, place = width[again], place[again]
    period = tree.smallest(low[again], high[again], earlier[again]) - place
    near = (period <= width) & ((2 * period > width) | (width == SHORTEST_BLOCK))
    width, place, period = width[near], place[near], period[near]

    order = np.lexsort((place, width))
    width, place, period = width[order], place[order], period[order]
    apart = (np.diff(width) != 0) | (np.diff(period) != 0) | (np.diff(place) != width[1:] // 2)
    first = np.concatenate([[True], apart])[:len(place)]
    last = np.concatenate([apart, [True]])[:len(place)]
    start, end, width, period = place[first], (place + width)[last], width[first], period[first]
    for block in np.unique(width):
        own = np.flatnonzero(width == block)
        step, q = np.arange(block // 2), period[own, None]
        before, behind = start[own, None] - 1 - step, end[own, None] + step
        differ = (before < 0) | (words[before] != words[before + q])
        start[own] -= differ.argmax(axis=1)
        differ = (behind + q >= len(words)) | (words[np.minimum(behind, len(words) - 1 - q)] != words[np.minimum(behind + q, len(words) - 1)])
        end[own] += differ.argmax(axis=1)
    length = end + period - start
    found = np.stack([start, length, period])[:, length >= np.maximum(SHORTEST_RUN, PERIODS * period)]
    return found[:, np.lexsort((found[2], found[0]))]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def runs_and_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text, and its words without the repetitions."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            data, offsets = text_buffer(part.column("text"))
            starts, ends, counts = word_spans(data, offsets)
            firsts = np.cumsum(counts) - counts
            text = np.repeat(np.arange(len(counts)), counts)
            hashes = hash_spans(data, starts, ends, BYTE_VALUES)
            words = mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
            start, length, period = find_runs(words, int(counts.max(initial=0)))

            repeats = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(repeats, start + period, 1)
            np.add.at(repeats, start + length, -1)
            kept = np.flatnonzero(np.cumsum(repeats[:-1]) == 0)
            # A kept word takes the byte behind it along as a space, unless it is its text's last.
            followed = np.append(text[kept][1:] == text[kept][:-1], False)[:len(kept)]
            taken = np.zeros(len(data) + 2, dtype=np.int8)
            taken[starts[kept]] += 1
            taken[ends[kept] + followed] -= 1
            taken = np.cumsum(taken[:-2], dtype=np.int8).view(bool)
            spaced = data.copy()
            spaced[ends[kept][followed]] = ord(" ")
            sizes = np.concatenate([[0], np.cumsum(taken)])[offsets]
            rest = pa.Array.from_buffers(
                pa.large_string(), len(part), [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(spaced[taken])]
            )

            owner = text[start]
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - firsts[owner], length, period)], fields=list(RUN))
            bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(part)))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts), pa.ListArray.from_arrays(pa.array(bounds), runs), rest],
                ["doc_id", "n_words", "runs", "collapsed"],
            )


def word_runs(documents: DataFrame) -> DataFrame:
    """Find all runs of at least four periods and six words, and leave each its first period only.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored.  Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (a
    list of ``start``, counted in words from 0, ``length`` and smallest
    ``period``, ordered by start, then period) and ``collapsed``, the words that
    no run repeats, joined by one space.  Case counts.  A null text counts as
    empty; it has no runs and an empty rest.  Nothing is shuffled; a task's memory
    grows with its longest text, by about 40 bytes for each of its bytes.
    """
    result = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return documents.select("doc_id", "text").mapInArrow(runs_and_rest, result)


def run_digests(documents: DataFrame) -> DataFrame:
    """Each text's number of runs, its longest run, and digests of all runs and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")
    )))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return word_runs(documents).withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.start")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.period")).alias("period"),
        F.expr("_longest.length * 1000 div -_longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
