"""Packs tokenized documents into as few sequences of fixed length as possible.

Only lengths matter for packing, and there are at most as many different ones as
tokens in a sequence.  So the plan is made on a table of lengths and counts, of
the same small size for any corpus, and then dealt out to the documents.

The plan comes from bin completion: take the largest piece left, enumerate the
fillings of the rest of its sequence that no other filling dominates, use the
best as often as the counts allow, and go on.  The branch-and-bound search gives
up a branch once its waste exceeds what an improvement on the best plan known
allows; the first plan known is that of best-fit decreasing.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fizzledger.llm.shared import materialize
from fizzledger.llm.words import slices, text_buffer

SLICE_BYTES = 8 << 20
#: Parts of texts whose ids a worker keeps (about 100 MB).
KNOWN_PARTS = 400_000
#: How many fillings and how many steps of the search are tried at most.
FILLINGS, FILLING_STEPS, SEARCH_STEPS = 4, 3000, 20_000

#: Bytes next to which a text may be cut at a space: ASCII but for blanks and
#: controls, and letters of two bytes (the space characters among those of two
#: bytes begin with 0xC2).
PLAIN = np.zeros(256, dtype=bool)
PLAIN[0x21:0x7F] = True
TWO_BYTE = np.zeros(256, dtype=bool)
TWO_BYTE[0xC3:0xE0] = True
#: A text may also be cut after an ASCII letter before one of these marks.
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
MARK = np.zeros(256, dtype=bool)
MARK[[ord(c) for c in "\n!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"]] = True


@lru_cache(maxsize=2)
def tokenizer_of(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


@lru_cache(maxsize=2)
def whole_tokens(tokenizer: Tokenizer) -> re.Pattern[bytes]:
    """Finds the tokens that the tokenizer takes out of a text before all else, such as an end mark."""
    added = sorted((token.content for token in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    return re.compile(b"|".join(re.escape(token.encode()) for token in added) or b"(?!)")


@lru_cache(maxsize=2)
def known_parts(tokenizer: Tokenizer) -> dict[str, bytes]:
    """Ids of the parts that this worker has met first, which are mostly the common ones."""
    return {}


def token_ids(tokenizer: Tokenizer, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All token ids of a column's texts in order, and the number of ids of each text.

    The tokenizer never joins a lone space to what stands before it, nor a letter
    to a mark behind it.  So texts are cut there, but never inside a token that it
    takes out whole, and each distinct part is tokenized once.
    """
    data, offsets = text_buffer(column)
    cut = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 3:
        before = PLAIN[data[1:-2]] | (TWO_BYTE[data[:-3]] & (data[1:-2] >= 0x80))
        after = PLAIN[data[3:]] | TWO_BYTE[data[3:]]
        cut[2:-2] = (data[2:-1] == 0x20) & before & after
        cut[1:-1] |= LETTER[data[:-1]] & MARK[data[1:]]
    for token in whole_tokens(tokenizer).finditer(data):
        start, end = token.span()
        if np.searchsorted(offsets, start, "right") == np.searchsorted(offsets, end, "left"):  # within one text
            cut[start:end] = False
            cut[[start, end]] = True
    cut[offsets] = True
    starts = np.flatnonzero(cut)
    if len(starts) < 2:
        return np.zeros(0, np.uint32), np.zeros(len(column), np.int64)
    parts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data))
    encoded = parts.dictionary_encode()
    parts = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    known = known_parts(tokenizer)
    new = [part for part in parts if part not in known]
    fresh = {}
    for i in range(0, len(new), 5000):
        for part, found in zip(new[i:i + 5000], tokenizer.encode_batch_fast(new[i:i + 5000], add_special_tokens=False)):
            fresh[part] = array("I", found.ids).tobytes()
    found = [known.get(part) or fresh[part] for part in parts]
    if len(known) < KNOWN_PARTS:
        known.update(fresh)
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    flat = np.frombuffer(b"".join(found), np.uint32)
    which = encoded.indices.to_numpy()
    lengths = sizes[which]
    ends = np.cumsum(lengths)
    ids = flat[np.repeat((np.cumsum(sizes) - sizes)[which] - (ends - lengths), lengths) + np.arange(ends[-1])]
    return ids, np.diff(np.concatenate([[0], ends])[np.searchsorted(starts, offsets)])


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, number long"


def cut_pieces(batches: Iterator[pa.RecordBatch], path: str, end_id: int, most: int) -> Iterator[pa.RecordBatch]:
    """Tokenize texts and cut the long ones; number the pieces of each length within the task."""
    seen: Counter[int] = Counter()
    task = TaskContext.get().partitionId()
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            ids, counts = token_ids(tokenizer_of(path), part.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
            rows, base = [], 0
            for doc_id, n in zip(part.column("doc_id").to_pylist(), (counts + 1).tolist()):
                first = (n - 1) % most + 1
                for piece, start in enumerate([0, *range(first, n, most)]):
                    length = most if piece else first
                    crc = zlib.crc32(ids[base + start:base + start + length])
                    rows.append((doc_id, piece, start, length, crc, task, seen[length]))
                    seen[length] += 1
                base += n
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def fillings(left: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """The best undominated ways to fill ``room`` with pieces that are left, least waste first.

    Larger pieces are tried first, so a filling is met before those that it
    dominates, which only swap a piece for smaller ones with no less waste.
    """
    best: list[tuple[int, tuple[int, ...]]] = []
    steps = 0

    def extend(chosen: tuple[int, ...], room: int, largest: int) -> None:
        nonlocal steps
        fits = np.flatnonzero(left[1:min(largest, room) + 1])[::-1] + 1
        fits = [int(x) for x in fits[:64] if left[x] > chosen.count(int(x))]
        if not fits:
            if len(best) < FILLINGS or room < best[-1][0]:
                best.append((room, chosen))
                best.sort(key=lambda f: f[0])
                del best[FILLINGS:]
            return
        for x in fits:
            steps += 1
            if steps > FILLING_STEPS or (len(best) == FILLINGS and best[-1][0] == 0):
                return
            extend((*chosen, x), room - x, x)

    extend((), room, room)
    return [chosen for _, chosen in best] or [()]


def best_fit(counts: np.ndarray, size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit decreasing on counts: fill each sequence with the largest piece that still fits."""
    left, plan = counts.copy(), []
    while left.any():
        room, chosen = size, []
        taken = left.copy()
        while room and taken[1:room + 1].any():
            x = int(np.flatnonzero(taken[:room + 1])[-1])
            chosen.append(x)
            taken[x] -= 1
            room -= x
        need = Counter(chosen)
        times = min(int(left[x]) // n for x, n in need.items())
        for x, n in need.items():
            left[x] -= n * times
        plan.append((times, tuple(chosen)))
    return plan


def plan_packing(counts: np.ndarray, size: int) -> list[tuple[int, tuple[int, ...]]]:
    """How often to use which filling: ``counts[n]`` pieces of length ``n`` go into sequences of ``size``."""
    incumbent = best_fit(counts, size)
    total = int((counts * np.arange(len(counts))).sum())
    used = sum(times for times, _ in incumbent)
    steps = 0
    while used > -(-total // size) and steps < SEARCH_STEPS:
        allowed = (used - 1) * size - total  # waste of a plan with one sequence less
        left, plan, waste, choices = counts.copy(), [], 0, []
        while left.any() and steps < SEARCH_STEPS:
            steps += 1
            if len(choices) == len(plan):
                largest = int(np.flatnonzero(left)[-1])
                left[largest] -= 1
                choices.append([(largest, *f) for f in reversed(fillings(left, size - largest))])
                left[largest] += 1
            if choices[-1]:
                chosen = choices[-1].pop()
                need = Counter(chosen)
                times = min(int(left[x]) // n for x, n in need.items())
                lost = (size - sum(chosen)) * times
                if waste + lost > allowed:
                    choices[-1] = []  # the other fillings waste more
                    continue
                for x, n in need.items():
                    left[x] -= n * times
                plan.append((times, chosen))
                waste += lost
            else:
                choices.pop()
                if not plan:
                    return incumbent
                times, chosen = plan.pop()
                waste -= (size - sum(chosen)) * times
                for x in chosen:
                    left[x] += times
        if left.any():
            return incumbent
        incumbent, used = plan, sum(times for times, _ in plan)
    return incumbent


def runs_of(plan: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """The plan by length: rows of length, first number, pieces per sequence, first sequence and offset."""
    runs, given, sequence = [], Counter(), 0
    for times, chosen in plan:
        offset = 0
        for length, n in Counter(chosen).items():
            runs.append((length, given[length], n, sequence, offset))
            given[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def place(batches: Iterator[pa.RecordBatch], runs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Look up the sequence and offset of each piece by its length and its number among those."""
    keys = runs[:, 0] << 44 | runs[:, 1]
    for batch in batches:
        length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
        _, first, n, sequence, offset = runs[np.searchsorted(keys, length << 44 | number, side="right") - 1].T
        turn, slot = np.divmod(number - first, np.maximum(n, 1))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:5], pa.array(sequence + turn), pa.array(offset + slot * length)],
            [*batch.schema.names[:5], "sequence_id", "offset"],
        )


def pack_texts(documents: DataFrame, tokenizer_path: str, end_id: int, size: int = 1024) -> DataFrame:
    """Tokenize texts and place them in sequences of at most ``size`` tokens.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are
    ignored.  ``end_id`` follows each text.  A text that is longer than a
    sequence is cut into full pieces, of which the first may be shorter.  Returns
    per piece ``doc_id``, ``piece`` (from 0), ``start`` (tokens of its document
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset`` (its place there).  A null or empty
    text is one piece with the end id alone.  Repeated rows are packed each.
    ``tokenizer_path`` must lead to the same file on every worker.
    """
    cut = partial(cut_pieces, path=tokenizer_path, end_id=end_id, most=size)
    pieces = materialize(documents.select("doc_id", "text").mapInArrow(cut, PIECES))
    tallies = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("rows"))
    counts = np.zeros(size + 1, dtype=np.int64)
    for row in tallies.groupBy("length").agg(F.sum("rows").alias("rows")).collect():  # one row per length
        counts[row["length"]] = row["rows"]
    runs = runs_of(plan_packing(counts, size))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = tallies.select("part", "length", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number")
    )
    return numbered.mapInArrow(
        partial(place, runs=runs),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens of the 50k byte-level vocabulary, each followed by id 2."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, end_id=2)
