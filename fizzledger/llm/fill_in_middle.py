"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut into units (lines by default), two cuts drawn from the document's
id part them into prefix, middle and suffix, and marks tell the parts apart in
the output.  Either the prefix comes first (``psm``) or the suffix (``spm``).

Each Arrow batch is handled as a whole: texts are split into lists of units, the
lists are flattened beside the row that each unit came from, a unit's place in
its text gives its part, and the units of a part are gathered into lists again
and joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzledger.llm.words import slices

PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = MARKS = ("<P>", "<S>", "<M>")
SLICE_BYTES = 8 << 20
RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def draws(seed: int, doc_id: Column) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"_h{k + 1}") for k in range(4)]


NOTHING_BETWEEN = pa.scalar("", pa.large_string())


def joined(*parts: pa.Array | str) -> pa.Array:
    """Each row's parts end to end."""
    parts = [pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in parts]
    return pc.binary_join_element_wise(*parts, NOTHING_BETWEEN)


def split_units(texts: pa.Array, separator: str) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """All units of all texts, the row and place of each, and the number of units of each text.

    A unit ends with the separator; what follows the last separator is a unit too.
    """
    lists = pc.split_pattern(texts, separator)
    units, rows = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    places = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
    last = places == sizes[rows] - 1
    units = joined(units, pa.array(np.where(last, "", separator), units.type))
    used = ~(last & (pc.binary_length(units).to_numpy(zero_copy_only=False) == 0))
    return units.filter(pa.array(used)), rows[used], places[used], np.bincount(rows[used], minlength=len(texts))


def join_part(units: pa.Array, rows: np.ndarray, chosen: np.ndarray, n_rows: int) -> pa.Array:
    """The chosen units of each row, joined."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows[chosen], minlength=n_rows))]).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), units.filter(pa.array(chosen))), NOTHING_BETWEEN)


def rearrange(
    batches: Iterator[pa.RecordBatch], separator: str, percent: int, suffix_first_percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            texts = pc.fill_null(part.column("text").cast(pa.large_string()), "")
            h1, h2, h3, h4 = (part.column(f"_h{k}").to_numpy() for k in range(1, 5))
            units, rows, places, n = split_units(texts, separator)
            low, high = np.minimum(h1 % (n + 1), h2 % (n + 1)), np.maximum(h1 % (n + 1), h2 % (n + 1))
            prefix = join_part(units, rows, places < low[rows], len(texts))
            middle = join_part(units, rows, (places >= low[rows]) & (places < high[rows]), len(texts))
            suffix = join_part(units, rows, places >= high[rows], len(texts))

            marked = np.any([pc.match_substring(texts, mark).to_numpy(zero_copy_only=False) for mark in MARKS], axis=0)
            plain = pa.array((n == 0) | marked | (h3 % 100 >= percent))
            suffix_first = pa.array(h4 % 100 < suffix_first_percent)
            psm = joined(PREFIX_MARK, prefix, SUFFIX_MARK, suffix, MIDDLE_MARK, middle)
            spm = joined(SUFFIX_MARK, suffix, PREFIX_MARK, prefix, MIDDLE_MARK, middle)
            nothing = pa.scalar(None, pa.int64())
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "n": n.astype(np.int64),
                "form": pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm")),
                "prefix_chars": pc.if_else(plain, nothing, pc.utf8_length(prefix).cast(pa.int64())),
                "middle_chars": pc.if_else(plain, nothing, pc.utf8_length(middle).cast(pa.int64())),
                "output": pc.if_else(plain, texts, pc.if_else(suffix_first, spm, psm)),
            })


def fill_in_middle(
    documents: DataFrame, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50, separator: str = "\n"
) -> DataFrame:
    """Rearrange ``percent`` of the texts, ``suffix_first_percent`` of those with the suffix first.

    ``documents`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``n`` (units), ``form`` (``psm``,
    ``spm`` or ``plain``), ``prefix_chars`` and ``middle_chars`` (code points,
    null if plain) and ``output``.  A text stays ``plain``, unchanged, if it is
    empty or holds one of the marks; a null text counts as empty.  Rows that
    repeat an id are cut by the same draws, and a null id is drawn for like any
    other.  Nothing is shuffled.
    """
    drawn = documents.select("doc_id", "text", *draws(seed, F.col("doc_id")))
    work = partial(rearrange, separator=separator, percent=percent, suffix_first_percent=suffix_first_percent)
    return drawn.mapInArrow(work, RESULT)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""

    def between(mark: str, *ends: str) -> Column:
        rest = F.split_part(output, F.lit(mark), F.lit(2))
        for end in ends:
            rest = F.split_part(rest, F.lit(end), F.lit(1))
        return rest

    whole = F.concat(
        between(PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK), between(MIDDLE_MARK), between(SUFFIX_MARK, PREFIX_MARK, MIDDLE_MARK)
    )
    return F.when(form == "plain", output).otherwise(whole)


def rearranged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's rearranged text, and of the text rebuilt from it."""
    found = fill_in_middle(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
