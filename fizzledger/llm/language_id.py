"""Tells the language of a text: first its family, then the language within it.

Texts are described by their two- and three-byte sequences.  A linear classifier
for each family against the rest picks the family.  Within it, a linear support
vector machine for each pair of languages casts a vote, so that close relatives
are told apart by what differs between the two alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fizzledger.llm.words import LOWER, slices, text_buffer

SLICE_BYTES = 2 << 20
FEATURES = 2048
#: Labelled texts that each language is learnt from, at most (about).
ROWS_PER_LANGUAGE = 1500
UNKNOWN = "und"

#: Languages by family, as ISO 639-1 codes; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "hi", "mr", "ne", "pa", "ur"),
}
FAMILY_OF = {language: family for family, members in FAMILIES.items() for language in members}


def sequence_features(column: pa.Array) -> np.ndarray:
    """Square roots of the shares of hashed two- and three-byte sequences, one row per text."""
    data, offsets = text_buffer(column)
    texts = len(offsets) - 1
    counts = np.zeros(texts * FEATURES, dtype=np.int64)
    low = LOWER[data].astype(np.uint32)
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    code = low
    for k in (1, 2):
        code = code[:-1] * np.uint32(0x01000193) ^ low[k:]
        place = (code * np.uint32(0x9E3779B1)) >> np.uint32(22)  # 1024 places for each length
        whole = owner[k:] == owner[:-k] if len(owner) > k else np.zeros(0, bool)
        counts += np.bincount((owner[k:] * FEATURES + (k - 1) * 1024 + place)[whole], minlength=len(counts))
    counts = counts.reshape(texts, FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1), 1)[:, None]).astype(np.float32)


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            rows = sequence_features(part.column("text")).astype(np.float16)
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.tobytes() for r in rows], pa.binary())], ["lang", "features"])


def separate(rows: np.ndarray, side: np.ndarray, steps: int = 200) -> np.ndarray:
    """A linear support vector machine for sides of +1 and -1: squared hinge loss by accelerated descent.

    Both sides weigh the same.  The last weight is the offset.
    """
    rows = np.column_stack([rows, np.ones(len(rows), np.float32)])
    weight = np.where(side > 0, 0.5 / max(1, (side > 0).sum()), 0.5 / max(1, (side < 0).sum()))
    now = before = np.zeros(rows.shape[1], dtype=np.float32)
    for step in range(steps):
        ahead = now + step / (step + 3) * (now - before)
        short = np.maximum(0, 1 - side * (rows @ ahead)) * weight * side
        before, now = now, (ahead + 0.25 * (2 * (short @ rows) - 1e-4 * ahead)).astype(np.float32)
    return now


def fit_languages(rows: np.ndarray, languages: np.ndarray) -> dict:
    """Separators of families from the rest, and of each two languages in a family."""
    names = sorted(set(languages))
    family = np.array([FAMILY_OF.get(x, x) for x in languages])
    families = sorted(set(family))
    of_family = [separate(rows, np.where(family == f, 1, -1)) if len(families) > 1 else np.zeros(rows.shape[1] + 1) for f in families]
    pairs = [(a, b) for a, b in combinations(names, 2) if FAMILY_OF.get(a, a) == FAMILY_OF.get(b, b)]
    of_pair = []
    for a, b in pairs:
        own = (languages == a) | (languages == b)
        of_pair.append(separate(rows[own], np.where(languages[own] == a, 1, -1)))
    return {"names": names, "families": families, "pairs": pairs, "weights": np.array([*of_family, *of_pair], dtype=np.float32)}


def predict_languages(rows: np.ndarray, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """The language of each row and a certainty from 0 to 1."""
    names, families, pairs = model["names"], model["families"], model["pairs"]
    margins = rows @ model["weights"][:, :-1].T + model["weights"][:, -1]
    certain = 1 / (1 + np.exp(-4 * np.clip(margins, -20, 20)))
    of_family, of_pair = certain[:, :len(families)], certain[:, len(families):]
    family = of_family.argmax(axis=1)
    votes = np.zeros((len(rows), len(names)))
    rivals = np.zeros(len(names))
    for k, (a, b) in enumerate(pairs):
        a, b = names.index(a), names.index(b)
        # A vote each, and the certainty to settle equal numbers of votes.
        votes[:, a] += (of_pair[:, k] >= 0.5) + of_pair[:, k] / 1000
        votes[:, b] += (of_pair[:, k] < 0.5) + (1 - of_pair[:, k]) / 1000
        rivals[[a, b]] += 1
    home = np.array([families.index(FAMILY_OF.get(x, x)) for x in names])
    votes[home[None, :] != family[:, None]] = -1
    language = votes.argmax(axis=1)
    weakest = np.ones(len(rows))
    for k, (a, b) in enumerate(pairs):
        a, b = names.index(a), names.index(b)
        weakest = np.where(language == a, np.minimum(weakest, of_pair[:, k]), weakest)
        weakest = np.where(language == b, np.minimum(weakest, 1 - of_pair[:, k]), weakest)
    score = weakest * (of_family.max(axis=1) if len(families) > 1 else 1)
    return np.array(names, dtype=object)[language], score


def tell(batches: Iterator[pa.RecordBatch], model: dict | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            text = part.column("text")
            has_letter = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            language, score = np.full(part.num_rows, UNKNOWN, dtype=object), np.zeros(part.num_rows)
            if model and has_letter.any():
                found, certainty = predict_languages(sequence_features(text), model)
                language, score = np.where(has_letter, found, UNKNOWN), np.where(has_letter, certainty, 0.0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(language, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])


def identify_languages(documents: DataFrame, labelled: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE) -> DataFrame:
    """Predict the language of each text from examples.

    ``documents`` needs ``doc_id`` and ``text``; ``labelled`` has ``text`` and
    ``lang`` (nulls are passed over).  About ``rows_per_language`` different texts
    of each language, picked by a hash of the text, are learnt from.  Returns ``doc_id``,
    ``lang_pred`` and ``score`` (0 to 1), one row per input row.  A text that is
    null or has no letter is ``und`` with score 0, and so is every text if there
    are no examples.
    """
    usable = labelled.where("text is not null and lang is not null").select("text", "lang")
    different = usable.select("lang", F.xxhash64("text")).distinct()
    sizes = {row["lang"]: row["count"] for row in different.groupBy("lang").count().collect()}  # one row per language
    model = None
    if sizes:
        share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows_per_language / n))])
        picked = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
        sample = picked.distinct().mapInArrow(describe, "lang string, features binary").toPandas()
        sample = sample.sort_values(["lang", "features"])  # sums, and so scores, depend on the order
        if len(sample):
            rows = np.frombuffer(b"".join(sample["features"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
            model = fit_languages(rows, sample["lang"].to_numpy())
    return documents.select("doc_id", "text").mapInArrow(partial(tell, model=model), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents, learning from three quarters of them."""
    held_out = F.expr("crc32(cast(doc_id as string)) % 4 = 2")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
