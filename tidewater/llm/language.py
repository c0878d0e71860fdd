"""Language identification with a string kernel.

A text is the set of its byte n-grams of length 1 to 3 (a blended spectrum,
presence only), and the kernel of two texts is the size of their sets'
intersection over the geometric mean of their sizes. Training texts chosen as
landmarks give the Nyström features; one ridge regression per language, that
language against the rest, is solved on them. Prediction is two matrix products
per batch of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import text_bytes

#: Slots that n-grams are hashed to.
SLOTS = 1 << 14
#: Training texts taken of each language (up to twice as many), and how many of all are landmarks.
ROWS_PER_LANGUAGE, LANDMARKS = 400, 192
RIDGE = 1e-2
UNKNOWN = "und"

# ASCII letters in lower case; other ASCII characters count as a space.
_LETTERS = np.frombuffer(bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256)), np.uint8)


def has_letter(text: bytes | None) -> bool:
    return bool(text) and any(map(str.isalpha, text.decode()))


def presence(text: bytes) -> np.ndarray:
    """Which n-gram slots occur in the whole text."""
    one = _LETTERS[np.frombuffer(text, np.uint8)].astype(np.uint32)
    slots = np.zeros(SLOTS, np.bool_)
    slots[one] = True
    two = (one[:-1] << 8) + one[1:]
    slots[(two * np.uint32(2_654_435_761)) >> np.uint32(18)] = True
    three = (two[:-1] << 8) + one[2:]
    slots[(three * np.uint32(2_246_822_519)) >> np.uint32(18)] = True
    return slots


def _presences(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in stream:
        packed = [np.packbits(presence(t)).tobytes() for t in text_bytes(batch.column(0))]
        yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)], ["grams", "lang"])


class KernelClassifier:
    """One-versus-rest kernel ridge regression on Nyström features."""

    def __init__(self, grams: np.ndarray, labels: list[str]):
        self.languages = sorted(set(labels))
        grams = _unit(grams)
        self.landmarks = grams[np.linspace(0, len(grams) - 1, min(LANDMARKS, len(grams))).astype(int)]
        values, vectors = np.linalg.eigh((self.landmarks @ self.landmarks.T).astype(np.float64))
        strong = values > 1e-6 * values[-1]
        to_features = vectors[:, strong] / np.sqrt(values[strong])
        features = (grams @ self.landmarks.T) @ to_features
        targets = np.array([[1.0 if own == lang else -1.0 for lang in self.languages] for own in labels])
        # Rare languages weigh as much as common ones.
        weight = np.array([1 / labels.count(own) for own in labels])[:, None] * len(labels) / len(self.languages)
        square = features.T @ (features * weight) + RIDGE * len(labels) * np.eye(features.shape[1])
        self.weights = (to_features @ np.linalg.solve(square, features.T @ (targets * weight))).astype(np.float32)

    def predict(self, grams: np.ndarray) -> tuple[list[str], np.ndarray]:
        """The language of each row, and its regression value, moved from [-1, 1] to [0, 1], as a score."""
        scores = (_unit(grams) @ self.landmarks.T) @ self.weights
        best = scores.argmax(axis=1)
        return [self.languages[i] for i in best], np.clip((scores[np.arange(len(best)), best] + 1) / 2, 0, 1)


def _unit(grams: np.ndarray) -> np.ndarray:
    grams = grams.astype(np.float32)
    return grams / np.sqrt(grams.sum(axis=1, keepdims=True))


def train(labelled: DataFrame, text_column: str = "text", lang_column: str = "lang",
          rows_per_language: int = ROWS_PER_LANGUAGE) -> KernelClassifier | None:
    """Fit on about ``rows_per_language`` different texts of each language, up to twice as many, picked by their hash.

    Rows without a language or a letter are left out; None when nothing is left.
    """
    rows = labelled.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}"))
    hashed = rows.withColumn("key", F.xxhash64("text"))
    counts = hashed.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()
    if not counts:
        return None
    every = F.create_map(*(F.lit(x) for r in counts for x in (r.lang, max(1, r.n // rows_per_language))))
    picked = hashed.filter(F.pmod("key", every[F.col("lang")]) == 0).dropDuplicates(["lang", "key"])
    found = picked.select("text", "lang").mapInArrow(_presences, "grams binary, lang string").collect()
    found.sort(key=lambda r: bytes(r.grams[-256:]) + bytes(r.grams[:256]))
    grams = np.unpackbits(np.frombuffer(b"".join(bytes(r.grams) for r in found), np.uint8)).reshape(len(found), SLOTS)
    return KernelClassifier(grams, [r.lang for r in found])


def identify(docs: DataFrame, model: KernelClassifier | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), judged by the whole text alone.

    Texts that are null or hold no letter, and all texts without a model, get
    ``und`` and 0. Input columns named like a result are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for whole in stream:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                texts = text_bytes(batch.column(0))
                known = [i for i, t in enumerate(texts) if fitted and has_letter(t)]
                langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if known:
                    for i, lang, score in zip(known, *fitted.predict(np.stack([presence(texts[i]) for i in known]))):
                        langs[i], scores[i] = lang, float(score)
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(langs), pa.array(scores)],
                                                 [*batch.schema.names[1:], "lang_pred", "score"])

    source = docs.select(F.col(text_column).alias("judged"), *(F.col(f"`{c}`") for c in kept))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[1:]),
                        "lang_pred string, score double"])
    return source.mapInArrow(predict, schema)
