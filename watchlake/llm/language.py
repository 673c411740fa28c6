"""Language identification by the nearest of several centroids for each language.

A text is a normalised TF-IDF vector of hashed letter trigrams. Each language has a few
centroids, found by clustering, so that it may have several styles. The text gets the language
of the centroid with the largest cosine, and counts as rejected if even that one is far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlake.llm.ngrams import bounded_sample, fold, gram_ids
from watchlake.sources.tables import read_table

GRAM, BITS = 3, 12
CENTROIDS = 4
#: Texts for each language that the centroids are learnt from.
SAMPLE = 400
#: A text is rejected if it is farther from its centroid than all but this share of the sample.
REJECTED_SHARE = 0.005
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: ASCII bytes that are not small letters count as blanks.
LETTERS = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def gram_weights(text: str) -> np.ndarray:
    """The text's trigram frequencies, damped; runs of blanks are one blank."""
    data = LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)]
    data = data[np.concatenate([[True], (data[1:] != 32) | (data[:-1] != 32)])]
    return np.log1p(np.bincount(gram_ids(data, GRAM, BITS), minlength=1 << BITS).astype(np.float32))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


@dataclass
class Centroids:
    languages: list[str]
    rarity: np.ndarray
    centres: np.ndarray
    nearest: np.ndarray

    @classmethod
    def fit(cls, languages: list[str], weights: np.ndarray, rejected: float = REJECTED_SHARE) -> Centroids:
        rarity = np.log((1 + len(weights)) / (1 + (weights > 0).sum(0))).astype(np.float32) + 1
        rows, names = _unit(weights * rarity), np.array(languages)
        owners, centres, limits = [], [], []
        for name in sorted(set(languages)):
            own = rows[names == name]
            found = own[np.linspace(0, len(own) - 1, min(CENTROIDS, len(own))).astype(int)]
            for _ in range(10):
                at = (own @ found.T).argmax(1)
                found = _unit(np.stack([own[at == i].mean(0) if (at == i).any() else found[i]
                                        for i in range(len(found))]))
            near = own @ found.T
            for i in range(len(found)):
                members = near[near.argmax(1) == i, i]
                owners.append(name)
                limits.append(np.quantile(members, rejected) if len(members) else 0.0)
            centres.append(found)
        return cls(owners, rarity, np.concatenate(centres).astype(np.float32), np.array(limits))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine, whether the text is too far from all languages)."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0, True
        cosines = self.centres @ _unit(gram_weights(text) * self.rarity)
        best = int(cosines.argmax())
        return self.languages[best], float(min(max(cosines[best], 0.0), 1.0)), bool(cosines[best] < self.nearest[best])


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                    sample: int = SAMPLE) -> Centroids:
    """Centroids from about ``sample`` texts of each language; rows without text or language do not count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [gram_weights(t).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.binary())], names=["lang", "grams"])

    usable = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull() & F.col(lang).isNotNull())
    picked = bounded_sample(usable.select(key, lang), key, lang, sample).withColumnsRenamed({key: "_key", lang: "_lang"})
    texts = usable.select(key, text).join(F.broadcast(picked), F.col(key) == F.col("_key")).select("_lang", text)
    rows = texts.mapInArrow(run, "lang string, grams binary").collect()
    rows.sort(key=lambda row: (row["lang"], bytes(row["grams"])))
    weights = np.stack([np.frombuffer(r["grams"], np.float32) for r in rows]) if rows else np.zeros((0, 1 << BITS))
    return Centroids.fit([r["lang"] for r in rows], weights) if rows else Centroids([], weights, weights, weights)


def identify(docs: DataFrame, model: Centroids, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, lang_pred, score, rejected) for every row of ``docs``, from its whole text.

    ``score`` is the cosine to the nearest centroid. Texts that are NULL or have no letter are
    ``und`` with score 0. Rejected texts keep the nearest language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch.column(1).to_pylist()]
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.bool_())))],
                names=[key, "lang_pred", "score", "rejected"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"`{key}` {kind}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every text of ``documents``, learnt from two of three folds."""
    docs = read_table(spark, sf_dir, "documents")
    model = learn_languages(docs.where(fold("doc_id", 3) != 1))
    return identify(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"),
                                        "lang_pred", "score", "rejected")
