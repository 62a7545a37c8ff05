"""Toxicity of texts by a classifier that doesn't hold groups of people against a text.

Logistic regression on the words of a text and their beginnings, hashed into buckets. Each bucket
counts by how much commoner it is in toxic texts, so a long harmless text can't outweigh an insult.
Labelled texts that name a group of people (see ``IDENTITY_TERMS``) get a second form with the terms
swapped for others of their kind. Training penalises every difference between the scores of the two,
which leaves the judgement to the other words.

Null texts count as empty. An empty text has the score of a text without evidence; without labels of
both kinds all scores are 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.sources.tables import read_table

# Most labelled texts of each kind to learn from.
TEXTS_PER_LABEL = 4_000

TOXIC_FROM = 0.7

BUCKETS = 1 << 18
BEGINNING = 5
WORD = re.compile(r"[^\W\d_]+")
# From here on scripts have no spaces between words (Thai, Han, kana); pairs of letters stand in.
NO_SPACES = re.compile("[฀-໿぀-ヿ㐀-鿿]")

# Words for groups of people, by kind; a term is swapped for others in its line.
IDENTITY_TERMS = """
woman man girl boy
women men girls boys
gay lesbian straight bisexual transgender queer heterosexual
black white asian latino african european arab
christian muslim jewish hindu buddhist catholic protestant atheist
christians muslims jews hindus buddhists catholics protestants atheists
immigrant refugee foreigner native citizen
immigrants refugees foreigners natives citizens
deaf blind disabled autistic
american chinese french german indian mexican polish russian spanish turkish
femme homme fille garçon
femmes hommes filles garçons
noir blanc asiatique africain européen arabe
chrétien musulman juif hindou bouddhiste athée
frau mann mädchen junge
frauen männer mädchen jungen
christ moslem jude hindu buddhist atheist
ausländer einwanderer flüchtling einheimischer
mujer hombre niña niño
mujeres hombres niñas niños
negro blanco asiático africano europeo árabe
cristiano musulmán judío hindú budista ateo
"""

STEPS = 200
STEP_SIZE = 0.05
SHRINK = 1e-3
SWAP_PENALTY = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # per bucket; empty if there was nothing to learn from
    bias: float


def identity_swaps() -> dict[str, list[str]]:
    """For each term the others of its kind."""
    kinds = [line.split() for line in IDENTITY_TERMS.split("\n") if line]
    return {term: [other for other in kind if other != term] for kind in reversed(kinds) for term in kind}


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def features(words: set[str]) -> np.ndarray:
    """Buckets of a text's words and of the beginnings of longer ones."""
    found = words | {"^" + word[:BEGINNING] for word in words if len(word) > BEGINNING}
    for word in filter(NO_SPACES.search, words):
        found.update(word[i:i + 2] for i in range(len(word) - 1))
    return np.unique(np.fromiter((crc32(word.encode("utf-8", "replace")) % BUCKETS for word in found), np.int32, len(found)))


def swapped(words: set[str], swaps: dict[str, list[str]]) -> set[str] | None:
    """The words with each identity term replaced by another one; None without such a term."""
    terms = words & swaps.keys()
    if not terms:
        return None
    turn = crc32(" ".join(sorted(words)).encode("utf-8", "replace"))
    return words - terms | {swaps[term][turn % len(swaps[term])] for term in terms}


def training_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Buckets of each labelled text, and those of its swapped form."""
    swaps = identity_swaps()
    for batch in batches:
        rows = []
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = words_of(text)
            other = swapped(words, swaps)
            rows.append((int(toxic), features(words), None if other is None else features(other)))
        yield pd.DataFrame(rows, columns=["toxic", "own", "other"])


class Sparse:
    """Rows of buckets."""

    def __init__(self, rows: list[np.ndarray]):
        self.sizes = np.array([len(row) for row in rows], np.int64)
        self.ends = np.concatenate([[0], np.cumsum(self.sizes)])
        self.buckets = np.concatenate([*rows, np.zeros(0, np.int32)]).astype(np.int32)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0.0], np.cumsum(weights[self.buckets])])[self.ends])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.buckets, np.repeat(values, self.sizes), BUCKETS)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def learn(toxic: np.ndarray, own: list[np.ndarray], other: list[np.ndarray | None], swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Minimises the log loss, both labels weighing the same, plus ``swap_penalty`` times the mean
    squared difference between the logits of texts and their swapped forms (by Adam, all rows at once)."""
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(0), 0.0)
    rows = Sparse(own)
    pairs = [i for i, row in enumerate(other) if row is not None]
    first, second = Sparse([own[i] for i in pairs]), Sparse([other[i] for i in pairs])
    seen = [rows.back((toxic == label).astype(float)) for label in (1, 0)]
    ratio = np.log((seen[0] + 0.3) / (toxic.sum() + 0.6)) - np.log((seen[1] + 0.3) / (len(toxic) - toxic.sum() + 0.6))
    scale = np.where(seen[0] + seen[1] > 1, np.maximum(ratio, 0), 0)
    share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
    values, mean, spread = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    for step in range(1, STEPS + 1):
        weights = values[:-1] * scale
        loss = (sigmoid(rows.times(weights) + values[-1]) - toxic) * share
        slope = rows.back(loss)
        if pairs:
            gap = 2 * swap_penalty * (first.times(weights) - second.times(weights)) / len(pairs)
            slope += first.back(gap) - second.back(gap)
        slope = np.append(slope * scale + SHRINK * values[:-1], loss.sum())
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.999 * spread + 0.001 * slope ** 2
        values -= STEP_SIZE * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel((values[:-1] * scale).astype(np.float32), float(values[-1]))


def fit(docs: DataFrame, labels: DataFrame, per_label: int = TEXTS_PER_LABEL, swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Learns from the texts of ``docs`` by the column ``toxic`` (0 or 1) of ``labels``.

    A label with more than ``per_label`` rows is thinned by a hash of the id to about that many, so
    what reaches the driver is bounded, however large the tables are."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1) and doc_id is not null")
    sizes = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(0), 0.0)
    shares = [min(1.0, per_label / sizes[label]) for label in (0, 1)]
    share = F.when(F.col("toxic") == 1, shares[1]).otherwise(shares[0])
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")
            .mapInPandas(training_rows, "toxic int, own array<int>, other array<int>").toPandas())
    # In a fixed order, so that sums are the same on every run.
    rows = rows.iloc[np.argsort([crc32(np.asarray(row).tobytes()) for row in rows["own"]], kind="stable")]
    return learn(rows["toxic"].to_numpy(), list(rows["own"]), list(rows["other"]), swap_penalty)


def score(text: Column, model: ToxicityModel) -> Column:
    """How likely a text is toxic, from 0 to 1."""
    @F.pandas_udf("double")
    def score_batch(texts: pd.Series) -> pd.Series:
        if not len(model.weights):
            return pd.Series(np.zeros(len(texts)))
        return pd.Series(sigmoid(np.array([model.weights[features(words_of(t))].sum(dtype=float) for t in texts]) + model.bias))

    return score_batch(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by its id alone."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    docs, labels = (read_table(spark, base_dir, name) for name in ("documents", "labels"))
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))
