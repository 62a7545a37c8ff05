"""Language of texts, with spans for texts in several languages.

Each word gets a score per language from its character n-grams. The script of a word first narrows
the languages it may belong to. A Viterbi pass over the words, with a penalty for each change of
language, labels spans; the language of most words is that of the text, and the score is its share.

The n-gram counts are learned from distinct labelled texts, from at most about ``TEXTS_PER_LANGUAGE`` for
each language. Texts without a letter, empty and null ones are ``und`` with a score of 0. Equal
scores go to the first language by name.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.sources.tables import read_table

UNKNOWN = "und"
TEXTS_PER_LANGUAGE = 4_000
BUCKETS = 1 << 16
NGRAM_SIZES = (2, 3)

# Gain in log-likelihood that a change of language must bring.
SWITCH_PENALTY = 25.0

# Log-likelihood that a word loses in a language that isn't written in its script.
WRONG_SCRIPT = -30.0

# First code points of scripts, in order; a script ends where the next one starts.
SCRIPT_STARTS = np.array([
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # Devanagari
    0x0980,  # other scripts of India and South-East Asia
    0x1100,  # Hangul letters
    0x1200,  # other scripts
    0x1E00,  # Latin additions
    0x1F00,  # Greek additions
    0x2000,  # symbols
    0x3040,  # kana
    0x3100,  # Han
    0xAC00,  # Hangul syllables
    0xD7B0,  # other scripts
])
SCRIPTS = len(SCRIPT_STARTS)

SPACE = 32
HASH = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    names: list[str]
    weights: np.ndarray  # per bucket and language: log-likelihood of an n-gram; a last row of zeros
    written: np.ndarray  # per script and language: whether the language uses the script


@functools.cache
def is_letter() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(point).isalpha() for point in range(sys.maxunicode + 1)), bool)


def letters(text: str | None) -> np.ndarray:
    """Code points of the lower-cased words, each between single spaces; empty without a letter."""
    points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = is_letter()[points]
    if not letter.any():
        return points[:0]
    letter[0] = True  # the space before the first word
    return np.where(letter, points, np.uint32(SPACE))[letter | np.roll(letter, 1)][int(not letter[1]):]


def word_starts(points: np.ndarray) -> np.ndarray:
    """Places of the spaces before words."""
    return np.flatnonzero(points[:-1] == SPACE)


def buckets(points: np.ndarray) -> Iterator[np.ndarray]:
    """For each size the bucket of the n-gram at each place, the spaces around a word being part of
    it; ``BUCKETS`` where the n-gram would run over the end of a word."""
    space = points == SPACE
    for size in NGRAM_SIZES:
        n = max(0, len(points) - size + 1)
        hashed = np.full(n, size, np.uint32)
        across = np.zeros(n, bool)
        for k in range(size):
            hashed = (hashed ^ points[k:k + n]) * HASH[k]
            hashed ^= hashed >> np.uint32(15)
            if 0 < k < size - 1:
                across |= space[k:k + n]
        hashed %= np.uint32(BUCKETS)
        hashed[across] = BUCKETS
        yield hashed


def word_scripts(points: np.ndarray) -> np.ndarray:
    return np.searchsorted(SCRIPT_STARTS, points[word_starts(points) + 1], "right") - 1


def word_scores(points: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each word in each language."""
    total = np.zeros((len(points), len(model.names)), np.float32)
    for bucket in buckets(points):
        total[:len(bucket)] += np.take(model.weights, bucket, axis=0)
    scores = np.add.reduceat(total, word_starts(points), axis=0)
    allowed = model.written[word_scripts(points)]
    return scores + np.where(allowed | ~allowed.any(1, keepdims=True), 0.0, WRONG_SCRIPT)


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word on the best path, where each change costs ``penalty``."""
    best = int(scores.sum(0).argmax())
    gains = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores - scores[:, [best]], axis=0)])
    stretch = (gains - np.minimum.accumulate(gains, axis=0)).max()
    # The first and the last stretch can share one change, each one between them needs its own.
    if stretch <= penalty and gains.max() + (gains[-1] - gains).max() <= penalty:
        return np.full(len(scores), best)  # no stretches of words gain enough for their changes
    total, steps = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(total)
        best, floor = total.index(top), top - penalty
        steps.append([k if kept >= floor else best for k, kept in enumerate(total)])
        total = [max(kept, floor) + score for kept, score in zip(total, row)]
    path = [total.index(max(total))]
    for step in reversed(steps[1:]):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def label_text(text: str | None, model: LanguageModel) -> tuple[str, float, list[dict]]:
    """Language, score and spans (first word, end, language) of one text."""
    points = letters(text)
    if not len(points) or not model.names:
        return UNKNOWN, 0.0, []
    path = best_path(word_scores(points, model))
    counts = np.bincount(path, minlength=len(model.names))
    ends = [*(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
    spans = [{"start": start, "end": end, "lang": model.names[path[start]]}
             for start, end in zip([0, *ends], ends)]
    return model.names[counts.argmax()], float(counts.max() / len(path)), spans


def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram counts of a task's texts per language; scripts follow after the buckets."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"], batch["lang"]):
            points = letters(text)
            if not len(points):
                continue
            own = counts.setdefault(lang, np.zeros(BUCKETS + SCRIPTS, np.int64))
            for bucket in buckets(points):
                np.add.at(own, bucket[bucket < BUCKETS], 1)
            own[BUCKETS:] += np.bincount(word_scripts(points), minlength=SCRIPTS)
    for lang, own in counts.items():
        seen = np.flatnonzero(own)
        yield pd.DataFrame({"lang": lang, "bucket": seen, "n": own[seen]})


def fit(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learns from rows with ``text`` and ``lang``; rows without either are left out.

    Copies of a text count once. A language with more than ``per_language`` distinct texts is thinned
    by a hash of the text to about that many. What reaches the driver is one count for each language and n-gram bucket."""
    usable = labelled.select("text", "lang").where("text is not null and lang is not null").withColumn("hash", F.xxhash64("text"))
    sizes = {row["lang"]: row["n"] for row in usable.groupBy("lang").agg(F.count_distinct("hash").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS + 1, 0)), np.zeros((SCRIPTS, 0), bool))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    picked = usable.where(F.pmod("hash", F.lit(1_000_000)) < 1_000_000 * F.element_at(shares, F.col("lang")))
    counted = (picked.dropDuplicates(["lang", "hash"]).mapInPandas(count_ngrams, "lang string, bucket int, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(sizes)
    counts = np.zeros((BUCKETS + SCRIPTS, len(names)))
    counts[counted["bucket"], np.searchsorted(names, counted["lang"])] = counted["n"]
    ngrams, scripts = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    weights = np.log(ngrams / ngrams.sum(0)).astype(np.float32)
    weights -= weights.mean(1, keepdims=True)
    return LanguageModel(names, np.vstack([weights, np.zeros_like(weights[:1])]), scripts > 0.01 * scripts.sum(0))


def label(text: Column, model: LanguageModel) -> Column:
    """Language, score and spans of a text column as one struct."""
    @F.pandas_udf("lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
    def label_batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([label_text(t, model) for t in texts], columns=["lang", "score", "spans"])

    return label_batch(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by its id alone."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), label(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans"))
