"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on full shingle sets.

A document's set holds its distinct shingles of five lower-cased words; a shorter text is one
shingle. Equal sets are first taken together. Sets that agree in one of 32 bands of four MinHash
samples become candidates: at a similarity of 0.75 a pair is missed with a chance of about 5 in a
million. The samples are also folded into a parity bitmap, the odd sketch: the more samples differ,
the more bits of two sketches differ, which drops most false candidates before any text is read
again. A second sketch, of the whole set, never differs in more bits than the sets do in shingles:
it drops most of what the first one leaves among short texts, and no true pair. What is left is
decided by the exact similarity of the full sets.

Candidates are formed in steps, so that a large group of copies never turns into all its pairs:
first each band's documents are compared with the band's smallest document, then with another one
that differs between bands; only documents that are still apart from others of their band are
compared with all of those.

Null and empty texts have no shingles and link with nothing. A document without an id links with
nothing either. Rows that repeat an id and its text count as one document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.components import connected_components, settled
from cellcast.operators.sizing import join_small
from cellcast.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

BANDS = 32
BAND_ROWS = 4

# The odd sketch folds more samples than the bands use, for a sharp estimate.
SAMPLES = 512
SKETCH_BITS = 1_024

_random = np.random.default_rng(20_240_229)
FACTORS = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32) | np.uint32(1)
OFFSETS = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
BAND_FACTORS = _random.integers(0, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)

# Shingles that are hashed at once; keeps the working set of a long text small.
STRIP = 256

SKETCH = ("doc_id long, n_shingles long, set_id binary, bands array<long>, sample_bits array<long>, "
          "set_bits array<long>")


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles."""
    # On bytes, lower() changes only A-Z and split() cuts only at ASCII white space.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    return np.unique(np.fromiter((xxhash.xxh3_64_intdigest(b" ".join(words[i:i + SHINGLE_WORDS])) for i in range(n)),
                                 np.uint64, n))


def samples(hashes: np.ndarray) -> np.ndarray:
    """The MinHash samples of a set: its smallest value under each of ``SAMPLES`` hash functions."""
    mixed = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(mixed), STRIP):
        values = FACTORS[:, None] * mixed[None, start:start + STRIP]
        values += OFFSETS[:, None]
        np.minimum(least, values.min(1), out=least)
    return least


def band_keys(sampled: np.ndarray) -> np.ndarray:
    """One key for each band, distinct between bands."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for factor, column in zip(BAND_FACTORS, sampled[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).T.astype(np.uint64)):
        keys = (keys ^ column) * factor
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def odd_sketch(values: np.ndarray) -> np.ndarray:
    """Parity of how many 32-bit values fall on each bit."""
    place = (values * np.uint32(0x9E3779B1)) >> np.uint32(32 - int(math.log2(SKETCH_BITS)))
    return np.packbits(np.bincount(place, minlength=SKETCH_BITS).astype(np.uint8) & 1).view(np.int64)


def most_different_bits(similarity: float, deviations: float = 4.5) -> int:
    """How many bits two sketches of that similarity differ in at most, but for a chance of about 3
    in a million."""
    apart = SAMPLES * (1 - similarity)
    keep = math.exp(-4 * apart / SKETCH_BITS)
    mean = SKETCH_BITS / 2 * (1 - keep)
    spread = math.sqrt((2 * keep) ** 2 * apart * similarity + SKETCH_BITS / 4 * (1 - keep ** 2))
    return math.ceil(mean + deviations * spread)


def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = shingles(text)
            if len(found):
                sampled = samples(found)
                rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()),
                             band_keys(sampled), odd_sketch(sampled ^ OFFSETS), odd_sketch(found.astype(np.uint32))))
            else:
                rows.append((doc_id, 0, None, None, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_id", "bands", "sample_bits", "set_bits"])


def shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingles(t).view(np.int64) for t in batch["text"]]})


def differing_bits(a: Column, b: Column) -> Column:
    return sum((F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_BITS // 64)), F.lit(0))


def maybe_similar(a: str, b: str, percent: int) -> Column:
    """Whether two sketched sets, given as struct columns, can be similar enough by size and sketches."""
    a, b = F.col(a), F.col(b)
    return ((100 * F.least(a.n_shingles, b.n_shingles) >= percent * F.greatest(a.n_shingles, b.n_shingles))
            & ((100 + percent) * differing_bits(a.set_bits, b.set_bits) <= (100 - percent) * (a.n_shingles + b.n_shingles))
            & (differing_bits(a.sample_bits, b.sample_bits) <= most_different_bits(percent / 100)))


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    pairs = settled(pairs)
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    texts = join_small(docs, wanted, "doc_id", "left_semi")
    sets = settled(texts.dropDuplicates(["doc_id"]).mapInPandas(shingle_sets, "doc_id long, shingles array<long>"))
    both = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
            .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(100 * shared >= percent * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def with_heads(members: DataFrame, groups: DataFrame, order: Column) -> DataFrame:
    """Adds to the members of bands of three and more their component, and the band's first document
    in an order with its component. In a band of two, both have met already."""
    found = (members.where("n > 2").select("band", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("band", "id", F.coalesce("component", "id").alias("component")))
    first = found.groupBy("band").agg(F.min(F.struct(order.alias("place"), "id", "component")).alias("first"))
    return found.join(first.select("band", F.col("first.id").alias("head"),
                                   F.col("first.component").alias("head_component")), "band")


def near_documents(docs: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """For rows with ``doc_id`` and ``text``: size of the shingle set, component and whether to keep
    the document, which holds for the smallest id of each component."""
    docs = docs.select("doc_id", "text")
    sketched = settled(docs.mapInPandas(sketch, SKETCH))
    sets = sketched.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    firsts = settled(sketched.join(sets, "set_id").where("doc_id = first_id").dropDuplicates(["doc_id"])
                     .select(F.col("doc_id").alias("id"), F.struct("n_shingles", "bands", "sample_bits", "set_bits").alias("set")))
    banded = firsts.select("id", F.explode("set.bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    members = settled(banded.join(heads, "band"))

    def with_set(pairs: DataFrame, side: str) -> DataFrame:
        return pairs.join(firsts.select(F.col("id").alias(side), F.col("set").alias(f"set_{side}")), side)

    stars = members.where("id != head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    stars = with_set(with_set(stars, "b"), "a").where(maybe_similar("set_a", "set_b", percent)).select("a", "b")
    links = settled(confirmed(stars, docs, percent))
    groups = connected_components(links)

    # A second, differing document of each band catches most that only the first one is too far from.
    grouped = with_heads(members, groups, F.xxhash64("id", "band"))
    again = grouped.where("component != head_component").select(
        F.least("head", "id").alias("a"), F.greatest("head", "id").alias("b")).distinct()
    again = with_set(with_set(again, "b"), "a").where(maybe_similar("set_a", "set_b", percent)).select("a", "b")
    links = settled(links.union(confirmed(again, docs, percent)))
    groups = connected_components(links)

    # Whoever still isn't with the head of its band meets all that it isn't with. Two that share
    # several bands meet in one of them only: if that one's head is among them, they have met before.
    grouped = settled(with_heads(members, groups, F.col("id")))
    mixed = grouped.where("component != head_component").select("band").distinct()
    grouped = with_set(grouped.where("id != head").join(mixed, "band", "left_semi").withColumnRenamed("id", "a"), "a")
    one = grouped.where("component != head_component").alias("one")
    other = grouped.select("band", F.col("a").alias("b"), F.col("component").alias("component_b"),
                           F.col("set_a").alias("set_b"), (F.col("component") != F.col("head_component")).alias("apart"))
    rest = one.join(other, "band").where(
        (F.col("component") != F.col("component_b")) & (~F.col("apart") | (F.col("a") < F.col("b")))
        & maybe_similar("set_a", "set_b", percent)
        & (F.array_min(F.array_intersect("set_a.bands", "set_b.bands")) == F.col("band"))
    ).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    more = confirmed(rest, docs, percent)
    components = connected_components(links.union(more))

    known = (sets.join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("set_id", F.coalesce("component", "first_id").alias("component_id")))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return sketched.select("doc_id", "n_shingles", "set_id").join(known, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicates among all documents."""
    return near_documents(read_table(spark, base_dir, "documents"))
