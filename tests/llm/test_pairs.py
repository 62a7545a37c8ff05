"""Operators on pairs of rows, against brute force on small made-up rows: null, empty, equal and
nearly equal ones, and a large group of copies."""

from __future__ import annotations

import numpy as np

from cellcast.llm import embeddings, minhash
from cellcast.llm.components import connected_components
from cellcast.llm.preferences import preference_messages


def smallest_reachable(ids, linked):
    """Smallest reachable id by repeated minimum; ``linked`` is a symmetric matrix."""
    found = np.array(ids)
    while True:
        lower = np.minimum(found, np.where(linked, found[None, :], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
        if (lower == found).all():
            return dict(zip(ids, found.tolist()))
        found = lower


def test_components_of_a_chain_and_a_star(spark):
    chain, star = [(i, i + 1) for i in range(1, 40)], [(100, i) for i in range(101, 160)]
    rows = connected_components(spark.createDataFrame([*chain, *star, (7, 7)], "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 160)}


def test_near_vectors_match_brute_force(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(12, 8))
    vectors = [*(centres[i % 12] + random.normal(size=8) * 0.12 for i in range(150)), *[centres[0] * 3] * 30]
    vectors = [np.float32(v).tolist() for v in vectors]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] + [1.0] * 7, [float("inf")] * 8, [], [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                    cell_rows=40, tile_rows=16).collect()
    units = np.array(vectors)
    units /= np.linalg.norm(units, axis=1)[:, None]
    linked = units @ units.T >= 0.95
    np.fill_diagonal(linked, False)
    component = smallest_reachable(list(range(len(vectors))), linked)
    expected = {i: (int(linked[i].sum()), component[i]) for i in component}
    expected |= {i: (0, i) for i in range(len(vectors), len(rows))}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


def test_near_documents_match_brute_force(spark):
    random = np.random.default_rng(6)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "Two words", "two WORDS", "a b c d e"]
    for _ in range(12):
        base = random.choice(words, 120).tolist()
        for changes in (0, 0, 1, 2, 4, 6):
            text = list(base)
            for at in random.integers(0, 120, changes):
                text[at] = "changed"
            texts.append(" ".join(text))
    texts += [texts[10]] * 40
    found = minhash.near_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    sets = [set(minhash.shingles(text).tolist()) for text in texts]
    linked = np.array([[i != j and bool(a) and 100 * len(a & b) >= 75 * len(a | b) for j, b in enumerate(sets)]
                       for i, a in enumerate(sets)])
    component = smallest_reachable(list(range(len(texts))), linked)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_documents(docs).count() == 0
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_preference_pairs(spark):
    # Made-up chat turns.
    rows = [(1, side, 0, "user", "Hi") for side in ("chosen", "rejected")] + [
        (1, "chosen", 0, "user", "Hi"), (1, "chosen", 1, "assistant", "Hello"), (1, "rejected", 1, "assistant", "Go away"),
        (1, "chosen", 2, "user", "Thanks"), (1, "rejected", 2, "user", "Thanks"),
        (2, "chosen", 0, "user", None), (2, "rejected", 0, "user", None), (None, "chosen", 0, None, "alone")]
    found = preference_messages(spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string"))
    seen = sorted(((r.pair_id or 0, r.section, r.turn, r.rendered, r.rendered[r.learn_from:r.learn_to] if r.learn_to else None)
                   for r in found.collect()))
    assert seen == [
        (0, "chosen", 0, "<|user|>\nalone<|end|>\n", None),
        (1, "chosen", 1, "<|assistant|>\nHello<|end|>\n", "Hello<|end|>\n"),
        (1, "chosen", 2, "<|user|>\nThanks<|end|>\n", None),
        (1, "prompt", 0, "<|user|>\nHi<|end|>\n", None),
        (1, "rejected", 1, "<|assistant|>\nGo away<|end|>\n", "Go away<|end|>\n"),
        (1, "rejected", 2, "<|user|>\nThanks<|end|>\n", None),
        (2, "prompt", 0, "<|user|>\n<|end|>\n", None)]


def test_sketches_differ_in_no_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(5)
    for size, changed in ((1, 1), (40, 3), (150, 30), (5_000, 900)):
        one = rng.integers(0, 1 << 63, size, np.uint64)
        other = np.append(one[changed:], rng.integers(0, 1 << 63, changed, np.uint64))
        bits = np.bitwise_xor(*(minhash.odd_sketch(s.astype(np.uint32)).view(np.uint64) for s in (one, other)))
        assert np.bitwise_count(bits).sum() <= 2 * changed
