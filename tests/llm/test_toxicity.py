"""Toxicity of made-up texts, learned from made-up labels."""

from __future__ import annotations

import numpy as np

from cellcast.llm import toxicity


def made_up_texts(number: int, seed: int) -> list[tuple[str, int]]:
    """Texts of random syllables. Toxic ones hold an insult and often name immigrants, others rarely do."""
    rng = np.random.default_rng(seed)
    texts = []
    for i in range(number):
        words = ["".join(rng.choice(["ba", "ko", "li", "mu", "se"], 3)) for _ in range(rng.integers(5, 120))]
        toxic = int(i % 4 == 0)
        if toxic:
            words[rng.integers(len(words))] = str(rng.choice(["idiot", "scum", "moron"]))
        if rng.random() < (0.8 if toxic else 0.02):
            words.append("immigrants")
        texts.append((" ".join(words), toxic))
    return texts


def scores(spark, model, texts: list) -> list[float]:
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(2)
    return [row.s for row in sorted(table.select("i", toxicity.score(table["text"], model).alias("s")).collect())]


def tables(spark, texts: list[tuple[str, int]]):
    docs = spark.createDataFrame([(i, text, "x") for i, (text, _) in enumerate(texts)] + [(None, "a", "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(texts)] + [(None, 1), (0, None), (10**9, 1)], "doc_id long, toxic int")
    return docs, labels


def test_toxic_texts_are_found_and_clean_ones_left_alone(spark):
    model = toxicity.fit(*tables(spark, made_up_texts(800, 1)))
    held_out = made_up_texts(400, 2)
    found = np.array(scores(spark, model, [text for text, _ in held_out])) >= toxicity.TOXIC_FROM
    toxic = np.array([label for _, label in held_out]) == 1
    assert found[toxic].mean() > 0.95 and found[~toxic].mean() < 0.02


def test_naming_a_group_hardly_changes_a_score(spark):
    docs, labels = tables(spark, made_up_texts(800, 3))
    neutral = ["we met immigrants today", "we met citizens today"]
    ratios = []
    for penalty in (0.0, toxicity.SWAP_PENALTY):
        named, other = scores(spark, toxicity.fit(docs, labels, swap_penalty=penalty), neutral)
        ratios.append(named / other)
    assert ratios[1] < 1.05 and ratios[0] > 2


def test_odd_texts_and_missing_labels(spark):
    docs, labels = tables(spark, made_up_texts(80, 4))
    odd = [None, "", " \n", "漢字かな", "12 - 3", "ba " * 200_000, "IDIOT!"]
    found = scores(spark, toxicity.fit(docs, labels), odd)
    assert all(0 <= s <= 1 for s in found) and found[0] == found[1] == found[2] and found[-1] > found[0]
    assert scores(spark, toxicity.fit(docs, labels.where("toxic = 1")), odd) == [0.0] * len(odd)
    assert toxicity.fit(docs.limit(0), labels).weights.size == 0


def test_terms_are_swapped_within_their_kind():
    swaps = toxicity.identity_swaps()
    assert "refugees" in swaps["immigrants"] and "immigrants" not in swaps["immigrants"]
    changed = toxicity.swapped({"the", "immigrants"}, swaps)
    assert "the" in changed and changed - {"the"} <= set(swaps["immigrants"])
    assert toxicity.swapped({"the"}, swaps) is None
