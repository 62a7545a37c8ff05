"""Repetitions in texts, against a search that tries every period."""

from __future__ import annotations

import random

from cellcast.llm import runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive_words(rng: random.Random) -> list[str]:
    """Made-up words: random ones, repeated phrases and copied passages."""
    words, kinds = [], rng.choice([1, 2, 3, 5, 40])
    for _ in range(rng.randint(0, 6)):
        phrase = [f"w{rng.randrange(kinds)}" for _ in range(rng.randint(1, 30))]
        way = rng.randrange(3)
        if way == 0:
            words += phrase
        elif way == 1:
            words += (phrase * rng.randint(2, 12))[rng.randrange(len(phrase)):]
        elif words:
            words += words[rng.randrange(len(words)):][:rng.randint(1, 200)]
    return words


def test_runs_match_a_search_of_all_periods():
    rng = random.Random(11)
    for _ in range(150):
        texts = [repetitive_words(rng) for _ in range(rng.randint(1, 6))]
        for words, (found, collapsed) in zip(texts, runs.read_group([" ".join(words) for words in texts]), strict=True):
            expected = all_runs(words)
            assert [tuple(run.values()) for run in found] == expected
            dropped = {i for start, length, period in expected for i in range(start + period, start + length)}
            assert collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_odd_and_long_texts(spark):
    texts = [None, "", " \n\t", "one", "a " * 23, "a\x0b" * 24, "a\x1c " * 24, "漢字 " * 30, "ab " * 300_000, "a b c " * 8 + "d"]
    rows = [(2**53 + 1 + i, text, "x") for i, text in enumerate(texts)] + [(None, "a " * 24, "x"), (None, "a " * 24, "x")]
    found = runs.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)).collect()
    seen = {row.doc_id: ([tuple(run) for run in row.runs], row.collapsed) for row in found}
    assert len(found) == len(rows)
    assert [seen[row[0]] for row in rows] == [
        ([], ""), ([], ""), ([], ""), ([], "one"), ([], " ".join("a" * 23)), ([(0, 24, 1)], "a"), ([(0, 24, 1)], "a\x1c"),
        ([(0, 30, 1)], "漢字"), ([(0, 300_000, 1)], "ab"), ([(0, 24, 3)], "a b c d"), ([(0, 24, 1)], "a"), ([(0, 24, 1)], "a")]
    assert runs.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repetitions_cut_at_different_places():
    for seed in [*range(40), 288, 563, 694]:
        rng = random.Random(seed)
        phrase = [f"w{rng.randrange(9)}" for _ in range(rng.randint(1, 9))]
        repeated, words = phrase * rng.randint(8, 20), []
        for _ in range(rng.randint(2, 9)):
            words += repeated[:rng.randint(5, len(repeated))] if rng.random() < 0.7 else [f"u{rng.random()}"]
        (found, _), = runs.read_group([" ".join(words)])
        assert [tuple(run.values()) for run in found] == all_runs(words)
