"""Quality rules as a short-circuit cascade.

Two base rules always hold: a document fails with fewer than ten words, or when over a fifth of
its words stand in a five-word window that occurs twice. Documents that pass are judged by a
cascade of cheap text rules. Each rule's rejection rate and run time are measured on a bounded
sample, and the rules run in order of rejections per second; the first rule that rejects a
document ends its evaluation. The order changes only the cost, and which of several rules is
named, never the verdict.

Null and empty texts have no words and are rejected. Rows without an id are judged like others.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.components import settled
from cellcast.llm.expressions import bind
from cellcast.sources.tables import read_table

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Scripts that don't put spaces between words, as ranges of a character class: Thai, Lao, Tibetan,
# Burmese, Khmer and their neighbours, kana, Han, and the signs and wide forms used with them.
UNSPACED = (r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{1950}-\x{19FF}\x{1A20}-\x{1AAF}\x{2E80}-\x{312F}\x{31A0}-\x{31FF}"
            r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{A9E0}-\x{A9FF}\x{AA60}-\x{AA7F}\x{F900}-\x{FAFF}\x{FF00}-\x{FF9F}"
            r"\x{1B000}-\x{1B16F}\x{20000}-\x{3FFFF}")
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Documents on which rule costs and rejection rates are measured.
SAMPLE_ROWS = 200
SAMPLE_CHARS = 20_000  # longer texts are left out of the sample
SAMPLE_COPIES = 8

# Shorter times are mostly chance.
LEAST_SECONDS = 0.01


def split_words(text: Column) -> Column:
    """Words between white space."""
    spaced = F.coalesce(text, F.lit(""))
    for space in SPACES[1:]:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.rlike(line, F.lit(f"[^{SPACES}]")))
    return bind(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept)))


def only(text: Column, characters: str) -> Column:
    """How many code points of ``text`` are in a class of characters, best for rare ones."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def repeated_words(words: Column) -> Column:
    """Words inside a window of ``WINDOW`` words that occurs at least twice in the text."""
    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        return F.when(last < 1, F.array().cast("array<bigint>")).otherwise(F.transform(
            F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)])))

    def covered(found: Column) -> Column:
        placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = bind(placed, lambda a: F.sort_array(F.transform(
            F.filter(F.transform(a, lambda x, i: F.struct(
                x.i.alias("i"),
                (F.get(a, i + 1).h.eqNullSafe(x.h)
                 | ((i > 0) & F.get(a, F.greatest(i - 1, F.lit(0))).h.eqNullSafe(x.h))).alias("twice"))),
                lambda x: x.twice),
            lambda x: x.i)))
        # Overlapping windows share words: each start adds the words up to the next start.
        steps = bind(repeats, lambda at: F.transform(at, lambda start, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - start, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return bind(windows_of(words, windows), lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found)))


def windows_of(words: Column, windows) -> Column:
    return bind(F.transform(words, lambda w: F.xxhash64(w)), windows)


def measures(text: Column) -> Column:
    """The base measures of a text as one struct."""
    filled = F.coalesce(text, F.lit(""))
    return bind(split_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        only(filled, SYMBOLS).cast("long").alias("n_symbols"),
        duplicate_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words(words).cast("long").alias("n_repeat_words")))


def base_failed(m: Column) -> Column:
    return (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words)


def rules(text: Column, m: Column) -> dict[str, Column]:
    """What rejects a document that passed the base rules. The limits are wide: each is far
    outside what prose, lists or code comments reach. Where a limit is for each word, every
    character of a script without spaces between words counts as one more word."""
    def more_than(limit: float, amount: Column) -> Column:
        # Few texts pass the first limit, so few have their characters counted.
        return (amount > limit * m.n_words) & (amount > limit * (m.n_words + only(text, UNSPACED)))

    # Three dots or one sign for them: an ellipsis counts three either way.
    dots = F.length(text) * 4 - F.length(F.replace(text, F.lit("..."), F.lit(""))) - 3 * F.length(
        F.replace(text, F.lit("\u2026"), F.lit("")))
    small = F.length(text) - F.length(F.regexp_replace(text, r"[\p{L}&&[^\p{Lu}]]+", ""))
    return {
        "symbols": more_than(0.25, m.n_symbols),
        "word_length": (m.word_chars < 2 * m.n_words) | more_than(25, m.word_chars),
        "duplicate_lines": (m.n_dup_lines >= 3) & (m.n_dup_lines > 0.4 * F.size(F.split(text, "\n"))),
        "capitals": 3 * only(text, r"\p{Lu}") > 7 * small,  # over 70 % of the letters
        "digits": only(text, "0-9") > 0.5 * m.word_chars,
        "ellipsis": more_than(0.3, dots),
    }


def measured_order(docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second, measured one rule at a time on a bounded sample.

    Spark reads only as many partitions as hold the sample. Each rule runs over several copies of it,
    and the time of a job without a rule is taken off. Costs are rounded to powers of two, so that
    only clear differences count; rules that are equal then keep the order in which they are written."""
    text = F.col("text")
    found = docs.select(F.col(text_col).alias("text")).where(F.length(text_col).between(1, SAMPLE_CHARS)).limit(sample_rows).collect()
    if not found:
        return list(rules(text, F.col("m")))
    copies = docs.sparkSession.range(SAMPLE_COPIES).select(F.explode(F.lit([row["text"] for row in found])).alias("text"))
    sample = settled(copies.withColumn("m", measures(text)))

    def timed(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        n = sample.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - began, n

    empty = min(timed(F.length("text") + F.col("m.n_words") < i)[0] for i in range(3))
    gain = {}
    for name, rejects in rules(text, F.col("m")).items():
        runs = [timed(rejects) for _ in range(2)]  # the first one also compiles the rule
        cost = max(min(runs)[0] - empty, LEAST_SECONDS)
        gain[name] = (runs[0][1] / SAMPLE_COPIES + 1) / 2.0 ** round(math.log2(cost))
    return sorted(gain, key=gain.get, reverse=True)


def judge(docs: DataFrame, text_col: str = "text", order: list[str] | None = None, by_characters: bool = False) -> DataFrame:
    """``docs`` as the struct column ``row``, with the struct ``m`` of base measures, the flag
    ``base_failed``, and ``rejected_by``: the first rule of the cascade that rejects, or null.

    With ``by_characters``, each character of a script without spaces counts as a word where a text
    may have too few words."""
    order = order or measured_order(docs, text_col)
    measured = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                           measures(docs[text_col]).alias("m"))
    text = F.coalesce(F.col("row").getField(text_col), F.lit(""))
    m = F.col("m")
    checks = rules(text, m)
    failed = base_failed(m)
    if by_characters:
        failed = failed & ((m.n_words >= MIN_WORDS) | (m.n_words + only(text, UNSPACED) < MIN_WORDS)
                           | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words))
    verdict = F.when(failed, "base")
    for name in order:
        verdict = verdict.when(checks[name], name)
    return measured.select("row", "m", base_failed(m).alias("base_failed"), verdict.alias("rejected_by"))


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no quality rule rejects, clean texts without spaces included."""
    return judge(docs, text_col, by_characters=True).where(F.col("rejected_by").isNull()).select("row.*")


def quality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(read_table(spark, base_dir, "documents"))
    return judged.select("row.doc_id", "m.*", "base_failed", F.col("rejected_by").isNull().alias("kept"),
                         "rejected_by")
