"""Operators on single documents, against brute force on small made-up texts: empty and null ones,
other white space, repeats and long texts among them."""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellcast.llm import byte_bpe, html, languages, licenses, packing, quality, urls

TEXTS = [None, "", "   \n\t ", "one", "a b c d e f a b c d e g", "same line\nsame line\n\nother\nsame line",
         "x " * 40, "tab\tand\x0bfeed\fand\r\nreturn", "#*$ 12 %&|<> é ß 漢字", "no break \x1c sign",
         "Licensed under CC BY-NC 4.0. CC BY, cc by!", "All rights reserved. all-rights reserved",
         "The GNU General Public License, version 3", "word " * 30_000 + "end", "don't 'stop ...' <|endoftext|> \x01 now"]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that the operators use for their own results.
    rows = [(i, text, "x", i) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int").repartition(2)


def test_quality_measures_match_brute_force(docs):
    judged = quality.judge(docs).select("row.doc_id", "m.*", "base_failed", "rejected_by").collect()
    assert len(judged) == len(TEXTS)
    for row in judged:
        text = TEXTS[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(5)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_quality_verdict_does_not_depend_on_the_order_of_rules(docs):
    names = list(quality.rules(F.lit(""), F.struct(*[F.lit(0).alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines")])))
    kept = [{r.row.doc_id for r in quality.judge(docs, order=order).where("rejected_by is null").collect()}
            for order in (names, names[::-1])]
    assert kept[0] == kept[1]
    assert quality.keep_good(docs).columns == docs.columns


def rejecting_rules(spark, texts: list[str]) -> list[str | None]:
    rows = quality.judge(spark.createDataFrame(list(enumerate(texts)), "i int, text string"), order=[
        "symbols", "word_length", "duplicate_lines", "capitals", "digits", "ellipsis"]).select("row.i", "rejected_by").collect()
    return [row.rejected_by for row in sorted(rows)]


def test_quality_keeps_prose_of_scripts_without_spaces(spark):
    # Made-up lines, numbered so that none repeats.
    lines = ["今年春天我们在河边种了许多树，孩子们每天放学以后都去给它们浇水，增长了{}%。", "春になると川のそばにたくさんの花が咲いて、町の人たちが毎日散歩に来ます{}。",
             "ในฤดูใบไม้ผลิชาวบ้านปลูกต้นไม้ริมแม่น้ำและเด็กๆมารดน้ำทุกวันหลังเลิกเรียน{}"]
    texts = ["\n".join(line.format(i) for i in range(12)) for line in lines]
    blob = " ".join(f"{i}" + "qwertzuiop" * 4 for i in range(12))
    assert rejecting_rules(spark, [*texts, blob, blob + " 漢字"]) == [None, None, None, "word_length", "word_length"]


def test_quality_rejects_ellipses_and_capitals_among_other_signs(spark):
    # Made-up texts; the last two hold few capitals among their letters.
    texts = [" ".join(f"teaser{i} more\u2026" for i in range(12)), " ".join(f"teaser{i} more..." for i in range(12)),
             " ".join(f"BUY{i}000!!! NOW" for i in range(12)), " ".join(f"KÄSE{i} ÜBER ÖL" for i in range(12)),
             " ".join(f"buy{i}000 Now" for i in range(12)), " ".join(f"Мы{i} купили дом в США" for i in range(12))]
    assert rejecting_rules(spark, texts) == ["ellipsis", "ellipsis", "capitals", "capitals", None, None]


def test_license_places_match_brute_force(docs):
    for row in docs.select("doc_id", licenses.scan(F.col("text")).alias("scan")).collect():
        text = re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = sorted(i for i in range(len(words)) for phrase in licenses.BASE_PHRASES
                        if words[i:i + len(phrase.split())] == phrase.split())
        assert row.scan.n_words == len(words)
        assert [at.start for at in row.scan.base] == places


def test_license_finds_inside_others_are_suppressed(spark):
    texts = ["Released under the MIT License.", "CC BY NC 4.0", "SPDX license identifier Apache License 2.0"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(licenses.scan(F.col("text")).alias("s")).collect()
    assert [[(s.start, s.end, s.label) for s in row.s.spans] for row in rows] == [
        [(0, 5, "mit")], [(0, 5, "cc-by-nc")], [(0, 7, "apache-2.0")]]


def test_license_names_without_the_word_license_are_found(spark):
    texts = {"released under the GNU GPL v3": ("gpl", 0.95), "distributed under BSD 3-Clause": ("bsd-3-clause", 0.95),
             "uses FreeBSD code": ("bsd-2-clause", 0.6), "see original BSD": ("bsd-4-clause", 0.6),
             "WTFPL version 2": ("wtfpl", 0.6), "under CDDL 1.1": ("cddl-1.0", 0.6), "now CC0": ("cc0-1.0", 0.6),
             "in the public domain": ("public-domain", 0.6)}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", licenses.scan(F.col("text")).alias("s")).collect()
    assert {row.text: tuple((s.label, s.score) for s in row.s.spans) for row in rows} == {t: (found,) for t, found in texts.items()}


def license_spans(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", licenses.scan(F.col("text")).alias("s"))
    return [[(s.start, s.end, s.label, s.score) for s in row.s.spans] for row in sorted(rows.collect())]


def test_spdx_ids_short_names_and_license_texts_are_found(spark):
    texts = {
        "SPDX-License-Identifier: MIT": ("mit", 1.0), "// SPDX-License-Identifier: Apache-2.0": ("apache-2.0", 1.0),
        "SPDX-License-Identifier: MPL-2.0": ("mpl-2.0", 1.0), "SPDX-License-Identifier: LGPL-2.1-or-later": ("lgpl-2.1", 1.0),
        "SPDX-License-Identifier: AGPL-3.0": ("agpl-3.0", 1.0), "SPDX-License-Identifier: GPL-2.0-only": ("gpl-2.0", 1.0),
        "SPDX-License-Identifier: ISC": ("isc", 1.0), "licensed under MIT": ("mit", 0.95), "Released under the GPLv3.": ("gpl-3.0", 0.95),
        "This work is licensed under a Creative Commons Attribution 4.0 International License": ("cc-by", 0.95),
        "Creative Commons Attribution-ShareAlike 4.0": ("cc-by-sa", 0.6),
        "Permission is hereby granted, free of charge, to any person obtaining a copy": ("mit", 1.0),
        "Permission to use, copy, modify, and/or distribute this software for any\n * purpose with or without fee is hereby granted":
            ("isc", 1.0),
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
        "version 2.1 of the License": ("lgpl-2.1", 1.0)}
    assert dict(zip(texts, ([span[2:] for span in spans] for spans in license_spans(spark, texts)))) == {
        text: [found] for text, found in texts.items()}
    clean = ["Er kommt mit dem Zug unter Mitnahme", "published under the MIT Press imprint", "the isc met under a tree", "", None]
    assert license_spans(spark, clean) == [[]] * len(clean)


def test_license_finds_match_brute_force(spark):
    # Made-up texts that put license notes next to and into each other.
    parts = ["licensed under the Apache License 2.0", "MIT License", "SPDX-License-Identifier: BSD-3-Clause", "GNU GPL v2", "CC BY",
             "copyright 2020 some one", "public domain", "subject to the terms of the", "mit", "General Public License version 3", "under", "-"]
    texts = [" ".join(random.Random(seed).choices(parts, k=6)) for seed in range(60)]
    expected = []
    for text in texts:
        words = f" {' '.join(re.findall('[a-z0-9]+', text.lower()))} "
        found = sorted((words[:m.start()].count(" ") - 1, -words[:m.end()].count(" "), rule["priority"], rule["label"], rule["score"])
                       for rule in licenses.rules() for m in re.finditer(rule["pattern"], words))
        kept = []
        for new in found:
            if not kept or new[0] >= -kept[-1][1]:
                kept.append(new)
            elif new[1] < kept[-1][1] and new[2] < kept[-1][2]:
                kept[-1] = new
        expected.append([(start, -back, label, score) for start, back, _, label, score in kept])
    assert license_spans(spark, texts) == expected


def test_url_rules_and_learned_verdict(spark):
    expected = {
        None: (None, "allow"), "no scheme": (None, "allow"), "http://a.net/x": ("net/", "block"),
        "http://EXAMPLE.net/en/1?q": ("example.net/en/", "allow"), "http://example.net/de/": ("net/", "block"),
        "http://www.example.com/de/a": ("example.com/de/", "block"), "http://a.org/fr/1": ("org/fr/", "allow"),
        "http://badexample.com/de/": (None, "allow"), "http://a.net": (None, "allow"),
        "https://mega-casino.example.com/en/3": (None, "block"), "https://blog.river.example.org/en/20": (None, "allow")}
    host, path = urls.host_and_path(F.col("url"))
    table = spark.createDataFrame([(u,) for u in expected], "url string").select("url", host.alias("host"), path.alias("path"))
    found = urls.judge(table, urls.fit(urls.labelled_urls(spark))).collect()
    assert {row.url: (row.rule, row.verdict) for row in found} == expected


def test_main_text_of_pages():
    tree = html.grow(html.labelled_blocks())
    page = """<html><head><title>T</title><style>p{}</style><script>var a="<p>no</p>";</script></head><body>
      <header><a href=/>Site</a></header><nav><ul><li><a href=/a>Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
      <article><header><h1>Title &amp;  more</h1></header><p>First <b>bold<br>line</b> &lt;here&gt;<p>Second.</article>
      <aside>Side</aside><form>Name <input></form><div id="comments"><p>Nice post, thanks!</div><footer>&copy; me</footer>"""
    assert html.main_text(page, tree) == "Title & more\nFirst bold line <here>\nSecond."
    assert [html.main_text(page, tree) for page in (None, "", "<p", "<nav>only</nav>")] == ["", "", "", ""]


def test_names_of_wrappers_do_not_hide_the_article():
    tree = html.grow(html.labelled_blocks())
    text = "The river rose again last night and the old bridge was closed to all cars until the morning."
    article = f"<article><h1>Title</h1><p>{text}</article>"
    whole = f"Title\n{text}"
    for page in (f'<body class="has-sidebar">{article}', f'<html id="menu"><body class="sidebar">{article}',
                 f'<article class="post comments-open social"><h1>Title</h1><p>{text}</article>',
                 f'<div class="sidebar"><div class="widget">{article}</div></div>',
                 f'<div class="sidebar-wrapper"><main><h1>Title</h1><p>{text}</main></div>',
                 f'<main><div class="promo">{article}</div></main>',
                 f'{article}<div class="related-posts"><article><a href=/b>Other news</a></article></div>',
                 f'<main>{article}<div id="comments"><article class="comment">{text * 3}</article></div></main>',
                 f'<div class="sidebar">{article}</div><div class="comments-area"><p>{text}</div>'):
        assert html.main_text(page, tree) == whole, page
    assert html.main_text(f'<div class="no-sidebar"><p>{text}</p><p>{text}</p></div>', tree) == f"{text}\n{text}"


def test_byte_bpe_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    plain = byte_bpe.encoding(path)
    assert isinstance(plain, tiktoken.Encoding)
    ids = byte_bpe.encode(F.col("text"), path)
    for row in docs.select("doc_id", ids.alias("ids")).withColumn("bytes", byte_bpe.decode(F.col("ids"), path)).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == plain.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()


def test_packing_matches_tokenizer_and_best_fit(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    expected = {}
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 2048):
            part = ids[start:start + 2048]
            expected[i, start // 2048] = (start, len(part), zlib.crc32(part.tobytes()))
    rows = packing.pack_documents(docs, path).collect()
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    filled = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled[row.sequence_id]
        filled[row.sequence_id] += row.length
    assert max(filled.values()) <= 2048


def test_remembered_words_have_the_ids_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer, encoder = Tokenizer.from_file(path), packing.WordEncoder(path)
    tokenizer.encode_special_tokens = True
    letters = [chr(point) for point in range(1, 0x600)]
    words = [a + end for a in letters for end in ("", "b.", "B,", "'s", "!!", "'")]
    for word in [*words, "İstanbul", "ΟΔΟΣ.", "a\u0301b", "x...", "(x)", "ﬁn", "<|endoftext|>"]:
        ids = np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        assert encoder.encode(word) == encoder.encode(word) == ids, word


def test_packing_plan_equals_one_by_one_best_fit():
    random = np.random.default_rng(3)
    for _ in range(50):
        capacity = int(random.integers(1, 40))
        lengths = random.integers(1, capacity + 1, int(random.integers(0, 60))).tolist()
        rooms, opened = [], 0
        for length in sorted(lengths, reverse=True):
            fits = [room for room in rooms if room >= length]
            if fits:
                rooms.remove(min(fits))
            else:
                opened += 1
            rooms.append((min(fits) if fits else capacity) - length)
        runs = packing.plan(dict(Counter(lengths)), capacity)
        assert sum(high - low for _, low, high, *_ in runs) == len(lengths)
        assert len({first + k // each for _, low, high, first, each, _ in runs for k in range(high - low)}) == opened


def test_languages_are_learned_and_spans_found(spark):
    english, german = "the cat and the dog sat with them there", "der Hund und die Katze schliefen nicht auf dem Sofa"
    labelled = spark.createDataFrame([(english, "en"), (german, "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = languages.fit(labelled)
    assert model.names == ["de", "en"]
    texts = [None, "", "123 !", "the dog and the cat", " ".join([english] * 5 + [german] * 9)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(languages.label(F.col("text"), model).alias("f")).collect()
    assert [row.f.lang for row in rows] == ["und", "und", "und", "en", "de"]
    assert [span.lang for span in rows[4].f.spans] == ["en", "de"]
    assert all(0 <= row.f.score <= 1 for row in rows)


def test_languages_of_many_copies_are_learned_from_each_text_once(spark):
    texts = [(" ".join(a + b for b in "aeiou"), a) for a in "bcdfgklm"]
    once = spark.createDataFrame(texts, "text string, lang string")
    model = languages.fit(once.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(60)))), per_language=10)
    assert [languages.label_text(text, model)[0] for text, _ in texts] == [lang for _, lang in texts]
    assert np.array_equal(model.weights, languages.fit(once).weights)


def test_language_path_is_the_best_of_all_paths():
    assert languages.best_path(np.array([[21.0, -99, 0], [-99, 21, 0]]), 25.0).tolist() == [0, 1]
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    changes = (np.diff(paths) != 0).sum(1)
    random = np.random.default_rng(5)
    for _ in range(300):
        scores = random.normal(0, 15, (5, 3))
        totals = scores[np.arange(5), paths].sum(1) - 25.0 * changes
        assert languages.best_path(scores, 25.0).tolist() == paths[totals.argmax()].tolist()


def test_empty_tables(docs):
    none = docs.where("false")
    path = os.environ["TOKENIZER_DIR"]
    assert quality.judge(none).count() == 0
    assert packing.pack_documents(none, os.path.join(path, packing.TOKENIZER_FILE)).count() == 0
    model = languages.fit(none.withColumn("lang", F.lit("en")))
    assert languages.label_text("some text", model)[0] == "und"


def test_quality_stage_keeps_a_short_paragraph_without_spaces(spark):
    # Made-up lines.
    texts = ["今年春天我们在河边种了许多树，孩子们每天放学以后都去给它们浇水。", "漢字", "too few words", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    assert [row.i for row in quality.keep_good(docs).collect()] == [0]
    assert all(row.base_failed for row in quality.judge(docs).collect())


def test_quality_order_is_stable_where_rejections_differ(spark):
    # Made-up texts: most are rejected for their capitals, none by another rule.
    texts = [f"{i} " + ("SHOUT OUT LOUD " if i % 5 else "speak up now ") * 3 + f"a{i} b{i} c{i}" for i in range(300)]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").repartition(40)
    assert {quality.measured_order(docs)[0] for _ in range(3)} == {"capitals"}
    assert sorted(quality.measured_order(docs.limit(0))) == sorted(quality.measured_order(docs))


def test_long_white_space_keeps_its_tokens():
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    codec = byte_bpe.encoding(rank_file)
    for text in ["a" + " " * 20_000 + "b", "\n" * 15_000, "x \n" + "\n" * 15_000 + " y", "q" + "\t" * 11_000 + "\x1c \xa0" + " " * 12_000 + "é"]:
        assert np.frombuffer(byte_bpe.encode_text(text, rank_file), "<u4").tolist() == codec.encode_ordinary(text)
    for text in [" " * 2_000_000, "\n" * 2_000_000 + "end"]:
        assert byte_bpe.decode_ids(byte_bpe.encode_text(text, rank_file), rank_file) == text.encode()


def test_remembered_words_are_bounded():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    encoder.room = 10_000
    ids = [encoder.encode(f"word{i} stays {'long' * 50}") for i in range(300)]
    assert encoder.older and len(encoder) + len(encoder.older) < 400 and max(map(len, encoder)) <= packing.KNOWN_LENGTH
    assert ids == [packing.WordEncoder.encode(encoder, f"word{i} stays {'long' * 50}") for i in range(300)]


PARAGRAPH = "<p>The river rose in spring and the village moved its boats to the upper meadow.</p>"


@pytest.mark.parametrize("part", [
    '<div id="header">{}</div>', '<div class="siteHeader">{}</div>', '<div class="user-comments">{}</div>',
    '<div class="reader-comments">{}</div>', '<div class="adBox">{}</div>', '<div class="ad-300x250">{}</div>', "<title>{}</title>"])
def test_parts_around_the_text_are_known_by_their_names(part):
    tree = html.grow(html.labelled_blocks())
    other = "Some other words that belong to the site and not to its article."
    text = html.main_text(f"<html><body>{part.format(other)}<article>{PARAGRAPH}</article></body></html>", tree)
    assert text == PARAGRAPH[3:-4]
    assert html.main_text(f"<html><body>{part.format(other)}<div>{PARAGRAPH * 2}</div></body></html>", tree) == "\n".join([PARAGRAPH[3:-4]] * 2)


@pytest.mark.parametrize("page", [
    '<article><div class="header">{}</div></article>', '<article><div class="article-header">{}</div></article>',
    '<div class="adventure">{}{}</div>', '<div class="page header"><article>{}</article></div>'])
def test_names_that_only_look_like_other_parts_keep_their_text(page):
    assert PARAGRAPH[3:-4] in html.main_text(f"<html><body>{page.replace('{}', PARAGRAPH)}</body></html>", html.grow(html.labelled_blocks()))
