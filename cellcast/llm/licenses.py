"""License scan: signature rules with a keyword prefilter.

A text is reduced to its lower-cased words. Three base phrases are counted everywhere. On top come
three kinds of rules, over 400 regular expressions in all: sentences of the licenses themselves
(``SENTENCES``), short names and SPDX ids where a note introduces them (``SHORT_NAMES``), and full
names in five forms (``LICENSES``, ``FORMS``). A rule's expression only runs where its keyword
occurs, and no rule runs where the text has nothing that any of them needs. Overlapping finds are
resolved from left to right: a find inside another one is suppressed, and of two that overlap in
part the one with the higher priority stays.

Null and empty texts have no words, labels or finds, and a score of 0.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.expressions import ascii_lower, bind
from cellcast.sources.tables import read_table

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that always count, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
BASE_SCORE = 0.5

# Label | keyword that must occur | name as a pattern over lower-cased words.
LICENSES = r"""
apache-2.0 | apache | apache(?: software)? licen[cs]e(?: version| v)? 2(?: 0)?
apache-1.1 | apache | apache(?: software)? licen[cs]e(?: version| v)? 1(?: [01])?
apache | apache | apache(?: software)? licen[cs]e
mit | mit | mit(?: x11)? licen[cs]e
mit-0 | mit | mit no attribution licen[cs]e
bsd-2-clause | bsd | (?:bsd 2 clause|simplified bsd|freebsd)(?: licen[cs]e)?
bsd-3-clause | bsd | (?:bsd 3 clause|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?
bsd-4-clause | bsd | (?:bsd 4 clause|original bsd)(?: licen[cs]e)?
bsd | bsd | bsd(?: style)? licen[cs]e
gpl-2.0 | general | (?:gnu )?general public licen[cs]e(?: gpl)?(?: version| v)? 2(?: 0)?
gpl-3.0 | general | (?:gnu )?general public licen[cs]e(?: gpl)?(?: version| v)? 3(?: 0)?
gpl | gpl | (?:gnu )?gpl(?: ?v?[123])?(?: licen[cs]e)?
lgpl-2.1 | lesser | (?:gnu )?lesser general public licen[cs]e(?: lgpl)?(?: version| v)? 2 1
lgpl-3.0 | lesser | (?:gnu )?lesser general public licen[cs]e(?: lgpl)?(?: version| v)? 3(?: 0)?
lgpl | lesser | (?:gnu )?lesser general public licen[cs]e
agpl-3.0 | affero | (?:gnu )?affero general public licen[cs]e(?: agpl)?(?: version| v)?(?: 3(?: 0)?)?
gfdl | documentation | (?:gnu )?free documentation licen[cs]e(?: version 1 [123])?
mpl-1.1 | mozilla | mozilla public licen[cs]e(?: version| v)? 1 1
mpl-2.0 | mozilla | mozilla public licen[cs]e(?: version| v)? 2(?: 0)?
epl-1.0 | eclipse | eclipse public licen[cs]e(?: version| v)? 1(?: 0)?
epl-2.0 | eclipse | eclipse public licen[cs]e(?: version| v)? 2(?: 0)?
edl-1.0 | eclipse | eclipse distribution licen[cs]e(?: version| v)?(?: 1 0)?
cddl-1.0 | cddl | (?:common development and distribution licen[cs]e )?cddl(?: version)?(?: 1 [01])?
eupl | european | european union public licen[cs]e(?: version| v)?(?: 1 [012])?
isc | isc | isc licen[cs]e
zlib | zlib | zlib(?: libpng)? licen[cs]e
bsl-1.0 | boost | boost software licen[cs]e(?: version)?(?: 1 0)?
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl(?: version 2)?
artistic-2.0 | artistic | artistic licen[cs]e(?: version)?(?: [12] 0)?
postgresql | postgresql | postgresql licen[cs]e
psf-2.0 | python | python(?: software foundation)? licen[cs]e(?: version 2)?
php-3.01 | php | php licen[cs]e(?: version)?(?: 3 0 ?1)?
openssl | openssl | openssl licen[cs]e
ofl-1.1 | font | (?:sil )?open font licen[cs]e(?: version)?(?: 1 1)?
ms-pl | microsoft | microsoft public licen[cs]e(?: ms pl)?
ms-rl | microsoft | microsoft reciprocal licen[cs]e(?: ms rl)?
cpl-1.0 | common | common public licen[cs]e(?: version)?(?: 1 0)?
osl-3.0 | open | open software licen[cs]e(?: version)?(?: [123] [01])?
afl-3.0 | academic | academic free licen[cs]e(?: version)?(?: [123] [012])?
ecl-2.0 | educational | educational community licen[cs]e(?: version)?(?: 2 0)?
ncsa | ncsa | (?:university of illinois )?ncsa(?: open source)? licen[cs]e
odbl-1.0 | database | open (?:data commons open )?database licen[cs]e(?: version)?(?: 1 0)?
odc-by-1.0 | attribution | open data commons attribution licen[cs]e(?: version)?(?: 1 0)?
cc0-1.0 | cc0 | (?:creative commons )?cc0(?: 1 0)?(?: universal)?
cc-by | creative commons | creative commons attribution(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?
cc-by-sa | creative commons | creative commons attribution share ?alike(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?
cc-by-nc | creative commons | creative commons attribution non ?commercial(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1234] [05])?(?: international| unported)?(?: licen[cs]e)?
cc-by | cc by | cc by(?: [1234] [05])?
cc-by-sa | cc by | cc by sa(?: [1234] [05])?
cc-by-nc | cc by | cc by nc(?: [1234] [05])?
cc-by-nd | cc by | cc by nd(?: [1234] [05])?
cc-by-nc-sa | cc by | cc by nc sa(?: [1234] [05])?
cc-by-nc-nd | cc by | cc by nc nd(?: [1234] [05])?
public-domain | public domain | (?:the )?public domain
"""

# Label | short name or SPDX id. Most are ordinary words or letters elsewhere, so they only count
# right after what introduces a license.
SHORT_NAMES = r"""
apache-2.0 | apache v?2(?: 0)?
apache-1.1 | apache 1 1
mit | mit(?! press)
mit-0 | mit 0
bsd-2-clause | bsd 2(?: clause)?
bsd-3-clause | bsd 3(?: clause)?
bsd-4-clause | bsd 4(?: clause)?
bsd | bsd
0bsd | 0bsd
gpl-2.0 | gpl ?v?2(?: 0)?
gpl-3.0 | gpl ?v?3(?: 0)?
lgpl-2.1 | lgpl ?v?2 1
lgpl-3.0 | lgpl ?v?3(?: 0)?
lgpl | lgpl
agpl-3.0 | agpl(?: ?v?3)?(?: 0)?
gfdl | gfdl(?: 1 [123])?
mpl-1.1 | mpl v?1 1
mpl-2.0 | mpl v?2(?: 0)?
epl-1.0 | epl v?1(?: 0)?
epl-2.0 | epl v?2(?: 0)?
eupl | eupl(?: 1 [012])?
isc | isc
zlib | zlib
bsl-1.0 | bsl 1 0
artistic-2.0 | artistic 2 0
postgresql | postgresql
psf-2.0 | psf 2 0
psf-2.0 | python 2 0
php-3.01 | php 3 01
openssl | openssl
ofl-1.1 | ofl 1 1
ms-pl | ms pl
ms-rl | ms rl
cpl-1.0 | cpl 1 0
osl-3.0 | osl 3 0
afl-3.0 | afl 3 0
ecl-2.0 | ecl 2 0
ncsa | ncsa
odbl-1.0 | odbl 1 0
odc-by-1.0 | odc by 1 0
upl-1.0 | upl 1 0
"""

# Label | keyword that must occur | sentence that only this license, or its notice in a file, has.
SENTENCES = r"""
mit | permission is hereby granted | permission is hereby granted free of charge to any person obtaining a copy
bsl-1.0 | permission is hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy
isc | with or without fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | neither the name | neither the names? of(?: \S+){1,12} nor the names of its contributors may be used to endorse or promote products
zlib | held liable | in no event will the authors be held liable for any damages arising from the use of this software
apache-2.0 | in compliance with the | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
mpl-2.0 | source code form | this source code form is subject to the terms of the mozilla public license v 2 0
gpl-2.0 | free software foundation | gnu general public license as published by the free software foundation either version 2 of the license
gpl-3.0 | free software foundation | gnu general public license as published by the free software foundation either version 3 of the license
lgpl-2.1 | free software foundation | gnu lesser general public license as published by the free software foundation either version 2 1 of the license
lgpl-3.0 | free software foundation | gnu lesser general public license as published by the free software foundation either version 3 of the license
agpl-3.0 | free software foundation | gnu affero general public license as published by the free software foundation either version 3 of the license
unlicense | free and unencumbered | this is free and unencumbered software released into the public domain
"""

GRANTED = r"(?:licen[cs]ed|released|distributed|published|available|provided|covered)(?: \S+)? under"

# What introduces a short name: the words right before it, the whole form, and its score.
SHORT_FORMS = (
    ("identifier", r"spdx licen[cs]e identifier {name}(?: only| or later)?", 1.0),
    ("under", GRANTED + r" {name}(?: only| or later)?", 0.95),
    ("under the", GRANTED + r" the {name}(?: only| or later)?", 0.95),
)

# Form of a license note with its score, from the most to the least certain; the place in this
# list is the priority.
FORMS = (
    (r"spdx licen[cs]e identifier (?:the )?{name}", 1.0),
    (GRANTED + r"(?: the)?(?: terms of)?(?: the)?(?: an?)? {name}", 0.95),
    (r"(?:subject to|governed by|according to|permitted by)(?: the)?(?: terms of)?(?: the)? {name}", 0.9),
    (r"copyright(?: \S+){{1,6}} {name}", 0.8),
    (r"{name}", 0.6),
)

RULE_TYPE = "array<struct<label:string,keyword:string,pattern:string,priority:int,score:double>>"


def fields(table: str) -> list[list[str]]:
    return [[part.strip() for part in line.split(" | ")] for line in table.strip().splitlines()]


def first_word(name: str) -> str:
    return re.match("[a-z0-9]+", name)[0]


def hints() -> list[str]:
    """What a text must hold one of to have any license note besides short names: the base phrases,
    "licen", and the keywords of names and sentences that can do without the word license."""
    def needed(name: str) -> str:
        return re.sub(r"\(\?:[^()]*\)\?", "", name)

    return sorted({*BASE_PHRASES, "licen", *(keyword for _, keyword, name in fields(LICENSES + SENTENCES.lstrip())
                                             if "licen" not in needed(name))})


def short_hint() -> str:
    """What a text must match to hold a short name that counts."""
    starts = sorted({first_word(name) for _, name in fields(SHORT_NAMES)})
    return rf" (?:identifier|under|under the) (?:{'|'.join(starts)})"


def rules() -> list[dict]:
    """All rules; those of the highest priority, the lowest number, come first."""
    found = [(label, keyword, sentence, 0, 1.0) for label, keyword, sentence in fields(SENTENCES)]
    found += [(label, f" {before} {first_word(name)}", form.format(name=name), 0, score)
              for before, form, score in SHORT_FORMS for label, name in fields(SHORT_NAMES)]
    found += [(label, keyword, form.format(name=name), priority, score)
              for priority, (form, score) in enumerate(FORMS, 1) for label, keyword, name in fields(LICENSES)]
    return [{"label": label, "keyword": keyword, "pattern": rf"(?<= )(?:{pattern})(?= )", "priority": priority, "score": score}
            for label, keyword, pattern, priority, score in found]


def normal_words(text: Column) -> Column:
    """The words of a text, lower-cased, each between single spaces."""
    space = F.lit(" ")
    return F.regexp_replace(F.concat(space, ascii_lower(F.coalesce(text, F.lit(""))), space), NOT_WORD, " ")


def words_in(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places(words: Column, pattern: Column) -> Column:
    """Where a pattern matches: an array of (start, end, found), counted in words from 0."""
    def walk(between: Column, found: Column) -> Column:
        none = F.array().cast("array<struct<start:int,end:int,found:string>>")

        def step(done: Column, phrase: Column) -> Column:
            before = done.before + words_in(F.get(between, F.size(done.spans)))
            after = before + words_in(phrase)
            span = F.struct((before - 1).alias("start"), after.alias("end"), phrase.alias("found"))
            return F.struct(after.alias("before"), F.concat(done.spans, F.array(span)).alias("spans"))

        return F.aggregate(found, F.struct(F.lit(0).alias("before"), none.alias("spans")), step,
                           lambda done: done.spans)

    return bind(F.split(words, pattern, -1),
                lambda between: walk(between, F.regexp_extract_all(words, pattern, F.lit(0))))


def finds(words: Column) -> Column:
    """What the signature rules find, before overlaps are resolved, from left to right."""
    known = F.from_json(F.lit(json.dumps(rules())), RULE_TYPE)
    gated = F.filter(known, lambda rule: F.contains(words, rule.keyword))
    found = F.flatten(F.transform(gated, lambda rule: F.transform(
        places(words, rule.pattern),
        lambda at: F.struct(at.start.alias("start"), (-at.end).alias("back"), rule.priority.alias("priority"),
                            rule.label.alias("label"), rule.score.alias("score")))))
    return F.sort_array(found)


def resolve(found: Column) -> Column:
    """Drops finds inside others and, of two that overlap in part, the one of lower priority."""
    def step(kept: Column, new: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        return (F.when((F.size(kept) == 0) | (new.start >= -last.back), F.concat(kept, F.array(new)))
                .when((new.back < last.back) & (new.priority < last.priority),
                      F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(new)))
                .otherwise(kept))

    none = F.array().cast("array<struct<start:int,back:int,priority:int,label:string,score:double>>")
    return F.aggregate(found, none, step)


def scan(text: Column) -> Column:
    """All license notes of a text as one struct: ``n_words``, ``base`` (places of the base
    phrases) and ``spans`` (what the rules found: start and end word, label, score)."""
    base_pattern = F.lit(rf"(?<= )(?:{'|'.join(BASE_PHRASES)})(?= )")
    no_base = F.array().cast("array<struct<start:int,end:int,found:string>>")
    no_spans = F.array().cast("array<struct<start:int,end:int,label:string,score:double>>")

    def look(words: Column) -> Column:
        hinted = F.rlike(words, F.lit(short_hint()))
        for hint in hints():
            hinted = hinted | F.contains(words, F.lit(hint))
        spans = F.transform(resolve(finds(words)), lambda s: F.struct(
            s.start.alias("start"), (-s.back).alias("end"), s.label.alias("label"), s.score.alias("score")))
        return F.struct(
            (words_in(words) - 1).cast("long").alias("n_words"),
            F.when(hinted, places(words, base_pattern)).otherwise(no_base).alias("base"),
            F.when(hinted, spans).otherwise(no_spans).alias("spans"))

    return bind(normal_words(text), look)


def listed(labels: Column) -> Column:
    """Distinct labels in order, joined by commas."""
    return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))


def licenses_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document, with the places of the base phrases."""
    names = F.create_map(*[F.lit(x) for pair in BASE_PHRASES.items() for x in pair])
    found = read_table(spark, base_dir, "documents").select("doc_id", scan(F.col("text")).alias("scan"))
    labelled = found.withColumn("own", F.transform("scan.base", lambda at: F.element_at(names, at.found)))
    starts = F.transform("scan.base", lambda at: at.start.cast("long"))
    scores = F.concat(F.transform("scan.spans", lambda s: s.score),
                      F.transform("own", lambda _: F.lit(BASE_SCORE)), F.array(F.lit(0.0)))
    return labelled.select(
        "doc_id", "scan.n_words", F.size("own").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(F.col("own")).alias("base_labels"),
        listed(F.concat("own", F.transform("scan.spans", lambda s: s.label))).alias("labels"),
        F.array_max(scores).alias("score"), F.col("scan.spans").alias("spans"))
