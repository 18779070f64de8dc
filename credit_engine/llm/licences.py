"""Licence texts and notices found by word bigrams, in DataFrame functions only.

Lines, paragraphs and all word windows of a template's length are compared with
licence templates by the Dice coefficient of their word bigrams.  A coefficient
bounds how many bigrams of a template must be present, so most documents are
ruled out by the template's longest bigrams.
"""

from __future__ import annotations

from math import ceil
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Licence and the wording of its notice or file header.  Full texts lie in ``licence_texts``.
NOTICES = [
    ("MIT", "Released under the MIT license."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS,"
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    *(
        (
            f"{short}-{version}",
            f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation; either version {number}"
            " of the License, or (at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied"
            f" warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.",
        )
        for short, version, number, name in (
            ("GPL", "2.0", "2", "General Public License"), ("GPL", "3.0", "3", "General Public License"),
            ("LGPL", "2.1", "2.1", "Lesser General Public License"), ("LGPL", "3.0", "3", "Lesser General Public License"),
        )
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
]
_HIT = "struct<start: int, end: int, weight: double, dice: double, licence: string>"
_KNOWN = "struct<licence: string, length: int, least: int, bigrams: array<bigint>, buckets: array<array<bigint>>>"


def all_templates() -> list[tuple[str, str]]:
    """Notices, file headers and full licence texts."""
    return NOTICES + [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _words(text: Column, marks: str = "") -> Column:
    return F.filter(F.split(F.lower(text), rf"[^\p{{L}}\p{{N}}{marks}]+"), lambda w: w != "")


def _pairs(words: Column, join) -> Column:
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: join(w, F.get(words, i + 1)))


def _prepare(spark: SparkSession, templates: list[tuple[str, str]], dice: float) -> tuple[DataFrame, list[int]]:
    """All templates as one row, and bigrams of which any similar passage has at least one."""
    words = spark.createDataFrame(templates, "licence string, wording string").select("licence", _words(F.col("wording")).alias("w"))
    rows = words.select("licence", _pairs(F.col("w"), lambda a, b: F.struct(F.length(F.concat(a, b)).alias("size"), F.xxhash64(a, b).alias("h"))).alias("pairs")).collect()
    known, rare = [], set()
    for licence, pairs in rows:
        sizes = {p.h: p.size for p in pairs}
        if sizes:
            least = max(ceil(len(sizes) * dice / (2 - dice) - 1e-9), 1)
            rare.update(sorted(sizes, key=lambda h: (-sizes[h], h))[: len(sizes) - least + 1])
            buckets = [[] for _ in sizes]
            for h in sizes:
                buckets[h % len(sizes)].append(h)
            known.append((licence, len(pairs), least, list(sizes), buckets))
    return spark.createDataFrame([(known,)], f"known array<{_KNOWN}>"), sorted(rare)


def _spans(text: Column) -> Column:
    """First word and end of every line and paragraph with two words or more."""
    marked = F.regexp_replace(F.translate(text, "\x01\x02", "  "), r"\n[\x20\t\r]*(?=\n)", " \x02 ")
    marks = lambda words: F.filter(F.transform(words, lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda x: x["w"].isin("\x01", "\x02"))

    def between(places: Column) -> Column:
        return F.transform(places, lambda a, k: F.struct(a.alias("start"), F.get(places, k + 1).alias("end")))

    def both(words: Column) -> Column:
        places = F.transform(marks(words), lambda m, k: F.struct(m["w"].alias("w"), (m["i"] - k).alias("at")))
        return _let(places, lambda p: F.concat(*(
            _let(F.concat(F.array(F.lit(0)), F.transform(x, lambda m: m["at"]), F.array(F.size(words) - F.size(p))), between) for x in (p, F.filter(p, lambda m: m["w"] == "\x02"))
        )))

    return F.array_distinct(F.filter(_let(_words(F.replace(marked, F.lit("\n"), F.lit(" \x01 ")), r"\x01\x02"), both), lambda s: s["end"] > s["start"] + 1))


def _hit(start: Column, end: Column, both: Column, n: Column, known: Column) -> Column:
    dice = 2.0 * both / (n + F.size(known["bigrams"]))
    return F.struct(start.alias("start"), end.alias("end"), (both * dice).alias("weight"), dice.alias("dice"), known["licence"].alias("licence")).cast(_HIT)


def _similar_spans(found: Column, spans: Column, known: Column, dice: float) -> Column:
    def compare(s: Column) -> Column:
        return _let(F.array_distinct(F.slice(found, s["start"] + 1, s["end"] - s["start"] - 1)), lambda x: _hit(s["start"], s["end"], F.size(F.array_intersect(x, known["bigrams"])), F.size(x), known))

    return F.filter(F.transform(F.filter(spans, lambda s: s["end"] - s["start"] > known["least"]), compare), lambda x: x["dice"] >= dice)


def _similar_windows(found: Column, known: Column, dice: float) -> Column:
    """The most similar of all overlapping windows with as many words as the template.

    A bigram counts in the windows that start after its previous occurrence and
    reach it.  Adding and removing it there gives the counts of every window in
    one pass.
    """
    length = known["length"]
    is_known = lambda h: F.array_contains(F.get(known["buckets"], F.pmod(h, F.size(known["buckets"])).cast("int")), h).cast("int")
    step = lambda s, n, m: F.struct(s.alias("s"), n.alias("n"), m.alias("m"))

    def steps(by_hash: Column) -> Column:
        def of(x: Column, k: Column) -> Column:
            last = F.get(by_hash, k - 1)
            first = F.greatest(x["i"] - length + 1, F.when(last["h"] == x["h"], last["i"] + 1).otherwise(0), F.lit(0))
            return _let(is_known(x["h"]), lambda m: F.array(step(first, F.lit(1), m), step(x["i"] + 1, F.lit(-1), -m)))

        return F.sort_array(F.flatten(F.transform(by_hash, of)))

    def add(a: Column, x: Column) -> Column:
        n, m = a["n"] + x["n"], a["m"] + x["m"]
        hit = _hit(x["s"], F.least(x["s"] + length, F.size(found)) + 1, m, n, known)
        again = (F.size(a["hits"]) > 0) & (x["s"] < a["first"] + length)
        similar = x["complete"] & (2.0 * m >= dice * (n + F.size(known["bigrams"])))
        hits = F.when(~similar, a["hits"]).when(~again, F.concat(a["hits"], F.array(hit))).when(hit["weight"] > F.try_element_at(a["hits"], F.lit(-1))["weight"], F.concat(F.slice(a["hits"], 1, F.size(a["hits"]) - 1), F.array(hit))).otherwise(a["hits"])
        return F.struct(n.alias("n"), m.alias("m"), F.when(similar & ~again, x["s"]).otherwise(a["first"]).alias("first"), hits.alias("hits"))

    by_hash = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    counted = _let(_let(by_hash, steps), lambda e: F.transform(e, lambda x, k: F.struct(x["s"].alias("s"), x["n"].alias("n"), x["m"].alias("m"), F.coalesce(F.get(e, k + 1)["s"] != x["s"], F.lit(True)).alias("complete"))))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("m"), F.lit(0).alias("first"), F.array().cast(f"array<{_HIT}>").alias("hits"))
    return F.aggregate(counted, start, add, lambda a: a["hits"])


def _places(hits: Column) -> Column:
    """The best of the hits that share most of their words, for every place in the text."""
    def add(done: Column, x: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        same = (x["start"] + x["end"] < 2 * last["end"]) | (last["start"] + last["end"] > 2 * x["start"])
        better = F.struct(x["weight"], x["licence"]) > F.struct(last["weight"], last["licence"])
        return F.when((F.size(done) == 0) | ~same, F.concat(done, F.array(x))).when(better, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(x))).otherwise(done)

    return F.aggregate(F.sort_array(hits), F.array().cast(f"array<{_HIT}>"), add)


def find_licences(docs: DataFrame, text: str = "text", key: str = "doc_id", templates: list[tuple[str, str]] | None = None, dice: float = 0.8) -> DataFrame:
    """``id, licence, dice, n_passages`` for each licence that a document names or contains.

    A passage names the licence of the template that explains most of it, if
    the coefficient is at least ``dice``; ties go to the last name.  Null and
    empty texts name nothing and have no row.  Rows with the same id count as
    one document.  An empty table gives an empty result.
    """
    known, rare = _prepare(docs.sparkSession, templates or all_templates(), dice)
    if not rare:
        rare = [0]
    rows = docs.select(docs[f"`{key}`"].alias("id"), docs[f"`{text}`"].alias("text")).where("text is not null")
    # A generated row is computed once, however often later steps and filters use its fields.
    rows = rows.select("id", "text", F.explode(F.array(_let(_words(F.col("text")), lambda w: _pairs(w, F.xxhash64)))).alias("found"))
    rows = rows.where(F.expr(f"exists(found, h -> h in ({', '.join(f'{h}L' for h in rare)}))"))
    rows = rows.select("id", "found", F.explode(F.array(_spans(F.col("text")))).alias("spans")).crossJoin(F.broadcast(known))
    found, spans = F.col("found"), F.col("spans")
    fitting = F.filter("known", lambda t: (F.size(found) >= t["least"]) & (F.size(F.array_intersect(t["bigrams"], found)) >= t["least"]))
    hits = F.flatten(F.transform(fitting, lambda t: F.concat(_similar_spans(found, spans, t, dice), _similar_windows(found, t, dice))))
    places = rows.select("id", F.explode(_places(hits)).alias("place"))
    return places.groupBy("id", F.col("place.licence").alias("licence")).agg(F.max("place.dice").alias("dice"), F.count("*").alias("n_passages"))
