"""Licence notices and licence texts inside documents, by similarity to templates.

A text is a sequence of pairs of neighbouring lower-case words. For every template, runs of words in
which the template's pairs are dense are cut out of the document, whatever lines or sentences
they cross, and compared to the template by the Dice coefficient of their sets of word pairs.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Licence names as notices write them, by SPDX identifier.
NAMES = {
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "AGPL-3.0"],
    "Apache-1.1": ["the Apache License, Version 1.1", "the Apache Software License, Version 1.1"],
    "Apache-2.0": ["the Apache License, Version 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the New BSD License"],
    "CC-BY-3.0": ["CC BY 3.0", "a Creative Commons Attribution 3.0 Unported License"],
    "CC-BY-4.0": ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0",
                     "a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": [
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": [
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0",
                     "a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-3.0": ["CC BY-SA 3.0", "a Creative Commons Attribution-ShareAlike 3.0 Unported License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0",
                     "a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "GPL-1.0": ["the GNU General Public License, version 1", "GPL-1.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "GPL-2.0"],
    "GPL-3.0": ["the GNU General Public License, version 3", "GPL-3.0"],
    "ISC": ["the ISC License"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2", "LGPL-2.0"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "LGPL-2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "MIT": ["the MIT License"],
    "MPL-1.1": ["the Mozilla Public License, version 1.1", "MPL-1.1"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "MPL-2.0"],
}
# How notices introduce the name. The first finds them all, whatever comes before "under"; the
# others tell whether a document is nothing but a notice.
PHRASES = ["under {}", "Licensed under {}", "Released under {}", "This work is licensed under {}",
           "This software is released under {}"]
TAGS = ["License: {}", "SPDX-License-Identifier: {}"]
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files (the \"Software\"), to deal in the Software "
    "without restriction, including without limitation the rights to use, copy, modify, merge, "
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
    "to whom the Software is furnished to do so, subject to the following conditions:")
ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted, provided that the above copyright notice and this permission "
    "notice appear in all copies.")
BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: 1. Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. ")
BSD_THIRD = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written "
    "permission. ")
BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS "
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF "
    "SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
    "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, "
    "EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} as published by the Free Software Foundation, either version {} of the License, "
    "or (at your option) any later version.")
# Opening grants of licence texts.
TEXTS = {
    "MIT": MIT_GRANT,
    "ISC": ISC_GRANT,
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not "
                  "use this file except in compliance with the License. You may obtain a copy of "
                  "the License at http://www.apache.org/licenses/LICENSE-2.0",
    "All-Rights-Reserved": "All rights reserved.",
}
# Whole licence texts and standard file headers. The full texts of Apache, GPL, AGPL and MPL hold their
# own file header, those of LGPL and Creative Commons the sentence or title given here.
LONG_TEXTS = [
    ("MIT", MIT_GRANT + " The above copyright notice and this permission notice shall be included "
     "in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", "
     "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
     "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO "
     "EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER "
     "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
     "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", ISC_GRANT + " THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES "
     "WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND "
     "FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
     "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
     "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
     "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("BSD-2-Clause", BSD_START + BSD_END),
    ("BSD-3-Clause", BSD_START + BSD_THIRD + BSD_END),
    ("GPL-1.0", GNU_HEADER.format("General Public License", 1)),
    ("GPL-2.0", GNU_HEADER.format("General Public License", 2)),
    ("GPL-3.0", GNU_HEADER.format("General Public License", 3)),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", 3)),
    ("LGPL-2.0", GNU_HEADER.format("Library General Public License", 2)),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", 3)),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and "
     "conditions of version 3 of the GNU General Public License, supplemented by the additional "
     "permissions listed below."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. "
     "2.0. If a copy of the MPL was not distributed with this file, You can obtain one at "
     "http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
]


def default_templates() -> list[tuple[str, str]]:
    """Licence identifier and template text: notices with each name, tags, and the texts."""
    notices = [(licence, phrase.format(name)) for licence, names in NAMES.items()
               for name in names for phrase in PHRASES]
    tags = [(licence, tag.format(licence)) for licence in NAMES for tag in TAGS]
    return notices + tags + list(TEXTS.items()) + LONG_TEXTS


# Long words that say little about whether a text has a licence.
COMMON = {"under", "other", "above", "without", "whether", "following"}


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def word_pairs(found: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words; a single word is one pair."""
    def pairs(w: Column) -> Column:
        # A single word is paired with nothing.
        return F.zip_with(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(1))),
                          F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(1))),
                          lambda a, b: F.xxhash64(a, b))
    # Binding the words to a lambda variable computes them once.
    return F.transform(F.array(found), lambda w: F.array_distinct(pairs(w)))[0]


def anchors(templates: list[tuple[str, str]], min_dice: float) -> list[tuple[str, ...]]:
    """Words and pairs of words of which every text that matches a template has at least one.

    A match shares at least ``min_dice / (2 - min_dice)`` of the template's word pairs. Its long
    words, then its longest pairs, are taken until the pairs left are too few for that. Words
    that most texts hold are left to the pairs.
    """
    chosen: set[tuple[str, ...]] = set()
    for _, text in templates:
        found = re.findall(r"[^\W_]+", text.lower())
        left = set(zip(found, found[1:] or [""]))
        needed = len(left) * min_dice / (2 - min_dice) - 1e-9
        long_words = sorted({w for w in found if len(w) > 4 and w not in COMMON},
                            key=lambda w: ((w,) not in chosen, -len(w), w))
        for word in long_words:
            if len(left) >= needed:
                chosen.add((word,))
                left = {pair for pair in left if word not in pair}
        for pair in sorted(left, key=lambda p: (-len("".join(p)), p)):
            if len(left) >= needed:
                chosen.add(tuple(w for w in pair if w))
                left = left - {pair}
    return sorted(chosen)


def has_anchor(text: Column, found: list[tuple[str, ...]]) -> Column:
    """Whether the text holds all words of any anchor. The lower-case text is made once."""
    def test(t: Column) -> Column:
        return reduce(Column.__or__, [reduce(Column.__and__, [t.contains(w) for w in words])
                                      for words in found], F.lit(False))
    return F.exists(F.array(F.lower(text)), test)


def telling_pair(licence: str, template: str) -> tuple[str, str] | None:
    """The neighbouring words by which a template tells its licence from those without a template.

    That is its version's numbers (``2 0``) or the word before the first one (``version 2``), and for
    licences without versions their name with the word after or before it (``mit license``). None
    for texts that state neither.
    """
    found = re.findall(r"[^\W_]+", template.lower())
    pairs = list(zip(found, found[1:]))
    version = re.search(r"-(\d+)\.(\d+)$", licence)
    if version:
        return next((p for p in (version.groups(), ("version", version[1])) if p in pairs), None)
    name = licence.lower().split("-")[0]
    return next((p for side in (0, 1) for p in pairs if p[side] == name), None)


def template_index(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """The word pairs of every template of two or more words, and the hash of its telling pair."""
    known = spark.createDataFrame(
        [(i, *t, telling_pair(*t)) for i, t in enumerate(templates)],
        "template_no int, licence string, template string, telling struct<a:string,b:string>")
    known = known.filter(F.size(words(F.col("template"))) > 1).select(
        "template_no", "licence", word_pairs(words(F.col("template"))).alias("known"),
        F.when(F.col("telling").isNotNull(), F.xxhash64("telling.a", "telling.b")).alias("telling"))
    return known.select("template_no", "licence", "telling", F.size("known").alias("n_known"),
                        F.explode("known").alias("pair"))


def placed_pairs(text: Column) -> Column:
    """Hashes of all pairs of neighbouring words in text order, each with the lines of its two
    words: ``pair, line, last``."""
    lines = F.transform(F.split(text, "\n"), lambda line, no: F.transform(
        F.filter(words(line), lambda w: w != ""), lambda w: F.struct(w.alias("w"), no.alias("no"))))

    def pairs(w: Column) -> Column:
        n = F.greatest(F.size(w) - 1, F.lit(0))
        return F.zip_with(F.slice(w, 1, n), F.slice(w, 2, n), lambda a, b: F.struct(
            F.xxhash64(a["w"], b["w"]).alias("pair"), a["no"].alias("line"), b["no"].alias("last")))
    return F.transform(F.array(F.flatten(lines)), pairs)[0]


def dense_runs(hits: Column, n_known: Column, min_dice: float) -> Column:
    """Cut the places of a template's pairs in a text into runs: ``head, first, end``.

    A run of ``n`` pairs with ``h`` of the template's reaches ``min_dice`` if ``2 * h - min_dice *
    n`` is at least ``min_dice * n_known``. So each hit adds ``2 - min_dice`` to a running sum and
    every other pair takes ``min_dice`` off. A run ends at its highest sum. A new one starts where
    the sum is used up, where it has fallen by more than any match allows, or where a complete
    run's first pair comes again.
    """
    gain, enough = F.lit(2 - min_dice), min_dice * n_known - 1e-9
    fall = (2 - 2 * min_dice) * n_known + 1e-9

    def state(done: Column, head: Column, first: Column, end: Column, at: Column, total: Column,
              peak: Column) -> Column:
        return F.struct(done.alias("done"), head.alias("head"), first.alias("first"),
                        end.alias("end"), at.alias("at"), total.alias("total"), peak.alias("peak"))

    def closed(s: Column) -> Column:
        run = F.array(F.struct(s["first"].alias("first"), s["end"].alias("end")))
        return F.when(s["peak"] >= enough, F.concat(s["done"], run)).otherwise(s["done"])

    def step(s: Column, hit: Column) -> Column:
        left = s["total"] - min_dice * (hit["at"] - s["at"] - 1)
        cut = ((left <= 0) | (s["peak"] - left > fall)
               | ((s["peak"] >= enough) & (hit["pair"] == s["head"])))
        total = left + gain
        higher = total >= s["peak"]
        return F.when(cut, state(closed(s), hit["pair"], hit["at"], hit["at"], hit["at"], gain, gain)
                      ).otherwise(state(s["done"], s["head"], s["first"],
                                        F.when(higher, hit["at"]).otherwise(s["end"]), hit["at"],
                                        total, F.greatest(total, s["peak"])))

    none = F.array().cast("array<struct<first:int,end:int>>")
    zero = F.lit(0.0)
    start = state(none, F.lit(0).cast("long"), F.lit(0), F.lit(0), F.lit(-1), zero, zero)
    return F.aggregate(hits, start, step, closed)


def scan_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None,
                  min_dice: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The licence notices and texts in every document, wherever they start and end.

    Returns ``doc_id, line_no, licence, dice`` with one row per match of at least ``min_dice``.
    ``line_no`` is the line of the match's first word, from 0. A document of several lines that
    reaches ``min_dice`` as a whole has a row with -1, in place of that of a match across lines. Of
    matches that overlap, the best one counts, then the longest, then the first licence in sort
    order. A template that states a version or name matches only where that stands too, so licences and
    versions without a template are not taken for others.
    Null and empty texts match nothing; repeated rows give repeated matches. Word pairs that occur
    in no template are dropped where they are read.
    """
    templates = default_templates() if templates is None else templates
    index = template_index(docs.sparkSession, templates)
    text = F.col("text")
    rows = docs.select(F.monotonically_increasing_id().alias("row_no"),
                       F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pairs = rows.filter(has_anchor(text, anchors(templates, min_dice))).select(
        "row_no", "doc_id", text.contains("\n").alias("many_lines"),
        F.explode(F.array(placed_pairs(text))).alias("pairs"))
    hits = (pairs.select("row_no", "doc_id", "many_lines", F.size("pairs").alias("n_pairs"),
                         F.posexplode("pairs").alias("at", "found"))
            .select("row_no", "doc_id", "many_lines", "n_pairs", "at", "found.*")
            .join(F.broadcast(index), "pair")
            .groupBy("row_no", "doc_id", "many_lines", "n_pairs", "template_no", "licence",
                     "telling", "n_known")
            .agg(F.sort_array(F.collect_list(F.struct("at", "pair", "line", "last"))).alias("hits")))
    enough = F.col("n_known") * min_dice / (2 - min_dice) - 1e-9
    hits = hits.filter(F.size("hits") >= enough).filter(
        F.size(F.array_distinct("hits.pair")) >= enough)
    runs = hits.withColumn("run", F.explode(dense_runs(F.col("hits"), F.col("n_known"), min_dice)))
    inside = F.filter("hits", lambda h: h["at"].between(F.col("run.first"), F.col("run.end")))
    runs = runs.withColumn("hits", inside).filter(
        F.col("telling").isNull() | F.array_contains("hits.pair", F.col("telling")))
    runs = runs.withColumn("shared", F.size(F.array_distinct("hits.pair")))

    def dice(size: Column) -> Column:
        # A pair of the template that comes again counts once.
        return 2 * F.col("shared") / (size - F.size("hits") + F.col("shared") + F.col("n_known"))

    line, last = F.col("hits")[0]["line"], F.element_at("hits", -1)["last"]
    whole = F.col("many_lines") & (dice(F.col("n_pairs")) >= min_dice)
    places = F.when(whole & (last > line), F.array(F.lit(-1))).when(
        whole, F.array(line, F.lit(-1))).otherwise(F.array(line))
    matches = runs.withColumn("dice", dice(F.col("run.end") - F.col("run.first") + 1)).filter(
        F.col("dice") >= min_dice).select("row_no", "doc_id", F.struct(
            (-F.col("dice")).alias("rank"), (-F.col("shared")).alias("length"), "licence",
            F.col("run.first").alias("first"), F.col("run.end").alias("end"),
            places.alias("places")).alias("match"))
    ranked = matches.groupBy("row_no", "doc_id").agg(
        F.sort_array(F.collect_list("match")).alias("found"))

    def add(chosen: Column, m: Column) -> Column:
        taken = F.exists(chosen, lambda c: (m["first"] <= c["end"]) & (c["first"] <= m["end"]))
        return F.when(taken, chosen).otherwise(F.concat(chosen, F.array(m)))

    chosen = F.aggregate("found", F.slice("found", 1, 1), add)
    return ranked.select("doc_id", F.explode(chosen).alias("m")).select(
        "doc_id", F.explode("m.places").alias("line_no"), "m.licence", (-F.col("m.rank")).alias("dice"))
