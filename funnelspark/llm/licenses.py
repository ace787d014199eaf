"""License scans: patience alignment of texts with the wording of known licenses."""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from collections import Counter, defaultdict
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from funnelspark.llm.texts import map_texts

WORD = re.compile(r"\w+(?:[.-]\w+)*")

# Least share of a template's words that must be found, in order, and how many words
# (as a share of the template) may be inserted before a word is out of reach.
MIN_COVERAGE = 0.8
SLACK = 0.25


@dataclass(frozen=True)
class Template:
    """Wording of a license. A match must hold ``keys``, the words that tell it from similar ones,
    and none of ``others``, which stand in the wording of other licenses."""

    license: str
    text: str
    keys: tuple[str, ...] = ()
    others: tuple[str, ...] = ()


def gnu_notices(short: str, name: str, versions: tuple[str, ...], others: tuple[str, ...] = ()) -> tuple[Template, ...]:
    """Notices of one GNU license: this version only or also later ones, in a line or as its authors advise."""
    word, found = name.split()[0].lower(), []
    for version in versions:
        spdx, number = f"{short}-{version}", version.removesuffix(".0")
        line = f"licensed under the GNU {name}, version {number}"
        terms = f"redistribute it and/or modify it under the terms of the GNU {name}"
        published = "as published by the Free Software Foundation"
        only, later = (word, number), (word, number, "later")
        found += [Template(spdx, line, only, others), Template(f"{spdx}-or-later", f"{line} or later", later, others),
                  Template(spdx, f"{terms} version {number} {published}", (*only, "foundation"), others),
                  Template(f"{spdx}-or-later", f"you can {terms} {published}, either version {number} of the License, "
                                               "or (at your option) any later version", later, others)]
    return tuple(found)


BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
BSD_NAMES = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

# Notices as authors put them into texts and source files, by SPDX identifier.
TEMPLATES = (
    Template("MIT", "Released under the MIT License", ("mit",)),
    Template("MIT", """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    Template("ISC", """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    Template("BSD-2-Clause", BSD_CONDITIONS),
    Template("BSD-3-Clause", BSD_CONDITIONS + BSD_NAMES, ("endorse",)),
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache", "2.0")),
    *gnu_notices("GPL", "General Public License", ("2.0", "3.0"), ("lesser", "library", "affero")),
    *gnu_notices("LGPL", "Library General Public License", ("2.0",)),
    *gnu_notices("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    *gnu_notices("AGPL", "Affero General Public License", ("3.0",)),
    Template("EPL-1.0", """
This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0""",
             ("eclipse", "v1.0")),
    Template("EPL-2.0", """
This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0""",
             ("eclipse", "2.0")),
    Template("Unlicense", "This is free and unencumbered software released into the public domain", ("unencumbered",)),
    Template("Zlib", """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use
this software for any purpose, including commercial applications, and to alter it and redistribute it freely""",
             ("as-is", "alter", "freely")),
    Template("BSL-1.0", """
Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software
and accompanying documentation covered by this license""", ("organization", "accompanying")),
    Template("CC0-1.0", """
To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work""",
             ("waived", "neighboring")),
    Template("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla", "2.0")),
    Template("CC-BY-4.0", "Licensed under CC BY 4.0", ("cc", "by", "4.0")),
    Template("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0", ("by-sa", "4.0")),
    Template("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0", ("by-nc", "4.0")),
)
# Lines that name one license by its identifier; those of GNU licenses may say "only".
TAG = "SPDX-License-Identifier"
TEMPLATES += tuple(Template(name, f"{TAG}: {name}{ending}", (TAG.lower(), f"{name}{ending}".lower()))
                   for name in dict.fromkeys(t.license for t in TEMPLATES)
                   for ending in (("", "-only") if re.fullmatch(r"[AL]?GPL-[\d.]+", name) else ("",)))


def split_words(text: str) -> list[str]:
    return [w.lower() for w in WORD.findall(text)]


def _single(words: list[str], start: int, end: int) -> dict[str, int]:
    """Position of every word that occurs once between two positions."""
    part = words[start:end]
    counts = Counter(part)
    return {w: i for i, w in enumerate(part, start) if counts[w] == 1}


def longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given by first value, whose second values increase too."""
    tops, piles, before = [], [], []
    for i, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [value], [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(template: list[str], words: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, increasing on both sides.

    Words that occur once on each side are anchors if they keep their order. Each gap
    between anchors first loses the equal words next to them, then is aligned the same way.
    """
    pairs, gaps = [], [(0, len(template), 0, len(words))]
    while gaps:
        a, a_end, b, b_end = gaps.pop()
        once = _single(words, b, b_end)
        anchors = longest_increasing([(i, once[w]) for w, i in _single(template, a, a_end).items() if w in once])
        if not anchors:
            continue
        pairs += anchors
        for n, (i, j) in enumerate([*anchors, (a_end, b_end)]):
            while n > 0 and a < i and b < j and template[a] == words[b]:
                pairs.append((a, b))
                a, b = a + 1, b + 1
            next_a, next_b = i + 1, j + 1
            while n < len(anchors) and a < i and b < j and template[i - 1] == words[j - 1]:
                i, j = i - 1, j - 1
                pairs.append((i, j))
            if a < i and b < j:
                gaps.append((a, i, b, j))
            a, b = next_a, next_b
    return sorted(pairs)


class Scanner:
    """Finds the templates in texts.

    Only places around a template's rare words are aligned: its longest key, which each
    match holds, or else its longest words, one more than a match may lack.
    """

    def __init__(self, templates: tuple[Template, ...], min_coverage: float):
        self.templates = [(t, split_words(t.text)) for t in templates]
        self.needed = [ceil(min_coverage * len(words)) for _, words in self.templates]
        self.rare = defaultdict(list)
        for n, (template, words) in enumerate(self.templates):
            if template.keys:
                key = max(template.keys, key=len)
                places = [i for i, w in enumerate(words) if w == key]
            else:
                places = sorted(range(len(words)), key=lambda i: -len(words[i]))[:len(words) - self.needed[n] + 1]
            for i in places:
                self.rare[words[i]].append((n, i))

    def _matches(self, words: list[str]) -> list[tuple[int, float, str, int, int]]:
        """Aligned words, coverage, license, first and last word of every match, template by template."""
        found, free = [], Counter()
        for at in [i for i, w in enumerate(words) if w in self.rare]:
            for n, place in self.rare[words[at]]:
                template, wording = self.templates[n]
                if at < free[n]:
                    continue
                slack = ceil(SLACK * len(wording))
                start = max(free[n], at - place - slack)
                pairs = align(wording, words[start:at - place + len(wording) + slack])
                if len(pairs) >= self.needed[n] and {wording[i] for i, _ in pairs}.issuperset(template.keys):
                    first, last = start + pairs[0][1], start + pairs[-1][1]
                    if not set(template.others).isdisjoint(words[first:last + 1]):
                        continue
                    found.append((len(pairs), len(pairs) / len(wording), template.license, first, last))
                    free[n] = last + 1
        return found

    def find(self, text: str) -> list[dict]:
        """Matches by start; of overlapping ones that with most aligned words, then the highest coverage, stays."""
        kept, firsts = [], []                   # both by first word: only the neighbours can overlap
        for match in sorted(self._matches(split_words(text)), key=lambda m: (-m[0], -m[1], m[2], m[3])):
            at = bisect(firsts, match[3])
            if (not at or kept[at - 1][4] < match[3]) and (at == len(kept) or match[4] < firsts[at]):
                kept.insert(at, match)
                firsts.insert(at, match[3])
        if not kept:
            return []
        ends = {i for k in kept for i in k[3:]}
        spans = {i: m.span() for i, m in enumerate(WORD.finditer(text)) if i in ends}
        return [{"license": name, "start": spans[first][0], "end": spans[last][1], "coverage": coverage}
                for _, coverage, name, first, last in kept]


def scan_licenses(docs: DataFrame, keep: list[str], text: str = "text", templates: tuple[Template, ...] = TEMPLATES,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Add ``licenses``, the license notices in every whole text, to the columns ``keep``.

    A notice has its license, start and end in code points (the end exclusive) and the share
    of the template's words found. Case, punctuation and white space don't count. Notices are
    ordered by start and don't overlap; repeated ones are all listed. A null or empty text has none.
    """
    notice = StructType([StructField("license", StringType()), StructField("start", LongType()),
                         StructField("end", LongType()), StructField("coverage", DoubleType())])

    def prepare():
        scanner = Scanner(templates, min_coverage)
        return lambda texts: {"licenses": [scanner.find(t or "") for t in texts]}

    return map_texts(docs, keep, text, StructType([StructField("licenses", ArrayType(notice))]), prepare)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of license notices in every document, the licenses named, and where the notices stand."""
    found = scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])
    spans = F.transform("licenses", lambda n: F.concat_ws(":", n["license"], n["start"], n["end"]))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"),
                        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias("licenses"),
                        F.array_join(spans, ",").alias("spans"))
