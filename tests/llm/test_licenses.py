"""License scans against planted notices and a plain longest common subsequence."""

import random

from funnelspark.llm import licenses
from funnelspark.llm.licenses import TEMPLATES, Scanner, align, split_words


def common_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_alignment_pairs_equal_words_in_order():
    pick = random.Random(3)
    for _ in range(300):
        a, b = (pick.choices("abcdefghijkl", k=pick.randint(0, 15)) for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        assert len(pairs) <= common_length(a, b)
    words = split_words(TEMPLATES[1].text)
    assert align(words, words) == [(i, i) for i in range(len(words))]


def test_every_template_is_found_with_small_changes(texts):
    scanner = Scanner(TEMPLATES, licenses.MIN_COVERAGE)
    filler = texts[5]
    for template in TEMPLATES:
        for wording in (template.text, template.text.upper(), template.text.replace(" ", "\n * ")):
            text = f"{filler}. {wording}. {filler}"
            (notice,) = scanner.find(text)
            assert notice["license"] == template.license and notice["coverage"] == 1
            assert split_words(text[notice["start"]:notice["end"]]) == split_words(wording)
        words = template.text.split()
        if len(words) > 20:
            words[12] = "changed"
            words.insert(15, "added")
            (notice,) = scanner.find(" ".join(words))
            assert notice["license"] == template.license and notice["coverage"] < 1


def test_similar_wording_of_other_licenses_is_left_alone():
    scanner = Scanner(TEMPLATES, licenses.MIN_COVERAGE)
    for text in ("Released under the Example License.", "Licensed under the Apache License, Version 1.1.",
                 "Licensed under CC BY-ND 4.0", "She studied under the best at MIT and has a driving license."):
        assert scanner.find(text) == []


def test_versions_and_relatives_are_told_apart():
    """Headers as authors write them, with the words around them."""
    scanner = Scanner(TEMPLATES, licenses.MIN_COVERAGE)
    header = ("This {what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as "
              "published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
    only = "You can redistribute it and/or modify it under the terms of the GNU {name} version {version} as published by the Free Software Foundation."
    for name, version, spdx in (("General Public License", "2", "GPL-2.0"), ("General Public License", "3", "GPL-3.0"),
                                ("Library General Public License", "2", "LGPL-2.0"), ("Lesser General Public License", "2.1", "LGPL-2.1"),
                                ("Lesser General Public License", "3", "LGPL-3.0"), ("Affero General Public License", "3", "AGPL-3.0")):
        for text, ending in ((header, "-or-later"), (only, ""), ("Licensed under the GNU {name}, version {version}.", ""),
                             ("It is licensed under the GNU {name}, version {version} or later.", "-or-later")):
            found = scanner.find(text.format(what="library", name=name, version=version))
            assert [n["license"] for n in found] == [spdx + ending]
    for line, name in (("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0"), ("SPDX-License-Identifier: MIT", "MIT"),
                       ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"), ("SPDX-License-Identifier: LGPL-3.0-or-later", "LGPL-3.0-or-later")):
        assert [n["license"] for n in scanner.find(f"words before\n{line}\nand after")] == [name]
    assert scanner.find("SPDX-License-Identifier: Example-1.0") == []


def test_many_notices_in_one_text():
    text = "Released under the MIT License. Licensed under CC BY 4.0. " * 4_000
    assert [n["license"] for n in Scanner(TEMPLATES, licenses.MIN_COVERAGE).find(text)] == ["MIT", "CC-BY-4.0"] * 4_000


def test_scan_of_odd_rows(spark, texts):
    notice = "Released under the MIT License. "
    rows = [(i, t, "x") for i, t in enumerate([*texts, notice * 50, notice + "Licensed under CC BY-NC 4.0", notice])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string")
    found = {r.doc_id: [n.license for n in r.licenses] for r in licenses.scan_licenses(docs, ["doc_id"]).collect()}
    assert found == {**{i: [] for i in range(len(texts))}, len(texts): ["MIT"] * 50,
                     len(texts) + 1: ["MIT", "CC-BY-NC-4.0"], len(texts) + 2: ["MIT"]}
    assert licenses.scan_licenses(docs.where("false"), ["doc_id"]).count() == 0
