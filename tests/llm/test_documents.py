"""Fill-in-the-middle texts, languages and manifests against plain computations."""

import hashlib
import random
import zlib

import numpy as np
import pytest

from funnelspark.llm import languages, manifest, middle_filling


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """A documents table with odd texts, null columns, repeated rows and a group of 300."""
    path = tmp_path_factory.mktemp("documents")
    extra = ["with <P> inside", "AB", "Ångström", "日本語 " * 3_000 + "plain words " * 4_000 + "é"]
    rows = [(i, t, None if i % 7 == 0 else "de", f"s{i % 3}" if i % 5 else None, None if t is None else len(t))
            for i, t in enumerate([*texts, *extra])]
    rows += [(1_000 + i, f"Text {i}", "en", "large", 7) for i in range(300)]
    rows += [(5_000, "alone", "en", "Ünique", 5), *rows[3:5], rows[3]]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{path}/none/documents.parquet")
    return str(path), rows


def test_rank_index_finds_every_offset():
    pick = np.random.default_rng(3)
    for steps in (np.ones(5_000, int), pick.integers(1, 5, 5_000), np.repeat(pick.integers(1, 5, 40), 500),
                  np.where(pick.random(3_000) < 0.01, 900, 1), np.zeros(0, int)):
        offsets = np.append(0, np.cumsum(steps))
        index = middle_filling.RankIndex(offsets)
        assert (index.find(np.arange(len(offsets))) == offsets).all()
    assert len(middle_filling.RankIndex(np.arange(100_000)).starts) == 1


def plain_middle(doc_id, text):
    text = text or ""
    digest = sha(f"1:{doc_id}")
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, sha(text), sha(text)
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    form = "spm" if h[3] % 100 < 20 else "psm"
    out = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(text), form, a, b - a, sha(out), sha(text)


def test_middles_match_plain_cuts(spark, folder):
    path, rows = folder
    found = sorted(tuple(r) for r in middle_filling.document_middles(spark, path).collect())
    assert found == sorted((i, *plain_middle(i, t)) for i, t, *_ in rows)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    assert middle_filling.document_middles(spark, f"{path}/none").count() == 0


def test_middles_keep_columns_and_take_null_keys(spark):
    docs = spark.createDataFrame([(None, "some text", "x"), (None, None, "y")], "doc_id long, text string, form string")
    found = middle_filling.fill_in_middle(docs, ["doc_id", "text", "form"])
    assert found.columns.count("form") == 1
    for row in found.withColumn("back", middle_filling.original_text(found.output, found.form)).collect():
        assert row.back == (row.text or "")


def plain_manifest(rows):
    def fields(i, text, lang, source, n):
        return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text))

    def climb(nodes):
        """The root and, for every node, the digests before and after it on each level."""
        paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
        while len(nodes) > 1:
            above, groups = [], []
            for start in range(0, len(nodes), 16):
                run = nodes[start:start + 16]
                for j in range(len(run)):
                    for leaf in members[start + j]:
                        paths[leaf].append(("".join(run[:j]), "".join(run[j + 1:])))
                above.append(sha("".join(run)))
                groups.append(sum(members[start:start + 16], []))
            nodes, members = above, groups
        return nodes[0], paths

    groups = {}
    for row in rows:
        groups.setdefault(row[3], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        groups[source].sort(key=lambda r: (r[0], sha(fields(*r))))
        trees[source] = climb([sha(fields(*r)) for r in groups[source]])
    root, tops = climb([trees[s][0] for s in order])
    for source, top in zip(order, tops):
        for row, path in zip(groups[source], trees[source][1]):
            proof, text = path + top, row[1]
            if text and zlib.crc32(str(row[0]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            folded = sha(fields(row[0], text, *row[2:]))
            for before, after in proof:
                folded = sha(before + folded + after)
            yield (row[0], sha(fields(*row)), trees[source][0], root, sha("".join(b + a for b, a in proof)), folded, folded == root)


def test_manifest_matches_plain_trees(spark, folder):
    path, rows = folder
    found = sorted(tuple(r) for r in manifest.document_manifest(spark, path).collect())
    assert found == sorted(plain_manifest(rows))
    assert {r[-1] for r in found} == {True, False}
    assert manifest.document_manifest(spark, f"{path}/none").count() == 0


def test_manifest_of_one_row_is_its_leaf(spark):
    row = spark.createDataFrame([(None, None, "d")], "id long, part string, digest string")
    found = manifest.merkle_manifest(row, "id", "part", "digest").first()
    assert (found.leaf, found.subroot, found.root, found.proof) == ("d", "d", "d", [])


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, f"{data_root}/sf0.01").join(docs, "doc_id").where("held_out").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.97
    assert found.score.between(0, 1).all()
    sure = found[found.accepted]
    assert (sure.lang_pred == sure.lang).mean() > 0.99


def test_languages_of_odd_texts(spark):
    pick = random.Random(1)
    words = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["wszystko", "zawsze", "dobrze"]}
    rows = [(" ".join(pick.choices(words[name], k=40)), name) for name in ("aa", "aa", "bb") for _ in range(20)]
    known = spark.createDataFrame([*rows, (None, "aa"), ("no language", None)], "text string, lang string")
    model = languages.fit_languages(known)
    assert list(model.dictionaries) == ["aa", "bb"]
    odd = spark.createDataFrame([(None,), ("",), ("12 + 3",), ("zawsze dobrze wszystko zawsze " * 9,),
                                 ("q",), ("dolor ipsum lorem " * 200_000,)], "text string").coalesce(1)
    found = languages.identify_languages(odd, model, []).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "bb", "aa", "aa"]
    assert [r.accepted for r in found] == [False, False, False, True, False, True]
    empty = languages.fit_languages(known.where("false"))
    assert {r.lang_pred for r in languages.identify_languages(known, empty, []).collect()} == {"und"}
