"""Stages of the corpus pipeline, and all of them in a row."""

import random

import corpus_pipeline


def test_stages_keep_one_of_equal_documents(spark, texts):
    long = texts[5]
    near = long.replace(long.split()[200], "changed", 1)
    rows = [(5, near, "a"), (2, long, "b"), (2, long, "b"), (2, texts[6], "c"), (7, "", "d"), (7, "", "d"), (8, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    expected = [(2, long, "b"), (2, texts[6], "c"), (7, "", "d"), (7, "", "d"), (8, None, "e")]
    assert left.columns == docs.columns and sorted(map(tuple, left.collect()), key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, corpus_pipeline.cut_repeats(spark, left, "").collect()), key=str) == sorted(expected, key=str)


def test_stages_keep_documents_without_a_key(spark, texts):
    rows = [(None, texts[5]), (None, texts[6]), (4, texts[6]), (None, None), (None, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.cut_repeats(spark, corpus_pipeline.drop_near_duplicates(spark, docs, ""), "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([rows[0], *rows[2:]], key=str)


def test_secrets_are_hidden_and_lengths_follow(spark):
    rows = [(1, "x", 'a password = "hunter2hunter2" here', 9), (2, None, None, None), (3, "y", "nothing to hide", 15)]   # made up
    docs = spark.createDataFrame(rows, "doc_id long, clean string, text string, n_chars long")
    found = {r.doc_id: r for r in corpus_pipeline.hide_secrets(spark, docs, "").collect()}
    assert "hunter2" not in found[1].text and found[1].n_chars == len(found[1].text) and found[1].clean == "x"
    assert tuple(found[2]) == rows[1] and tuple(found[3]) == rows[2]


def test_a_whole_run_packs_what_the_stages_keep(spark, tmp_path):
    """Clean documents arrive whole; toxic ones and near copies don't."""
    pick = random.Random(4)

    def words(n):
        return " ".join("".join(pick.choices("abcdefghiklmnoprstu", k=pick.randint(2, 9))) for _ in range(n))

    insult = ["grobblix", "snarvelik", "vrottenak"]       # made-up words that stand for insults
    texts = [words(80) for _ in range(120)]
    toxic = [" ".join(w for pair in zip(words(40).split(), pick.choices(insult, k=40)) for w in pair) for _ in range(60)]
    near = texts[0].replace(texts[0].split()[3], "changed", 1)
    docs = [(i, t, "en", "s", len(t)) for i, t in enumerate([*texts, *toxic, near])]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 120)) for i in range(180)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(120))
