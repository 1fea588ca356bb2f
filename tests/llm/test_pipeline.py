"""Steps of the corpus pipeline on small tables.  All texts are made up for the test."""

import os
import random
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "sta", "ti") for b in ("ba", "den", "for", "gus", "li", "pe", "")]
COLUMNS = "doc_id long, text string, lang string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(k, t, lang, len(t or "")) for k, t, lang in rows], COLUMNS)


def test_repeated_passages_of_over_50_words_are_cut(spark):
    rng = random.Random(1)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    letters, passage, short = " ".join(rng.choices("abcdefgh", k=51)), prose(51), prose(40)
    rows = [(3 * i + k, f"{prose(90)} <{k}{i} {shared} {i}{k}> {prose(90)}", "xx")
            for k, shared in enumerate((letters, passage, short)) for i in range(2)]
    out = {r.doc_id: r for r in corpus_pipeline.without_long_repeats(spark, documents(spark, rows), "").collect()}
    for (key, text, _), shared in zip(rows, [letters, letters, passage, passage, short, short]):
        assert out[key].text == (text if shared == short else text.replace(f"{shared} ", ""))
        assert out[key].n_chars == len(out[key].text)


def test_language_stage_drops_what_the_network_cannot_tell(spark):
    rng = random.Random(4)
    tongues = {"aa": ["the", "and", "with", "thing"], "bb": ["dër", "ünd", "schön", "nicht"], "cc": ["qué", "niño", "para", "los"]}
    rows = [(k, " ".join(rng.choices(tongues[name], k=80)), name) for k, name in enumerate(list(tongues) * 60)]
    # a third of the text in each language
    mixed = "".join(" ".join(rng.choices(words, k=400))[:1024].ljust(1024) for words in tongues.values())
    rows += [(1000, mixed, None), (1001, "12 %%", None), (1002, None, None)]
    kept = corpus_pipeline.known_language(spark, documents(spark, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(180))


def test_language_stage_keeps_texts_when_no_label_is_known(spark):
    rows = [(1, "some words", None), (2, "12 %%", "aa"), (3, None, "aa"), (4, "été", None)]
    kept = corpus_pipeline.known_language(spark, documents(spark, rows), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(7)
    one, two, three, other = (" ".join(rng.choices(WORDS, k=200)) for _ in range(4))
    rows = [(None, one + " a"), (None, one + " b"), (5, one), (7, two), (7, two + " c"), (7, other), (8, two), (8, two),
            (None, three), (None, three + " d"), (9, None), (9, None), (None, None), (10, "")]
    kept = corpus_pipeline.one_of_each_group(spark, documents(spark, [(k, t, "xx") for k, t in rows]), "").collect()
    texts = sorted(((r.doc_id, r.text) for r in kept), key=str)
    assert len(texts) == 7
    assert [(k, t) for k, t in texts if t and t.startswith(one)] == [(5, one)]
    assert [k for k, t in texts if t and t.startswith(two)] == [7]
    assert [k for k, t in texts if t and t.startswith(three)] == [None]
    assert {(7, other), (9, None), (None, None), (10, "")} <= set(texts)


def test_short_passages_side_by_side_stay(spark):
    rng = random.Random(2)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    one, two = prose(30), prose(30)
    rows = [(1, f"{prose(90)} {one} {two} {prose(90)}", "xx"), (2, f"{prose(60)} {one} {prose(60)}", "xx"), (3, f"{prose(60)} {two} {prose(60)}", "xx")]
    out = {r.doc_id: r.text for r in corpus_pipeline.without_long_repeats(spark, documents(spark, rows), "").collect()}
    assert out == {k: t for k, t, _ in rows}


def odd_documents(spark):
    """Null, empty, blank and repeated rows, and a column with a name that a step uses itself."""
    words = " ".join(random.Random(3).choices(WORDS, k=120))
    rows = [(1, words, "xx"), (1, words, "xx"), (2, words + " more", None), (None, words, "xx"), (None, None, None), (3, None, "xx"), (4, "", "xx"),
            (5, " \n ", "xx"), (6, "= " * 3000, "xx"), (7, "only this one " * 3, "xx")]
    return documents(spark, rows).withColumn("row_key", F.lit("kept")).withColumn("body", F.lit(1))


def test_every_stage_takes_odd_rows_and_none(spark, sf001):
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, sf001)
            if name != "packing":
                assert out.columns == docs.columns, name
                assert all(r.row_key == "kept" and r.body == 1 for r in out.collect()), name
            elif docs.isEmpty():
                assert out.count() == 0
            else:
                assert out.select("doc_id").distinct().count() == 8


def test_leak_stage_drops_only_documents_with_an_item(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    rows = [(1, f"Before. {item} After.", "xx"), (2, " ".join(random.Random(5).choices(WORDS, k=200)), "xx"), (3, None, None)]
    kept = corpus_pipeline.without_benchmark_leaks(spark, documents(spark, rows), sf001).collect()
    assert sorted(r.doc_id for r in kept) == [2, 3]


def test_all_stages_run_one_after_the_other(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001).toPandas()
    documents = spark.read.parquet(f"{sf001}/documents.parquet").count()
    assert 0.5 * documents < packed["doc_id"].nunique() <= documents
    whole = packed.groupby("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert (whole["length"] == whole["doc_tokens"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 2048
