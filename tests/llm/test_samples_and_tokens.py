"""Infilling samples, importance resampling and byte-pair encoding against plain
versions.  All texts are made up for the test."""

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import bpe, importance, infill, queries

ODD_TEXTS = [None, "", " ", "\n\n", "word", " word\t", "a <P> mark", "<S>", "ends in <", "M> begins", "naïve 日本語 🙂 \x00\x85", "no <|endoftext|> here",
             "it's  WE'LL 12345 --- \r\n x", "a" * 30000, " " * 30000, "=" * 3000, "\x1c\x1f"]


def texts_of(seed, n):
    rng = random.Random(seed)
    words = ["the", "Of", "naïve", "x1", "<", "P>", "-", "10,000", "ß", "quite", "a", "long", "story"]
    return ODD_TEXTS + ["".join(w + rng.choice([" ", "  ", "\n", ", "]) for w in rng.choices(words, k=rng.randrange(80))) for _ in range(n)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def table(spark, texts, extra="output"):
    """Keys repeat, one is null, and a further column has a name that results use too."""
    rows = [(k, t, "old") for k, t in enumerate(texts)] + [(None, "null key " * 30, "old"), (20, texts[20], "old"), (20, "other " * 40, "old")]
    return rows, spark.createDataFrame(rows, f"doc_id long, text string, {extra} string").repartition(5)


def plain_sample(key, text):
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = sha(f"42:{'' if key is None else key}")
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    low, high = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilling_samples_match_a_loop_over_words_and_are_restored(spark):
    rows, df = table(spark, texts_of(1, 200))
    samples = infill.rearrange(df, "doc_id", "text")
    got = samples.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in got))) == sorted(repr((key, *plain_sample(key, text or ""))) for key, text, _ in rows)
    assert sorted(r.back for r in got) == sorted(text or "" for _, text, _ in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill.rearrange(df.limit(0), "doc_id", "text").count() == 0


def features_of(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_draw(rows, target, percent=25, least=20):
    source, aim = np.zeros(10000), np.zeros(10000)
    for counts, texts in ((source, [t for _, t, *_ in rows]), (aim, target)):
        for text in texts:
            np.add.at(counts, np.array(features_of(text)[1], int), 1)
    gain = [math.floor(1000 * math.log((t + 1) * (source.sum() + 10000) / ((s + 1) * (aim.sum() + 10000)))) for s, t in zip(source, aim)]
    out = []
    for key, text, *_ in rows:
        words, found = features_of(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha(f"7:{'' if key is None else key}")[:8], 16)
        out.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    order = sorted((r for r in out if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0, r[2], r[1]))
    for rank, row in enumerate(order[:len(order) * percent // 100], 1):
        row[4] = rank
    return sorted(repr(tuple(r[:5])) for r in out)


@pytest.mark.parametrize("percent", [0, 25, 100])
def test_resampling_matches_a_full_sort(spark, percent):
    rows, df = table(spark, texts_of(2, 300), "score")
    target = ["quite a long story", None, "", "x1 x1 x1", "LONG story " * 9]
    aim = spark.createDataFrame([(t,) for t in target], "body string")
    got = importance.resample(df, "doc_id", "text", aim, "body", percent)
    assert sorted(repr(tuple(r)) for r in got.collect()) == plain_draw(rows, target, percent)


def test_ties_go_to_smaller_keys_and_repeats_fill_up(spark):
    rows = [(5, k) for k in range(40, 10, -1)] + [(9, 100), (9, None), (5, None), (1, 0)]
    scores = spark.createDataFrame(rows, "score long, row_key long")
    picked = lambda n: sorted(map(tuple, scores.filter(importance.first_rows(scores, n)).collect()), key=str)
    assert picked(0) == [] and picked(1) == [(9, 100)]
    assert picked(7) == sorted([(9, 100), (9, None), *((5, k) for k in range(11, 16))], key=str)
    assert len(picked(33)) == 33 and len(picked(34)) == 34
    repeated = spark.createDataFrame([(3, 8)] * 10 + [(3, 9)], "score long, row_key long")
    assert repeated.filter(importance.first_rows(repeated, 4)).count() == 10


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, "doc_id", "text", none, "text").count() == 0
    some = spark.createDataFrame([(1, "a b " * 20), (2, None)], "doc_id long, text string")
    assert [r.rank for r in importance.resample(some, "doc_id", "text", none, "text", 100).orderBy("doc_id").collect()] == [1, None]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.tokenizer_file())


def test_tokens_match_the_tokenizer_library(spark, library):
    rows, df = table(spark, texts_of(3, 200), "ids")
    codec = bpe.Codec(spark, queries.tokenizer_file())
    got = df.select("doc_id", "text", codec.encode("text").alias("found")).withColumn("back", codec.decode("found")).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.found, "<u4").tolist() == ids
        assert r.back == library.decode(ids, skip_special_tokens=False) == (r.text or "")
    assert df.limit(0).select(codec.encode("text")).count() == 0


def test_every_character_and_long_words_split_like_the_library(library):
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    ids = lambda text: np.frombuffer(vocabulary.encode(text), "<u4").tolist()
    rng = random.Random(5)
    letters = [chr(c) for c in range(0x34000) if not 0xD800 <= c < 0xE000]
    rng.shuffle(letters)
    for k in range(0, len(letters), 2000):
        text = "".join(c + rng.choice(["", "", " ", "a", "1", "!", c]) for c in letters[k:k + 2000])
        assert ids(text) == library.encode(text, add_special_tokens=False).ids
    for text in (" " * 1000000, "=" * 200001, "".join(rng.choices("aeinrst", k=200000))):
        assert ids(text) == library.encode(text, add_special_tokens=False).ids
    for size in (2, 255, 256, 257, 700):
        parts = [vocabulary.byte_ids[b] for b in "".join(rng.choices("theandri", k=size)).encode()]
        assert bpe.merge_long(parts[:], vocabulary.ranks, vocabulary.made) == bpe.merge_short(parts[:], vocabulary.ranks, vocabulary.made)


def test_ids_that_are_no_text_decode_like_the_library(library):
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        vocabulary = bpe.Vocabulary(file.read())
    rng = random.Random(6)
    for _ in range(300):
        ids = [rng.choice([rng.randrange(50300), rng.randrange(256)]) for _ in range(20)]
        assert vocabulary.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_vocabularies_that_change_the_text_first_are_refused():
    with pytest.raises(ValueError):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
            bpe.Vocabulary(file.read())


def test_registered_jobs_report_every_document(spark, sf001):
    documents = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    samples = queries.infilling_samples(spark, sf001).collect()
    assert {r.doc_id: r.restored_sha256 for r in samples} == {k: sha(t) for k, t in documents.items()}
    assert all(r.output_sha256 == sha(plain_sample(r.doc_id, documents[r.doc_id])[4]) for r in samples)
    tokens = queries.token_round_trip(spark, sf001)
    assert tokens.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert {r.doc_id: r.decoded_sha256 for r in tokens.collect()} == {k: sha(t) for k, t in documents.items()}
    target = [r.text for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    draw = queries.benchmark_like_documents(spark, sf001)
    assert draw.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(repr(tuple(r)) for r in draw.collect()) == plain_draw(list(documents.items()), target)
