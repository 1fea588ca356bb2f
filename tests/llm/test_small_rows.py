"""Each corpus operator against a plain version, on rows made up for the test."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from tessera.llm import embeddings, jaccard, langid, leaks, licenses, packing, sharding, suffixes, urls, warc
from tessera.llm.common import components, gapless_rank

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "sta", "ti") for b in ("ba", "den", "for", "gus", "li", "pe", "")]


def prose(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


def union(pairs, nodes):
    """Smallest node that each node is connected to."""
    up = {n: n for n in nodes}

    def root(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in pairs:
        a, b = root(a), root(b)
        up[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(k, k + 1) for k in range(400, 460)] + [(7, 7)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    least = {root: min(n for n in roots if roots[n] == root) for root in roots.values()}
    found = {n: least[root] for n, root in roots.items()}
    expected = union(pairs, {n for p in pairs if p[0] != p[1] for n in p})
    assert found == expected
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rank_has_no_gaps_for_a_hot_group(spark):
    rows = [("hot" if k % 10 else f"g{k % 70}", k // 2) for k in range(20000)]
    ranked = gapless_rank(spark.createDataFrame(rows, "g string, v int"), ["g"], ["v"], "rank").toPandas()
    for _, group in ranked.groupby("g"):
        assert sorted(group["rank"]) == list(range(len(group)))


def fits(rule, host, path):
    _, rule_host, rule_path = rule
    return (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path)


def test_url_rules_longest_match(spark):
    rules = [("allow", "com", "/"), ("block", "a.com", "/en/"), ("allow", "a.com", "/en/ok"), ("block", "net", "/e"),
             ("allow", "x.a.com", "/en/"), ("block", "", "/only")]
    texts = [None, "", "no scheme", "http://a.com", "http://A.Com/en/1?q=/fr/", "ftp://b.a.com/en/okay", "http://x.a.com/en/#en",
             "http://y.x.a.com/en/ok", "http://ba.com/en/", "http://q.net/english", "http://net/x/e", "http:///only/this", "a://b://c.com/",
             "http://ünï.com/ü\n/z", "http://com./", "http://a.com/en", "http://a.com/en//"]
    df = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "id int, url string, verdict string")
    for r in urls.judge_urls(df, "url", rules, default="block").collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (m[1].lower() if m and m[1].isascii() else m[1] if m else ""), m[2] if m else ""
        assert (r.host, r.path) == (host, path)
        best = max((x for x in rules if fits(x, host, path)), key=lambda x: (x[1].count("."), len(x[1]), len(x[2])), default=None)
        assert (r.rule, r.verdict) == ((best[1] + best[2], best[0]) if best else (None, "block")), r.url


def test_jump_hash_moves_rows_only_into_the_new_shard(spark):
    keys = np.random.default_rng(1).integers(0, 2**64, 5000, dtype=np.uint64)

    def plain(key, shards):
        b, j = -1, 0
        while j < shards:
            b, key = j, (key * 2862933555777941757 + 1) % 2**64
            j = int((b + 1) * (2**31 / ((key >> 33) + 1)))
        return b

    assert sharding.jump_hash(keys, 11).tolist() == [plain(int(k), 11) for k in keys]
    rows = [(k % 900 if k % 50 else None, k % 3) for k in range(3000)]
    got = sharding.shard_rows(spark.createDataFrame(rows, "id long, v int"), "id", ["id", "v"], 8).toPandas()
    assert len(got) == 3000 and ((got["shard"] == got["grown_shard"]) | (got["grown_shard"] == 8)).all()
    assert got.groupby("id", dropna=False)["shard"].nunique().max() == 1
    for _, shard in got.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.shard_rows(spark.createDataFrame([], "id long"), "id", ["id"], 8).count() == 0


def test_near_copies_match_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "ONE", "two words", "\x1c a\u00a0b c", "x " * 3000]
    for _ in range(40):
        base = prose(rng, rng.randrange(3, 90)).split()
        for _ in range(rng.randrange(1, 8)):
            words = [w if rng.random() > 0.015 else "edit%d" % rng.randrange(99) for w in base]
            texts.append(" ".join(words).upper() if rng.random() < 0.2 else "\n".join(words))
    common = prose(rng, 300)
    texts += [f"{common} {k} {k + 1}" for k in range(300)]  # a group of more than one slice
    rows = [(k if k != 3 else None, t) for k, t in enumerate(texts)] + [(9, texts[9])]
    sets = []
    for _, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    pairs = [(a, b) for a in range(len(rows)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = union(pairs, range(len(rows)))
    least = {}
    for k, (name, _) in enumerate(rows):
        if name is not None:
            least[root[k]] = min(name, least.get(root[k], name))
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    found = sorted(map(tuple, jaccard.ngram_components(df, "doc_id", "text", 4, 85).collect()), key=str)
    assert found == sorted(((name, len(sets[k]), least.get(root[k])) for k, (name, _) in enumerate(rows)), key=str)
    assert jaccard.ngram_components(df.limit(0), "doc_id", "text").count() == 0


def test_token_pieces_agree_with_the_reference_tokenizer_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(files[1])
    rng = random.Random(2)
    texts = [None, "", " ", "I'm  here\n\n ok", "<|endoftext|>", "one <|endoftext|>\n<|endoftext|>two <|endoftext", "naïve 日本語 🙂\x00\x85", "a" * 5000, "x" + "\n" * 1_000_000, " " * 1_000_001, *[prose(rng, rng.randrange(1, 400)) for _ in range(60)]]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(None, "x")], "doc_id long, text string")
    got = packing.pack_documents(df, "doc_id", "text", files, 1, 128).toPandas()
    for k, text in enumerate(texts):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        rows = got[got["doc_id"] == k].sort_values("start")
        assert rows["start"].tolist() == list(range(0, len(ids), 128)) and (rows["doc_tokens"] == len(ids)).all()
        assert [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(rows["start"], rows["length"])] == rows["ids_crc32"].tolist()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == (sequence["length"].cumsum() - sequence["length"]).tolist()
        assert sequence["length"].sum() <= 128
    assert got["length"].sum() > 0.9 * 128 * got["sequence_id"].nunique()
    assert packing.pack_documents(df.limit(0), "doc_id", "text", files, 1, 128).count() == 0


def test_histogram_packing_places_every_piece():
    rng = random.Random(8)
    for _ in range(30):
        size = rng.choice([1, 7, 64])
        counts = {n: rng.choice([1, 2, 50, 3001]) for n in rng.sample(range(1, size + 1), rng.randint(1, size))}
        placed = dict.fromkeys(counts, 0)
        for often, lengths in packing.pack_histogram(counts, size):
            assert often > 0 and sum(lengths) <= size
            for n in lengths:
                placed[n] += often
        assert placed == counts


def test_archive_gives_back_every_record(spark, tmp_path):
    big = "é" * 80
    rows = [(3, "http://a/", big), (1, "http://b/\r\nX: y", big), (2, None, big), (2, "http://c/", big), (None, "n", big),
            (7, "s", "short"), (8, "s", "short"), (9, "z", None), (10, "z", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    root = warc.write_archive(df, "page_id", "url", "html", "2026-03-01T00:00:00Z", str(tmp_path / "archive"))
    assert spark.read.parquet(f"{root}/payloads").count() == 3
    got = warc.read_records(spark, root).collect()
    assert len(got) == len(rows)
    kinds = sorted((r.record_id or 0, r.record_type, r.refers_to) for r in got)
    assert kinds == [(0, "response", None), (1, "response", None), (2, "revisit", "1"), (2, "revisit", "1"), (3, "revisit", "1"),
                     (7, "response", None), (8, "response", None), (9, "response", None), (10, "response", None)]
    for r in got:
        body = [h for i, _, h in rows if i == r.record_id][0] or ""
        assert bytes(r.payload) == body.encode() and r.digest == hashlib.sha256(body.encode()).hexdigest()
        assert bytes(r.record).endswith((b"" if r.record_type == "revisit" else body.encode()) + b"\r\n\r\n")
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines) and fields["WARC-Date"] == "2026-03-01T00:00:00Z"
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Target-URI", "WARC-Payload-Digest"} <= set(fields)
        assert int(fields["Content-Length"]) == len(block) - 4
        assert ("WARC-Profile" in fields) == ("WARC-Refers-To" in fields) == (r.record_type == "revisit")


@pytest.mark.parametrize("length", [24, 40])
def test_repeated_strings_match_all_windows(spark, length):
    rng = random.Random(length)
    passage, base = prose(rng, 30), prose(rng, 60)
    texts = [None, "", "short", "ab" * 400, "é" * 30, base, base, base[:150] + "#" + base[150:], prose(rng, 9) + passage + prose(rng, 5)]
    texts += [prose(rng, rng.randrange(0, 40)) + passage[rng.randrange(60):rng.randrange(70, 200)] + str(k) for k in range(300)]
    bodies = [(t or "").encode() for t in texts]
    times = {}
    for b in bodies:
        for i in range(len(b) - length + 1):
            times[b[i:i + length]] = times.get(b[i:i + length], 0) + 1
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {(r.n_bytes, bytes(r.kept)): (r.n_removed, r.n_spans) for r in suffixes.trimmed_texts(df, "text", length).collect()}
    expected = {}
    for b in bodies:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if times[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        if any(gone):
            expected[len(b), bytes(c for c, g in zip(b, gone) if not g)] = sum(gone), len(re.findall(b"\1+", bytes(gone)))
    assert found == expected
    assert suffixes.trimmed_texts(df.limit(0), "text", length).count() == 0


def test_repeated_words_match_all_windows(spark):
    rng = random.Random(12)
    passage = rng.choices(WORDS, k=40)
    gaps = [" ", "\n", "  ", "\t \r\n"]
    texts = [None, "", " \n", "short", "x " * 90, "日本語の文" * 5, "und 日本語の文日本語の文! ", " ".join(passage), " ".join(passage)]
    for k in range(200):
        at = rng.randrange(30)
        words = rng.choices(WORDS, k=rng.randrange(20)) + passage[at:at + rng.randrange(15)] + [str(k)] + rng.choices(WORDS, k=rng.randrange(20))
        texts.append("".join(w + rng.choice(gaps) for w in words))
    word = re.compile("[\u3000-\u9fff]|[^\\x20\\x09-\\x0D\u3000-\u9fff]+")
    cut = [(t or "", list(word.finditer(t or ""))) for t in texts]
    times = {}
    for _, words in cut:
        for i in range(len(words) - 7):
            run = tuple(w[0] for w in words[i:i + 8])
            times[run] = times.get(run, 0) + 1
    expected = set()
    for text, words in cut:
        gone = bytearray(len(words) + 1)
        for i in range(len(words) - 7):
            if times[tuple(w[0] for w in words[i:i + 8])] > 1:
                gone[i:i + 8] = b"\1" * 8
        starts = [w.start() for w in words] + [len(text)]
        kept = text[:starts[0]] + "".join(text[a:b] for a, b, g in zip(starts, starts[1:], gone) if not g)
        if any(gone):
            expected.add((len(text.encode()), kept, len(text.encode()) - len(kept.encode()), len(re.findall(b"\1+", bytes(gone)))))
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    found = suffixes.trimmed_texts(df, "text", 8, suffixes.Words).collect()
    assert {(r.n_bytes, bytes(r.kept).decode(), r.n_removed, r.n_spans) for r in found} == expected and len(expected) > 50


def test_a_long_text_of_one_character_goes_as_one_run(spark):
    text = "=" * 1_000_000
    df = spark.createDataFrame([(text,), ("other " * 100 + "end",)], "text string")
    found = {r.n_bytes: (bytes(r.kept), r.n_removed, r.n_spans) for r in suffixes.trimmed_texts(df, "text", 400).collect()}
    assert found == {1_000_000: (b"", 1_000_000, 1), 603: (b"end", 600, 1)}


def test_spans_merge_as_plain_numbers():
    rng = random.Random(2)
    for n in (0, 1, 2, 30, 300):
        spans = [(a, a + rng.randrange(1, 9)) for a in (rng.randrange(1500) for _ in range(n))]
        covered = "".join("x" if any(a <= k < b for a, b in spans) else " " for k in range(1600))
        touching = {k for a, b in spans for k in (a, b)}
        merged = suffixes.merged_spans(np.array([a * suffixes.SPAN + b for a, b in spans], np.int64))
        assert merged.dtype == np.int64 and [divmod(s, suffixes.SPAN) for s in merged.tolist()] == [m.span() for m in re.finditer("x+", covered)]
        assert {k for s in merged.tolist() for k in divmod(s, suffixes.SPAN)} <= touching


def test_language_is_told_on_held_out_texts(spark):
    rng = random.Random(4)
    tongues = {"aa": ["the", "and", "with", "thing"], "bb": ["dër", "ünd", "schön", "nicht"], "cc": ["qué", "niño", "para", "los"]}
    make = lambda: [(" ".join(rng.choices(tongues[name], k=rng.randrange(3, 200))), name) for name in tongues for _ in range(60)]
    net = langid.train(spark.createDataFrame([*make(), (None, "aa"), ("123", "bb"), ("word", None)], "text string, lang string"), "text", "lang")
    tests = [*make(), (None, "und"), ("", "und"), ("12 %% \n", "und")]
    df = spark.createDataFrame(tests, "text string, lang string")
    got = df.select("lang", langid.predict(df, "text", net).alias("found")).collect()
    assert sum(r.found.label == r.lang for r in got) >= 0.98 * len(got)
    assert all(r.found.label == "und" and r.found.score == 0 for r in got if r.lang == "und")
    assert all(0 <= r.found.score <= 1 for r in got)
    nothing = langid.train(df.limit(0), "text", "lang")
    assert {r.found.label for r in df.select(langid.predict(df, "text", nothing).alias("found")).collect()} == {"und"}


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(30, 24))
    rows = [(int(k), (c + rng.normal(0, s, 24)).tolist(), int(k % 2))
            for k, (c, s) in enumerate((centres[i % 30 if i > 200 else 0], rng.choice([0.05, 0.2, 0.3])) for i in range(500))]
    rows += [(500, rows[3][1], rows[3][2]), (501, rows[3][1], None), (502, None, 1), (503, [0.0] * 24, 1), (504, [float("nan")] * 24, 1),
             (505, [None] * 24, 1), (506, [], 1), (507, [1.0], 1), (508, [2.0], 1), (None, rows[3][1], rows[3][2])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    ok = [k for k, (_, v, lab) in enumerate(rows) if lab is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    unit = {k: np.array(rows[k][1]) / np.linalg.norm(rows[k][1]) for k in ok}
    pairs = [(a, b) for a in ok for b in ok if b < a and rows[a][2] == rows[b][2] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.93]
    degree = np.bincount(np.array(pairs).ravel(), minlength=len(rows))
    root = union(pairs, range(len(rows)))
    expected = {rows[k][0]: (int(degree[k]), root[k] if rows[k][0] is not None else root[k]) for k in range(len(rows))}
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(df, "vec_id", "embedding", "label").collect()}
    assert got == expected
    assert embeddings.near_duplicates(df.limit(0), "vec_id", "embedding", "label").count() == 0


def test_a_vector_between_two_others_links_both():
    angles = np.array([0.0, 0.6, 0.3])  # the third lies near both, which lie apart
    tile = pd.DataFrame({"unit": [np.array([np.cos(t), np.sin(t)]).tobytes() for t in angles], "codes": [[7]] * 3,
                         "bucket": 7, "own": 0, "copies": 1, "tile_a": 0, "tile_b": 0})
    linked, least_row, joined = embeddings.verify_tile(tile, 0.93)
    assert linked.tolist() == [1, 1, 2] and least_row.tolist() == [0, 0, 0] and joined.tolist() == [1, 2]


def test_small_tiles_are_verified_together_as_one_by_one(monkeypatch):
    rng = np.random.default_rng(8)
    rows = [(k, 5, tile, k % 2 * (tile % 2), 0, tile % 2, x / np.linalg.norm(x)) for k, (tile, x) in enumerate(
        (int(t), np.ones(8 if t % 3 else 4) + rng.normal(0, 0.3, 8 if t % 3 else 4)) for t in rng.integers(0, 60, 400))]
    pack = pd.DataFrame(rows, columns=["class_id", "group", "bucket", "own", "tile_a", "tile_b", "unit"]).assign(copies=1)
    pack["codes"], pack["unit"] = [[b, 70] for b in pack["bucket"]], [x.tobytes() for x in pack["unit"]]
    calls, plain = [], embeddings.verify_tile
    monkeypatch.setattr(embeddings, "verify_tile", lambda *args: calls.append(len(args[0])) or plain(*args))
    together = embeddings.verify_pack(pack, 0.93)
    assert len(calls) == 2 and len(together) > 50  # one for each length of vectors
    monkeypatch.setattr(embeddings, "SMALL_TILE", 0)
    alone = embeddings.verify_pack(pack, 0.93)
    assert len(calls) > 50 and sorted(map(tuple, together.to_numpy())) == sorted(map(tuple, alone.to_numpy()))


def edit_distance_to_part(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        last, row = row, [i + 1]
        for j, b in enumerate(text):
            row.append(min(last[j] + (a != b), last[j + 1] + 1, row[j] + 1))
    return min(row)


def test_leaks_match_alignment_with_every_item(spark):
    rng = random.Random(9)
    items = [prose(rng, rng.randrange(12, 40)) for _ in range(12)] + ["too short", None, ""]
    texts = [None, "", "x", items[0], items[1][:40]]
    for k in range(60):
        item = list(items[k % 12])
        for _ in range(rng.randrange(0, 14)):
            at = rng.randrange(len(item))
            item[at:at + 1] = rng.choice([[], ["z"], [item[at], "q"]])
        texts.append(prose(rng, rng.randrange(20)) + "\n" + "".join(item).upper().replace(" ", "  ") + " " + prose(rng, rng.randrange(20)))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, hits in df.select("text", leaks.leaks_in(df, "text", benchmark, "item_id", "text").alias("hits")).collect():
        plain = re.sub(r"\s+", " ", text or "").lower()
        far = {k: edit_distance_to_part(item, plain) for k, item in enumerate(items) if item and len(item) >= 40}
        assert {h.item: h.edits for h in hits} == {k: n for k, n in far.items() if n <= min(len(items[k]) // 20, len(items[k]) // 12 - 1)}
        for h in hits:
            part = re.sub(r"\s+", " ", text.encode()[h.first:h.last].decode()).lower()
            assert edit_distance_to_part(items[h.item], part) <= 2 * h.edits
    assert df.select(leaks.leaks_in(df, "text", benchmark.limit(0), "item_id", "text").alias("hits")).filter("size(hits) > 0").count() == 0


def test_short_items_are_found_as_whole_words(spark):
    items = ["Who wrote  it?", "two", "Who wrote it?", "?!", " ", None, "é", "x" * 39, "y" * 40]
    texts = {"So: who\nWROTE it? Two.": {0: (4, 17), 1: (18, 21), 2: (4, 17)}, "who wrote items, twofold, lé, atwo": {}, "two": {1: (0, 3)}, "?! é": {6: (3, 5)},
             "ends in who wrote": {}, " it?": {}, "x" * 40: {}, "-" + "x" * 39: {7: (1, 40)}, "y" * 40: {8: (0, 40)}, "": {}}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    df = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").coalesce(1)
    for text, hits in df.select("text", leaks.leaks_in(df, "text", benchmark, "item_id", "text").alias("hits")).collect():
        assert {h.item: (h.first, h.last) for h in hits} == texts.get(text, {}) and all(h.edits == 0 for h in hits)


def test_repeated_patterns_are_found_and_end_in_time(spark):
    # made up for the test: a fill-in line, a table rule and repeated cells
    items = ["Write your name here: " + "_" * 400 + " and the date below it.", "=" * 400, "| a | b |\n" + "|---|---|\n" * 9 + "| the only row | of the table |", "<td></td>" * 40]
    texts = {"=" * 1_000_000: set(), "- " * 500_000: set(), "x " * 300 + items[0].replace("_" * 400, "_" * 70): {0}, "so\n" + items[2]: {2}, "<td></td>" * 20_000: {3}}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, hits in df.select("text", leaks.leaks_in(df, "text", benchmark, "item_id", "text").alias("hits")).collect():
        assert {h.item for h in hits} == texts[text]


def test_licenses_are_read_and_inherited(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    rows = [("LICENSE", "All of it.\n" + mit), ("a/x", "code"), ("a/b/COPYING", gpl), ("a/b/c/y", "code"), ("a/b/z", "// " + mit.upper() + "\ncode"),
            ("ab/w", ""), (None, mit), (None, None), ("a/b/v", None), ("a/LICENSE.txt", "nothing known"), ("a/x", "code"),
            ("q", "a license to write about the public and its general works")]
    df = spark.createDataFrame([(p, t, "old") for p, t in rows], "path string, text string, License string")
    got = sorted(((r.path, r.text, r.license, r.license_dir) for r in licenses.label_files(df, "path", "text").collect()), key=str)
    named = [("MIT", None), ("MIT", ""), ("GPL-3.0-only", None), ("GPL-3.0-only", "a/b"), ("MIT", None), ("MIT", ""), ("MIT", None), (None, None),
             ("GPL-3.0-only", "a/b"), ("MIT", ""), ("MIT", ""), ("MIT", "")]
    assert got == sorted(((*row, *name) for row, name in zip(rows, named)), key=str)
    alone = spark.createDataFrame([("a/b", "code")], "path string, text string")
    assert licenses.label_files(alone, "path", "text").first().license is None
    assert licenses.label_files(alone.limit(0), "path", "text").count() == 0


def test_standard_headers_titles_and_tags_name_their_license():
    vectors = licenses.NoticeVectors(licenses.NOTICES)
    gnu = """ * This {} is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * Redistributions of source code must retain the above copyright notice.
"""
    around = "int main(void) { return 0; }\n" * 30
    named = {gnu.format("program", "General Public License", 3): "GPL-3.0-or-later",
             gnu.format("program", "General Public License", 2): "GPL-2.0-or-later",
             gnu.format("library", "Lesser General Public License", 2.1): "LGPL-2.1-or-later",
             "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": "GPL-3.0-only",
             "The MIT License (MIT)\n\nCopyright (c) 2020 Somebody": "MIT",
             "# SPDX-License-Identifier: BSD-2-Clause\n": "BSD-2-Clause",
             bsd: "BSD-2-Clause",
             bsd + " * Neither the name of the owner nor the names of its contributors\n * may be used to endorse or promote products derived\n"
             " * from this software without specific prior written permission.\n": "BSD-3-Clause",
             "/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */": "(GPL-2.0-only WITH Linux-syscall-note) OR MIT",
             "<!--SPDX-License-Identifier: ISC-->": "ISC",
             "It began long ago. Released under\n// the MIT License. Nothing else is known of it.": "MIT"}
    for text, name in named.items():
        for whole in (text, around + text + around):
            assert vectors.closest(whole, licenses.LEAST) == (name, 1.0)
    for text in ("", "...", around, "a license to write about the public and its general works", "license " * 500, "mit " * 9, "Er kam mit der Bahn, mit dem Rad und mit uns."):
        assert vectors.closest(text, licenses.LEAST) is None
