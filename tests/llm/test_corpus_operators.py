"""Corpus operators against brute force, on small made-up rows.

The rows hold NULLs, empty and long texts, ties, repeated rows and columns
named like the ones that the operators add.
"""

import os
import random
import re

import numpy as np
import pytest

from ordersync.llm import exchange, licences, neardocs, nearvectors, packing, passages, quality, sentencepieces, suffixes, topk

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_bytes string, ids string, score string, component_id string, piece string"


def sentence(rng, n):
    return " ".join(rng.choice(["ton", "ré", "Lam", "sil,", "or.", "漢字", "mu"]) + str(rng.randint(0, 60)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    shared, base = sentence(rng, 40), sentence(rng, 120).split(" ")
    texts = [None, "", " \n\t ", "one", "two words", "a" * 1000, "ab " * 400, shared, shared.upper()]
    for _ in range(25):
        near = base.copy()
        near[rng.randrange(len(near))] = "changed"
        texts += [" ".join(near), sentence(rng, 30) + "\n" + shared + " " + sentence(rng, 30), sentence(rng, rng.randint(1, 90))]
    texts += [sentence(rng, 30_000), texts[20], texts[21]]
    found = [(i * 3 % 101 + 7, t) for i, t in enumerate(texts)]
    return [*found, found[12], (None, shared), (None, None)]  # a repeated row, and rows without an id


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d", "e") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def ordered(rows):
    """Rows as one document per id, NULL ids last."""
    return sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))


def test_repeated_strings_are_removed_exactly(docs, rows, none):
    seen, want = {}, {}
    for i, text in ordered(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone[a : a + 100] = [True] * 100
            seen.setdefault(data[a : a + 100], i)
        want[i, text] = bytes(b for b, g in zip(data, gone) if not g), sum(gone)
    numbered = [(i, t) for i, t in rows if i is not None]
    repeated = next(r for r in numbered if numbered.count(r) > 1)
    got = suffixes.drop_repeated_strings(docs.where("doc_id is not null"), whole_characters=False).collect()
    assert len(got) == len(numbered) and got[0]["ids"] == "b"
    kept = sorted((r["doc_id"], bytes(r["text"]), r["n_removed"]) for r in got if r["doc_id"] != repeated[0])
    assert kept == sorted((i, *want[i, t]) for i, t in numbered if i != repeated[0])
    whole = suffixes.drop_repeated_strings(docs).collect()
    assert len(whole) == len(rows) and all(isinstance(r["text"], str) for r in whole)
    assert suffixes.drop_repeated_strings(none).count() == 0


def test_merge_of_front_coded_runs_is_a_sort():
    rng = random.Random(1)
    for _ in range(100):
        runs = []
        for _ in range(rng.randint(1, 9)):
            strings = sorted(bytes(rng.choices(b"ab\0", k=6)) for _ in range(rng.randint(1, 8)))
            shared, rest = suffixes.front_code(np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 6))
            assert suffixes.front_decode(shared, rest.tobytes(), 6) == strings
            runs.append((strings, shared.tolist()))
        order, prefixes = suffixes.merge_runs(runs)
        heads = [iter(r[0]) for r in runs]
        merged = [next(heads[r]) for r in order]
        assert merged == sorted(x for r in runs for x in r[0])
        assert prefixes[1:] == [len(os.path.commonprefix([a, b])) for a, b in zip(merged, merged[1:])]


def test_shared_passages_are_removed_exactly(docs, rows, none):
    first, want = {}, {}
    for i, text in ordered(rows):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for a in range(len(words) - 12):
            if first.setdefault(tuple(words[a : a + 13]), i) != i:
                gone[a : a + 13] = [True] * 13
        want[i, text] = " ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone)
    got = passages.drop_shared_passages(docs).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(((r["doc_id"], r["text"], r["n_words"], r["n_removed"]) for r in got), key=key) == sorted(
        ((i, *want[i, t]) for i, t in rows), key=key
    )
    assert passages.drop_shared_passages(none).count() == 0


def test_near_duplicates_match_all_pairs(docs, rows, none):
    def shingles(text):
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets = [(i, shingles(t)) for i, t in rows if i is not None]
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = neardocs.near_duplicates(docs, similarity=0.85, shingle_words=3).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == group
    assert sum(r["component_id"] is None for r in got) == 2
    assert neardocs.near_duplicates(none).count() == 0


def test_links_at_the_threshold_survive_many_likely_partners(spark):
    """Copies with a few changed words each: most pairs just miss the threshold, some just reach it."""
    rng = random.Random(11)
    base = sentence(rng, 200).split(" ")
    sets, texts = [], []
    for _ in range(240):
        copy = base.copy()
        for _ in range(rng.randint(4, 5)):
            copy[rng.randrange(200)] = f"new{rng.randint(0, 3)}"
        texts.append((len(texts), " ".join(copy)))
        sets.append({tuple(copy[i : i + 3]) for i in range(198)})
    group = list(range(240))
    links = [(i, j) for j in range(240) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    while any(group[i] != group[j] for i, j in links):
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    assert 20 < len(set(group)) < 220
    got = neardocs.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), similarity=0.85, shingle_words=3)
    assert [r["component_id"] for r in got.orderBy("doc_id").collect()] == group


def test_links_between_distant_ids_of_a_large_family(spark):
    """Documents of one template, all just less alike than the threshold, but for pairs of distant ids."""
    base = " ".join(f"word{i}" for i in range(298))
    texts = [(i, f"{base} own{i} end{i}") for i in range(700)] + [(700 + i, f"{base} own{i} other{i}") for i in range(20)]
    got = neardocs.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), similarity=0.99, shingle_words=3)
    assert [r["component_id"] for r in got.orderBy("doc_id").collect()] == [*range(700), *range(20)]


def test_short_texts_with_unlike_sketches_link(spark):
    """17 of 20 shingles are shared, but fewer than half of the minwise tokens."""
    words = [f"w5368x{i}" for i in range(22)]
    texts = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:19]))], "doc_id long, text string")
    got = neardocs.near_duplicates(texts, similarity=0.85, shingle_words=3)
    assert [r["component_id"] for r in got.collect()] == [1, 1]


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((400, 16))
    rows[100:140] = rows[0] + 0.05 * rng.standard_normal((40, 16))
    rows[200:230] = rows[1]
    found = [(i, v.tolist()) for i, v in enumerate(rows)]
    odd = [(900, None), (1000, []), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [1.0, 2.0]), (None, rows[3].tolist())]
    return rows, spark.createDataFrame([*found, *odd], "vec_id long, embedding array<double>").repartition(3)


def test_near_vectors_match_all_pairs(vectors):
    matrix, df = vectors
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r["vec_id"]: r for r in nearvectors.near_vectors(df).collect()}
    assert len(got) == 407
    assert [got[i]["n_links"] for i in range(400)] == want.tolist()
    assert {got[i]["component_id"] for i in range(100, 140)} == {0} and got[210]["component_id"] == 1
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 1000, 1001, 1002, 1003, 1004))
    assert nearvectors.near_vectors(df.limit(0)).count() == 0


def test_top_k_matches_a_sort(vectors):
    matrix, df = vectors
    whole = np.floor(matrix * 1024).astype(np.int64)
    got = topk.top_k(df.where("vec_id % 100 = 0"), df, k=35).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 400, 100):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort([np.arange(400), -scores]) if i != q][:35]
        want += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert [tuple(r) for r in got] == want
    assert topk.top_k(df, df.limit(0)).count() == topk.top_k(df.limit(0), df).count() == 0


def test_packing_keeps_every_token_once(docs, rows, none):
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    # Made-up texts with strings that the library takes for special tokens, or nearly.
    special = ["<|endoftext|>", "É a<|endoftext|>B 12", "<|ENDOFTEXT|> <| endoftext|>", "x" * 50 + "<|startoftext|><|endoftext|>"]
    rows = rows + [(5000 + i, text) for i, text in enumerate(special)]
    docs = docs.select("doc_id", "text").unionAll(docs.sparkSession.createDataFrame(rows[-4:], "doc_id long, text string"))
    packed = packing.pack_documents(docs, path, length=256, windows=4, slack=8).collect()
    found, lengths = {}, {}
    for r in packed:
        found.setdefault((r["doc_id"], r["doc_tokens"]), []).append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        lengths.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in lengths.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0, *(n for _, n in held)])[:-1].tolist()
    total = [sum(n for _, n in held) for held in lengths.values()]
    assert max(total) <= 256 and sum(256 - n for n in total if n & (n - 1)) <= 0.05 * sum(total)
    for i, text in rows:
        if i is not None and rows.count((i, text)) == 1:
            ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
            assert sum((x for _, x in sorted(found[i, len(ids)])), []) == ids
    assert packing.pack_documents(none, path).count() == 0


def test_sentencepiece_round_trip_is_the_librarys(docs, rows, none):
    path = os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"
    library = sentencepieces.MergeVocabulary(path).library
    encoded = sentencepieces.encode_texts(docs, path)
    got = sentencepieces.decode_ids(encoded, path).collect()
    assert len(got) == len(rows)
    for r in got:
        ids = library.encode(r["text"] or "")
        assert r["ids"] == ids and r["decoded"] == library.decode(ids)
    assert sentencepieces.encode_texts(none, path).count() == 0


def test_quality_rules_learn_on_two_thirds_and_hold_on_the_rest(spark, docs, none):
    rng = random.Random(3)
    good = [(i, sentence(rng, 40), 1) for i in range(0, 600, 2)]
    bad = [(i, " ".join(w + "***" for w in sentence(rng, 40).split()), 0) for i in range(1, 600, 2)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    got = quality.score_quality(table.drop("quality"), table.select("doc_id", "quality")).join(table, "doc_id").where("held_out")
    assert got.count() > 100 and got.where("predicted <> quality").count() == 0
    odd = quality.score_quality(docs, table.select("doc_id", "quality")).collect()
    assert len(odd) == docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert quality.score_quality(none, table.select("doc_id", "quality").limit(0)).count() == 0


def test_licences_by_sentence_sequences(spark, none):
    texts = [
        (1, "Text.\nReleased under the MIT License."),
        (2, 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. Then more.'),
        (3, "A licence is mentioned, none is given."),
        (4, None),
        (5, ""),
        (6, "Licensed under CC BY-NC 4.0.\n\nReleased under the MIT License."),
    ]
    got = licences.scan_licences(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id", "first_sentence")
    assert [(r["doc_id"], r["licence"], len(r["matched"])) for r in got.collect()] == [
        (1, "MIT", 1), (2, "Apache-2.0", 2), (6, "CC-BY-NC-4.0", 1), (6, "MIT", 1),
    ]
    assert all(re.search(licences.HINT, s) for s in licences.SENTENCES.values())
    assert licences.scan_licences(none).count() == 0


def test_blocks_survive_packing():
    a, b = np.arange(5, dtype="u8"), np.arange(10, dtype="u1").reshape(5, 2)
    x, y = exchange.unpack(exchange.pack(a, b), "u8", ("u1", 2))
    assert (x == a).all() and (y == b).all()
