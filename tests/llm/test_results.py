"""Operators against brute force, exact round trips and held-out accuracy."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from chainlake.llm import decontamination, jobs, license_scan, near_dedup, packing, paragraph_dedup, toxicity
from chainlake.llm.dartminhash import signatures
from chainlake.llm.shingles import parities
from chainlake.llm.tokens import encoder, tokenizer_file
from chainlake.llm.toxicity import fold


def _texts(rng, n, words=120):
    return [" ".join(f"w{x}" for x in rng.integers(0, 5000, words)) for _ in range(n)]


def _altered(rng, text, changes):
    words = text.split()
    for at in rng.choice(len(words), changes, replace=False):
        words[at] = f"new{rng.integers(1 << 30)}"
    return " ".join(words)


def _similarity(a, b):
    shingles = [Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4)) for w in (a.lower().split(), b.lower().split())]
    both = sum((shingles[0] & shingles[1]).values())
    return both / (sum(shingles[0].values()) + sum(shingles[1].values()) - both)


def test_signatures_agree_as_often_as_weighted_sets_are_similar():
    rng = np.random.default_rng(1)
    key = rng.integers(1, 1 << 62, 400).astype(np.uint64)
    a, b = np.repeat(key[:300], 2), np.repeat(key[100:], 2)
    repeat = np.tile([0, 1], 300)
    out = signatures(np.concatenate([a, b]), np.concatenate([repeat, repeat]), np.repeat([0, 1], 600), 2, 2000)
    assert abs((out[0] == out[1]).mean() - 0.5) < 0.05


def test_parities_never_differ_in_more_bits_than_the_sets_do_in_codes():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(-(2**31), 2**31, n).astype(np.int32)) for n in (0, 1, 40, 900, 3000)]
    sets.append(np.union1d(sets[3][:850], sets[2]))
    bits = np.unpackbits(parities(sets).view(np.uint8), axis=1).astype(int)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert np.abs(bits[i] - bits[j]).sum() <= len(np.setxor1d(a, b))
    assert np.abs(bits[3] - bits[5]).sum() > 80


def test_near_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    texts = _texts(rng, 30)
    texts += [_altered(rng, t, c) for t in texts[:12] for c in (1, 2, 4)] + texts[:3] + [_altered(rng, texts[20], 2) for _ in range(40)]
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if _similarity(texts[i], texts[j]) >= 0.8:
                old, new = max(parent[i], parent[j]), min(parent[i], parent[j])
                parent = [new if p == old else p for p in parent]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs).collect()} == dict(enumerate(parent))
    assert {r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()} == set(parent)


def test_repeated_paragraphs_are_cut_from_all_documents_but_the_first(spark):
    rng = np.random.default_rng(3)
    own, shared = _texts(rng, 6, 60), _texts(rng, 1, 60)[0]
    rows = [(i, f"{t}\n{_altered(rng, shared, i % 2)}\nshort line", 0) for i, t in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = paragraph_dedup.repeated_paragraphs(docs).collect()
    assert {(r.doc_id, r.paragraph, r.removed) for r in found} == {(i, 1, i > 0) for i in range(6)}
    left = {r.doc_id: r.text for r in paragraph_dedup.drop_repeated_paragraphs(docs).collect()}
    assert left == {0: rows[0][1]} | {i: f"{own[i]}\nshort line" for i in range(1, 6)}


def test_passages_inside_other_lines_are_found_and_cut(spark):
    rng = np.random.default_rng(8)
    own, shared = _texts(rng, 8, 80), _texts(rng, 1, 50)[0].split()
    wrapped = "\n".join(" ".join(shared[i : i + 9]) for i in range(0, 50, 9))
    rows = [(0, f"{own[0]} {' '.join(shared)} {own[1]}"), (1, f"{own[2]} {' '.join(shared)} {own[3]}"), (2, f"{own[4]}\n{wrapped}\n{own[5]}"), (3, f"{own[6]} {' '.join(shared[1:])} {own[7]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.start, r.paragraph, r.n_words, r.first_doc_id, r.removed) for r in paragraph_dedup.repeated_text(docs).collect()}
    assert found == {(0, 80, 0, 50, 0, False), (1, 80, 0, 50, 0, True), (2, 80, 1, 50, 0, True)}
    left = {r.doc_id: r.text for r in paragraph_dedup.drop_repeated_paragraphs(docs).collect()}
    assert left == {0: rows[0][1], 1: f"{own[2]} {own[3]}", 2: f"{own[4]}\n{own[5]}", 3: rows[3][1]}


def test_leaks_with_substituted_words_are_found(spark):
    rng = np.random.default_rng(4)
    items, texts = _texts(rng, 5, 30), _texts(rng, 10)
    leaked = [(i, f"{texts[i]} {_altered(rng, items[i], i)} {texts[i + 5]}") for i in range(5)]
    docs = spark.createDataFrame(leaked + [(i + 5, t) for i, t in enumerate(texts[:5])], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.n_matched) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, i, 120, 30 - i) for i in range(5)}


def test_leaks_are_found_whichever_words_are_substituted(spark):
    items = {n: [f"i{n}w{k}" for k in range(n)] for n in [*range(8, 21), 64]}
    # Every choice of as many substituted words as an item may have; of the long one, only 20 words in the middle are there.
    changes = [(n, c) for n in range(8, 21) for c in combinations(range(n), n // 5)]
    changes += [(64, (*range(22), *(22 + k for k in c), *range(42, 64))) for c in combinations(range(20), 4)]
    rows = [(i, " ".join(["before", *(f"x{k}" if k in c else w for k, w in enumerate(items[n])), "after"])) for i, (n, c) in enumerate(changes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.n_matched) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(i, n, 1, n - len(c)) for i, (n, c) in enumerate(changes)}


def test_leaks_equal_a_comparison_of_all_windows(spark):
    rng = np.random.default_rng(11)
    # Few different words, so that unlike texts share many seeds; each document repeats a part of an item.
    items = [[f"w{x}" for x in rng.integers(0, 12, n)] for n in (8, 15, 19, 20, 33, 90)]
    docs = []
    for i in range(120):
        item = items[i % 6]
        first = int(rng.integers(0, len(item) // 2))
        part = [w if rng.random() > 0.2 else "other" for w in item[first : first + int(rng.integers(6, 60))]]
        docs.append([f"w{x}" for x in rng.integers(0, 12, i % 5)] + part + [f"w{x}" for x in rng.integers(0, 12, i % 7)])

    def leaks(doc, item):
        size = min(20, len(item))
        for start in range(-len(item), len(doc)):
            same = [0 <= start + k < len(doc) and doc[start + k] == w for k, w in enumerate(item)]
            if any(5 * sum(same[k : k + size]) >= 4 * size for k in range(len(item) - size + 1)):
                yield sum(same), -start

    expected = {(d, i, -best[1], best[0]) for d, doc in enumerate(docs) for i, item in enumerate(items) if (best := max(leaks(doc, item), default=None))}
    tables = [spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(x)], f"{key} long, text string") for key, x in (("doc_id", docs), ("item_id", items))]
    assert {(r.doc_id, r.item_id, r.start, r.n_matched) for r in decontamination.find_leaks(*tables).collect()} == expected
    assert 20 < len(expected) < 200


def test_long_unlike_texts_are_no_leaks(spark):
    rng = np.random.default_rng(12)
    # Frequent words as in prose: long texts have many equal words in place by chance.
    share = 1 / np.arange(1, 2001)
    texts = [" ".join(f"w{x}" for x in rng.choice(2000, 1000, p=share / share.sum())) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts[:40])), "doc_id long, text string")
    assert decontamination.find_leaks(docs, spark.createDataFrame(list(enumerate(texts[40:])), "item_id long, text string")).count() == 0


def test_notices_are_found_wherever_their_lines_break(spark):
    notices = {
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
        "gpl": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published",
        "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    }
    # Made-up source files: each notice after so many other words, in comment lines of six words.
    rows, labels = [], {}
    for before in range(0, 120, 7):
        for label, notice in notices.items():
            words = [f"name{k}" for k in range(before)] + notice.split() + ["code"] * 30
            labels[len(rows)] = label
            rows.append((len(rows), "\n".join("# " + " ".join(words[i : i + 6]) for i in range(0, len(words), 6))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()} == labels


def test_packing_gives_every_id_back(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 99, n)) for n in rng.integers(1, 3000, 60)]
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_file("word_bpe_49k.json")).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(np.array(p.token_ids, "<u4").tobytes()) and p.length == len(p.token_ids)
        documents[p.doc_id].append((p.start, p.token_ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    tool = encoder(tokenizer_file("word_bpe_49k.json"))
    for i, ids in enumerate(tool.encode(texts)):
        assert sum((x for _, x in sorted(documents[i])), []) == [*ids.tolist(), packing.END]
    padding = 0
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
        padding += 0 if at & (at - 1) == 0 else packing.CAPACITY - at
    assert padding < 0.02 * sum(p.length for p in pieces)


def test_token_files_give_every_document_back(spark, data_root):
    root = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    tokenizer, start = encoder(tokenizer_file("byte_bpe_50k.json")).tokenizer, 0
    found = {r.doc_id: r for r in jobs.write_token_files(spark, root).collect()}
    assert found.keys() == texts.keys()
    for i in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_disguised_words_are_folded():
    assert fold("You 1d10t, ѕtupid!") == " you idiot stupid "


@pytest.mark.parametrize("job, label, column", [("score_quality", "quality", "predicted"), ("score_toxicity", "toxic", "predicted"), ("identify_languages", "lang", "lang_pred")])
def test_held_out_accuracy(spark, data_root, job, label, column):
    root = f"{data_root}/sf0.1"
    truth = spark.read.parquet(f"{root}/{'documents' if label == 'lang' else 'labels'}.parquet").select("doc_id", label)
    rows = getattr(jobs, job)(spark, root).where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 500 and np.mean([r[column] == r[label] for r in rows]) > 0.95


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_ids_of_whole_texts(name):
    rng = np.random.default_rng(6)
    # Made-up scraps that a splitter could get wrong.
    scraps = ["a", "Don't", "'s", "é", "̈x", "\n", "\n\n", " ", "\t", "\0", "<|endoftext|>", "12 3", "日本", "!!", "\xa0", "I'll"]
    texts = ["", " ", *("".join(rng.choice(scraps) + rng.choice([" ", ""]) for _ in range(n % 12)) for n in range(600))]
    tool = encoder(tokenizer_file(name))
    for _ in range(2):
        assert [x.tolist() for x in tool.encode(texts)] == [e.ids for e in tool.tokenizer.encode_batch(texts, add_special_tokens=False)]
