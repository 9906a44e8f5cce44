"""Corpus operators against brute force, round trips and held-out accuracy, on small rows that the tests build."""

import base64
import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedlake.llm import language, licenses, mixing, packing, sharding, simhash, topk, toxicity, vector_dedup, warc
from feedlake.llm.common import spanning_edges

DOCS = "doc_id bigint, text string, lang string, source string, slot string, size string"


def documents(spark, rows):
    """Documents with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, lang, s, "x", "y") for i, t, lang, s in rows], DOCS)


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Invented rows: null, empty and blank texts, repeated rows, ties, null keys and one very long text."""
    rng = random.Random(1)
    words = ["alpha", "beta", "gamma", "delta", "market", "quote", "été", "straße"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    same = text(30)
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \t\n", "en", "a"), (4, same, "en", "a"), (5, same, "en", "b"),
            (5, same, "en", "b"), (None, same, None, "b"), (7, text(20_000), "fr", None), (8, "123 456", "fr", "c")]
    return documents(spark, rows + [(i, text(rng.randint(1, 60)), "en", f"s{i % 5}") for i in range(10, 60)])


def groups_by_links(ids, linked):
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            if found[a] != low or found[b] != low:
                found[a] = found[b] = low
                changed = True
    return found


def test_spanning_edges_connect_the_same_nodes():
    rng = np.random.default_rng(0)
    left, right = rng.integers(60, size=50), rng.integers(60, size=50)
    a, b = spanning_edges(60, left, right)
    assert groups_by_links(range(60), list(zip(left, right))) == groups_by_links(range(60), list(zip(a, b)))


def test_shards_keep_their_documents_when_one_is_added(spark, odd_documents):
    found = sharding.shard_documents(odd_documents, {s: 1.0 for s in range(8)}, (8, 1.0)).toPandas()
    assert len(found) == odd_documents.count()
    assert set(found.grown_shard[found.shard != found.grown_shard]) <= {8}
    for _, slots in found.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
    row = found[found.doc_id == 8].iloc[0]
    assert (row["size"], row.text_crc32) == (8, zlib.crc32(b"123 456"))


def test_shards_follow_their_weights(spark):
    shard = sharding.rendezvous_shard(F.col("id"), {0: 1.0, 1: 3.0})
    assert spark.range(20_000).where(shard == 1).count() / 20_000 == pytest.approx(0.75, abs=0.02)


def test_sources_reach_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 90), "en", rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)]
    found = mixing.mix_sources(documents(spark, rows)).toPandas()
    assert found.copies.between(0, 3).all() and (found.taken == found.copies * found["size"]).all()
    sums = found.assign(key=found.source_size).groupby("key").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(sums.taken - sums.target) <= 90).all()
    assert sums.target.sum() == pytest.approx(found["size"].sum()) and (sums.target <= 3 * sums.index + 1e-6).all()


def test_full_sources_pass_their_excess_on(spark):
    sizes = spark.createDataFrame([(10, 3), (100, 1), (200, 2)], "source_size bigint, weight int")
    found = {r.source_size: r.target for r in mixing.token_targets(sizes, 3).collect()}
    assert found == pytest.approx({10: 30, 100: 280 / 3, 200: 560 / 3})


def test_packing_is_whole_and_tight(spark, odd_documents):
    found = packing.pack_documents(odd_documents, keep_ids=True)
    pieces = found.toPandas().sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 2048
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 2048) + 1
    long = pieces[pieces.doc_id == 7].sort_values("piece")
    ids = np.concatenate([np.array(x, "<u4") for x in long.ids])
    text = odd_documents.where("doc_id = 7").first().text
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert ids.tolist() == exact.encode(text, add_special_tokens=False).ids + [0]
    assert zlib.crc32(np.array(long.ids.iloc[0], "<u4").tobytes()) == long.ids_crc32.iloc[0]
    assert packing.sequences(found).select(F.sum(F.size("ids"))).first()[0] == pieces.length.sum()


def test_configurations_use_every_piece_once():
    rng = np.random.default_rng(4)
    counts = {x: int(rng.integers(1, 50)) for x in range(1, 128)}
    counts |= {256 - x: n for x, n in counts.items()}  # so that full sequences can hold everything
    plan = packing.solve_configurations(counts, 256)
    used = {x: sum(c.get(x, 0) * n for c, n in plan) for x in counts}
    assert used == counts and all(sum(x * n for x, n in c.items()) <= 256 for c, _ in plan)
    assert sum(n for _, n in plan) <= 1.02 * sum(x * n for x, n in counts.items()) / 256


def test_few_lengths_are_packed_optimally():
    million = 10 ** 6
    counts = {1034: 6 * million, 532: 6 * million, 522: 6 * million, 492: 12 * million}
    plan = packing.solve_configurations(counts, 2048)
    assert {x: sum(c.get(x, 0) * n for c, n in plan) for x in counts} == counts
    assert all(sum(x * n for x, n in c.items()) <= 2048 for c, _ in plan)
    assert sum(n for _, n in plan) == 9 * million


def test_pieces_of_full_sequences_are_packed_tightly():
    rng = np.random.default_rng(3)
    cuts = [sorted(rng.choice(np.arange(100, 1948), 2, replace=False)) for _ in range(200)]
    lengths, numbers = np.unique([x for a, b in cuts for x in (a, b - a, 2048 - b)], return_counts=True)
    assert sum(n for _, n in packing.solve_configurations(dict(zip(lengths.tolist(), numbers.tolist())), 2048)) <= 202


def test_prices_beat_best_fit_where_space_is_scarce():
    lengths, numbers = np.unique(np.random.default_rng(5).integers(500, 1100, 4000), return_counts=True)
    left = np.zeros(2049, dtype=np.int64)
    left[lengths] = numbers
    plan = packing.solve_configurations(dict(zip(lengths.tolist(), numbers.tolist())), 2048)
    used = {x: sum(c.get(x, 0) * n for c, n in plan) for x in lengths.tolist()}
    assert used == dict(zip(lengths.tolist(), numbers.tolist())) and all(sum(x * n for x, n in c.items()) <= 2048 for c, _ in plan)
    assert sum(n for _, n in plan) < 0.98 * sum(n for _, n in packing._best_fit(left, 2048))


def test_simhash_groups_equal_brute_force(spark, odd_documents):
    found = simhash.near_duplicates(odd_documents).where("doc_id is not null").distinct().toPandas()
    prints = dict(zip(found.doc_id, found.fingerprint))
    linked = [(a, b) for a, b in itertools.combinations(prints, 2) if bin((prints[a] ^ prints[b]) & (2**64 - 1)).count("1") <= 3]
    assert dict(zip(found.doc_id, found.component_id)) == groups_by_links(prints, linked)
    assert prints[1] == prints[2] == prints[3] == 0


def test_fingerprint_links_find_every_pair(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(300)}
    values |= {v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in list(values)[:150]}
    rows = [(i, v - (1 << 64) if v >> 63 else v) for i, v in enumerate(sorted(values))]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "node bigint, fingerprint bigint")).collect()
    near = [(i, j) for (i, a), (j, b) in itertools.combinations(enumerate(sorted(values)), 2) if (a ^ b).bit_count() <= 3]
    assert groups_by_links(range(len(rows)), near) == groups_by_links(range(len(rows)), links)


def embeddings(spark):
    """Invented vectors: clusters of near and exact copies, and unusable ones."""
    rng = np.random.default_rng(6)
    base = rng.standard_normal((40, 16))
    rows = [(i, (base[i % 40] + 0.12 * rng.standard_normal(16) * (i >= 40)).tolist(), i % 2) for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, None, 0), (203, [0.0] * 16, 0), (204, [float("nan")] * 16, 0), (205, [None] * 16, 0), (206, rows[0][1], None)]
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), rows


def test_vector_links_equal_brute_force(spark):
    frame, rows = embeddings(spark)
    found = {r.vec_id: r for r in vector_dedup.link_vectors(frame).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and i not in (202, 203, 204, 205)}
    label = {i: x for i, _, x in rows}
    linked = [(a, b) for a, b in itertools.combinations(unit, 2) if label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    missed = len(linked) * 2 - sum(r.n_links for r in found.values())
    assert 0 <= missed <= 0.01 * len(linked) * 2
    assert {i: r.component_id for i, r in found.items()} == groups_by_links(found, linked)
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_top_k_equals_brute_force(spark):
    frame, rows = embeddings(spark)
    found = topk.top_k(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    whole = {i: np.floor(64 * np.array(v)) for i, v, _ in rows if i not in (202, 204, 205)}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_repeated_queries_find_as_much_as_single_ones(spark):
    frame, _ = embeddings(spark)
    asks = F.col("vec_id") % 20 == 0
    once = topk.top_k(frame, asks, k=5).collect()
    assert sorted(topk.top_k(frame.union(frame).union(frame.where(asks)), asks, k=5).collect()) == sorted(once)


def test_queries_that_share_an_id_have_their_own_ranks(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [0.0, 1.0])]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") == 1, k=2, scale=1.0)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 1), (1, 1, 3, 1), (1, 2, 2, 0), (1, 2, 3, 0)]


def test_archives_round_trip(spark):
    html = ["<p>a</p>", "<p>a</p>", None, "", "<p>ü</p>" * 3000, "<p>a</p>"]
    rows = [(i, u, h, "x") for i, (h, u) in enumerate(zip(html, ["http://www.b.org/x", "http://a.org/", None, "http://a.org/", "http://a.org/\r\nq", "bad://[x"]))]
    found = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string, run string")).collect()}
    for i, _, text, _ in rows:
        payload = (text or "").encode()
        last = max(j for j, _, other, _ in rows if (other or "") == (text or ""))
        assert found[i].payload_bytes == len(payload) and found[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (found[i].record_type, found[i].refers_to) == (("response", None) if i == last else ("revisit", last))
    order = [(r.url_key, r.captured_at) for r in sorted(found.values(), key=lambda r: (r.part, r.place))]
    assert order == sorted(order)


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(7)
    for count in range(6):
        runs = [sorted(rng.choices(range(50), k=rng.randint(0, 20))) for _ in range(count)]
        assert list(warc.LoserTree(runs, lambda x: x)) == sorted(itertools.chain(*runs))


def labelled_documents(spark):
    """Invented texts in two made-up languages, some with the made-up insult "blorf"."""
    rng = random.Random(8)
    words = {"aa": ["the", "with", "shall", "thing"], "bb": ["que", "ción", "para", "ñandú"]}
    rows = []
    for i in range(400):
        lang = "aa" if i % 2 else "bb"
        text = [rng.choice(words[lang]) for _ in range(rng.randint(5, 60))] + ["blorf"] * (i % 5 == 0)
        rows.append((i, " ".join(text), lang, "s"))
    return documents(spark, rows + [(1000, None, None, None), (1001, "", None, None), (1002, "12 34", "aa", None)])


def test_language_on_held_out_documents(spark):
    docs = labelled_documents(spark)
    found = language.identify_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").toPandas().set_index("doc_id")
    tested = found[found.held_out & (found.index < 1000)]
    assert (tested.lang == tested.lang_pred).mean() > 0.97
    assert (found.lang_pred[[1000, 1001, 1002]] == "und").all() and found.score.between(0, 1).all()


def test_toxicity_on_held_out_documents(spark):
    docs = labelled_documents(spark)
    labels = docs.select("doc_id", (F.col("text").contains("blorf")).cast("int").alias("toxic"))
    found = toxicity.score_toxicity(docs, labels).toPandas().set_index("doc_id")
    tested = found[found.held_out & (found.index < 1000)]
    assert (tested.predicted == (tested.index % 5 == 0)).mean() > 0.97
    assert found.predicted[[1000, 1001]].sum() == 0


def test_license_notices(spark):
    ordinary = "Prices moved little before noon.\nVolume was low and spreads were wide."
    rows = [(i, ordinary.replace("noon", f"hour {i}"), "en", "s") for i in range(50)]
    rows += [(100, ordinary + "\nReleased under the MIT License.", "en", "s"), (101, "Licensed under the Apache License, Version 2.0.", "en", "s"), (102, None, None, None)]
    found = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    assert (found[100].families, found[101].families, found[102].families) == (["mit"], ["apache"], [])
    assert not any(found[i].families for i in range(50))
    notice = found[100].notices[0]
    assert rows[50][1][notice.start:notice.end] == "Released under the MIT License."


WRAPPED_NOTICES = {
    "MIT License": ["mit"],
    "BSD 3-Clause License": ["bsd"],
    "MIT or Apache-2.0": ["apache", "mit"],
    "SPDX-License-Identifier: Apache-2.0 OR MIT": ["apache", "mit"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal": ["mit"],
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that the following conditions are met:": ["bsd"],
    "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public\nLicense as published by": ["gpl"],
    "under the terms of the GNU Lesser General Public\nLicense, version 3": ["lgpl"],
    "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License.": ["cc-by-nc"],
    "They studied at MIT\n\nLicense plates were blue.": [],
    "Distributed under the terms of the treaty.": [],
    "Licensed under the GPLv3": ["gpl"],
    "You may copy it under the GPL.": ["gpl"],
    "Released under the LGPL.": ["lgpl"],
    "Released under CC0.": ["cc0"],
    "Distributed under the ISC License.": ["isc"],
    "This program is made available under the terms of the Eclipse Public License": ["epl"],
    "It is not released under the MIT License.": [],
    "It is not free.\nReleased under the MIT License.": ["mit"],
}


def test_the_classifier_proposes_license_families():
    model = licenses.train(["Prices moved little before noon.", "Volume was low and spreads were wide."] * 20)
    notices = [(text, families) for text, families in WRAPPED_NOTICES.items() if families]
    found = lambda model: [sorted({n["family"] for n in licenses.NoticeScanner(model).scan(text)} - {licenses.UNKNOWN}) for text, _ in notices]
    assert found(model) == [families for _, families in notices]
    model.weights[:], model.bias[:] = 0, 0
    assert not any(found(model))


def test_wrapped_and_joint_license_notices(spark):
    ordinary = "Prices moved little before noon.\nVolume was low and spreads were wide."
    rows = [(i, ordinary.replace("noon", f"hour {i}"), "en", "s") for i in range(50)]
    rows += [(100 + i, f"{ordinary}\n{notice}\n{ordinary}", "en", "s") for i, notice in enumerate(WRAPPED_NOTICES)]
    found = {r.doc_id: r.families for r in licenses.scan_licenses(documents(spark, rows)).collect()}
    assert [found[100 + i] for i in range(len(WRAPPED_NOTICES))] == list(WRAPPED_NOTICES.values())
    assert not any(found[i] for i in range(50))


@pytest.mark.parametrize("job", [
    simhash.near_duplicates, mixing.mix_sources, packing.pack_documents, language.identify_languages, licenses.scan_licenses,
    lambda d: sharding.shard_documents(d, {0: 1.0}), lambda d: toxicity.score_toxicity(d, d.selectExpr("doc_id", "1 as toxic")),
    lambda d: topk.top_k(d.selectExpr("doc_id as vec_id", "array(1.0D) as embedding"), F.lit(True)),
    lambda d: vector_dedup.link_vectors(d.selectExpr("doc_id as vec_id", "array(1.0D) as embedding", "1 as label")),
    lambda d: warc.archive_pages(d.selectExpr("doc_id as page_id", "text as url", "text as html"))])
def test_no_rows_give_no_rows(spark, job):
    assert job(documents(spark, [])).count() == 0
