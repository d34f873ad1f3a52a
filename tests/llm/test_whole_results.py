"""Copies, missing ids, missing labels and large benchmarks leave results whole."""

from __future__ import annotations

import os
import random
import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import chat_format, decontaminate, language_id, near_dedup, secret_scan
from ledgerline.sources import checkpoint_dir

WORDS = [f"word{i}" for i in range(60)]
NEAR = [" ".join([*WORDS, end]) for end in ("one", "two", "three")]


def test_one_near_copy_stays_without_unique_ids(documents):
    other = [" ".join(reversed(text.split())) for text in NEAR]
    rows = [(None, t) for t in NEAR] + [(5, t) for t in other] + [(5, other[0]), (7, None), (7, "")]
    kept = near_dedup.keep_one_per_group(documents(*rows)).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["5", "7", "7", "None"]


def test_copies_do_not_weigh_on_a_language(documents):
    texts = [(i, f"the cat number {i} sat on the mat") for i in range(5)]
    copies = [(i, "zzz xxx qqq") for i in range(10, 60)]
    once = language_id.learn_prototypes(documents(*texts, copies[0]))
    often = language_id.learn_prototypes(documents(*texts, *copies))
    assert np.allclose(once["en"], often["en"])


def test_documents_stay_where_no_language_is_labelled(spark, documents):
    docs = documents((1, "Some text."), (2, "123 --"), (3, None)).withColumn("lang", F.lit(None).cast("string"))
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_value_in_many_repositories_of_one_owner_is_an_example(documents):
    # Both values are made up for this test.
    common, rare = "Ab1Cd2Ef3Gh4Ij5Kl6Mn7Op8", "Zy9Xw8Vu7Ts6Rq5Po4Nm3Lk2"
    docs = documents(*[(i, f"see {common}", "hot") for i in range(20)], (90, f"see {rare}", "hot"))
    found = secret_scan.scan_secrets(docs, ["doc_id"], "doc_id", "source").filter(F.size("spans") > 0).collect()
    assert [(r.doc.doc_id, r.spans[0].n_repos, r.spans[0].live) for r in found] == [(90, 1, True)]


def test_plan_holds_one_benchmark_block(spark, documents):
    items = spark.createDataFrame([(i, " ".join(f"{w}x{i}" for w in WORDS[:12])) for i in range(4)], "item_id bigint, text string")
    docs = documents(*[(r.item_id, r.text) for r in items.collect()])
    found = decontaminate.find_matches(docs, items, block_bytes=150)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert all([m.item_id for m in r.matches] == [str(r.doc.doc_id)] for r in found.collect())


def test_rows_of_one_turn_follow_their_whole_text(spark):
    # Made-up chat turns that only differ behind a long common beginning.
    texts = ["a" * 64, *["a" * 70 + end for end in "bcdefgh"]]
    rows = spark.createDataFrame([(1, 0, "user", t) for t in reversed(texts)], "conv_id bigint, turn bigint, role string, text string")
    after = {r.parent: r for r in chat_format.turns_as_tree(rows, "conv_id", "turn").collect()}
    found, at = [], None
    while at in after:
        found.append(after[at].text)
        at = after[at].id
    assert found == texts


def test_pipeline_runs_whole(spark, tmp_path):
    draw = random.Random(4)
    words = {"en": "the of and to in is that it was for".split(), "de": "der die und in den von zu das mit sich".split()}
    leak = " ".join(f"benchmark{i}" for i in range(12))
    rows = []
    for i in range(120):
        lang = draw.choice(["en", "de"])
        text = " ".join(f"{draw.choice(words[lang])} {lang}{draw.randrange(10**6)}" for _ in range(40))
        rows.append((i, text, lang, f"s{i % 3}", "old"))
    rows += [(200, rows[0][1] + " more", "en", "s1", "old"), (201, rows[3][1] + " " + leak, "en", "s0", "old"), (202, "12 34 -", None, "s0", "old"), (203, None, "en", None, "old")]
    # The documents have a column of their own that is called like one of the result.
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, shard string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    tables = f"{checkpoint_dir(spark).removeprefix('file:')}/tables"
    before = set(os.listdir(tables)) if os.path.exists(tables) else set()
    found = corpus_pipeline.run(spark, folder)
    left = sorted(name.split("-", 1)[1] for name in set(os.listdir(tables)) - before)
    assert left == sorted(name for name, _ in corpus_pipeline.STAGES)
    assert found.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
    kept = found.collect()
    ids = {r.doc_id for r in kept}
    assert not ids & {202, 203} and not any(leak in r.text for r in kept) and not {0, 200} <= ids
    places = sorted((r.shard, r.slot) for r in kept)
    sizes = [sum(s == shard for s, _ in places) for shard in range(8)]
    assert max(sizes) - min(sizes) <= 1 and places == [(s, i) for s, n in enumerate(sizes) for i in range(n)]


def test_secrets_of_long_texts_equal_plain_search():
    # Made-up keys and opaque values.
    draw = random.Random(6)
    pieces = ["token=abcdef12", "AKIA" + "B" * 16, "0123456789abcdef" * 2, "aB3" * 9, "aB3/" * 6 + "=", " ", "\n", "secret: x", "pAssword = "]
    for _ in range(300):
        text = "".join(draw.choices(pieces, k=12))
        found = secret_scan.candidates(text)
        known = [(s, e) for s, kind, e, _ in found if kind < 3]
        runs = [m for m in secret_scan._RUN.finditer(text) if secret_scan._MIXED.match(m[0])]
        free = [(m.start(), m.end()) for m in runs if not any(s < m.end() and m.start() < e for s, e in known)]
        assert [(s, e) for s, kind, e, _ in found if kind == 3] == free
    began = time.process_time()
    assert len(secret_scan.candidates(" ".join(pieces) * 80_000)) > 300_000
    assert time.process_time() - began < 30
