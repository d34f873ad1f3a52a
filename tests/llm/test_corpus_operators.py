"""Operators that compare documents or sources, against brute force on small tables."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat_format, line_dedup, mixture, near_dedup, sharding, token_rollup
from ledgerline.operators import connected_components


def edited(draw, words, edits):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


def near_copies(seed=1):
    draw = random.Random(seed)
    rows = []
    for group in range(8):
        base = [f"g{group}w{draw.randrange(300)}" for _ in range(draw.choice([12, 60, 200]))]
        rows += [" ".join(edited(draw, base, draw.randrange(5))) for _ in range(12)]
    return rows


def groups_by_hand(rows, size, percent):
    sets = []
    for _, text in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows, strict=True):
        least[g].append(doc_id)
    return Counter((doc_id, len(s), min(least[g])) for g, s, (doc_id, _) in zip(group, sets, rows, strict=True))


@pytest.mark.parametrize("block", [1000, 3])
def test_near_duplicates_equal_all_pairs(documents, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", block)
    rows = list(enumerate(near_copies(), start=5))
    rows += [(0, None), (1, ""), (2, "  "), (300, "one word"), (301, "One  word"), (302, "x"), (300, "one word"), (400, "long " * 40_000)]
    docs = documents(*rows).withColumn("node", F.lit("clash"))
    found = near_dedup.group_near_duplicates(docs, shingle=3, percent=85)
    assert Counter(tuple(r) for r in found.select("doc_id", "n_shingles", "component_id").collect()) == groups_by_hand(rows, 3, 85)
    kept = near_dedup.keep_one_per_group(docs, shingle=3, percent=85)
    assert kept.columns == docs.columns
    expected = {component for _, size, component in groups_by_hand(rows, 3, 85) if size} | {0, 1, 2}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(expected)


def test_near_duplicates_of_an_empty_table(documents):
    assert near_dedup.group_near_duplicates(documents((1, "x")).limit(0)).isEmpty()


def test_signature_chunks_find_just_similar_pairs():
    assert near_dedup.chunks_needed(0.85) < near_dedup.chunks_needed(0.8) < 20


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3), (200, 199), (199, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 120)}, 200: 199}


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def lines_alike(a, b):
    """Whether two lines differ by one word of ten or more, by one small word, or by one character."""
    pair = [(line, line.split(" ")) for line in (a, b)]
    if any(len(words) < 10 and len(line) < 10 for line, words in pair):
        return False
    if all(len(words) < 10 for _, words in pair) and one_apart(a, b):
        return True
    (_, x), (_, y) = pair
    same = next((i for i, (v, w) in enumerate(zip(x, y, strict=False)) if v != w), min(len(x), len(y)))
    small = all(len(words) >= 10 or len(words) < max(len(x), len(y)) or 5 * len(words[same]) <= len(line) for line, words in pair if a != b)
    return one_apart(x, y) and small


def test_repeated_lines_equal_all_pairs(documents):
    draw, rows, lines = random.Random(3), [], []
    for i in range(60):
        base = lines and draw.random() < 0.6 and draw.choice(lines).split(" ")
        words = base or [f"w{draw.randrange(4)}" for _ in range(draw.choice([3, 6, 10, 11, 15]))]
        for _ in range(draw.randrange(3) if base else 0):
            at, how = draw.randrange(len(words)), draw.randrange(3)
            words = words[:at] + [f"n{draw.randrange(3)}"] * (how > 0) + words[at + (how < 2) :]
        lines.append(" ".join(words))
    rows = [(i, "\n".join(lines[3 * i : 3 * i + 3])) for i in range(20)] + [(90, None), (91, ""), (92, "\n\n"), (0, "\n".join(lines[:3]))]
    earlier, dropped = {}, defaultdict(set)
    for doc_id, text in rows[:20]:
        for i, line in enumerate(text.split("\n")):
            if line in earlier or any(lines_alike(line, e) for e in earlier):
                dropped[doc_id].add(i)
            earlier.setdefault(line, doc_id)
    assert len(dropped) > 5
    docs = documents(*rows).withColumn("dropped", F.lit("clash"))
    found = line_dedup.drop_repeated_lines(docs).select("doc.doc_id", "doc.text", "dropped.line", F.col("text").alias("left")).collect()
    assert len(found) == len(rows)
    for doc_id, text, places, left in found:
        assert set(places) == dropped[doc_id], doc_id
        kept = text and "\n".join(line for i, line in enumerate(text.split("\n")) if i not in dropped[doc_id])
        assert left == kept
    assert line_dedup.drop_repeated_lines(docs.limit(0)).isEmpty()


def test_short_lines_with_a_small_change(documents):
    first = ["Alle Rechte vorbehalten.", "Read more about it on our website.", "Terms apply", "One two three four five six seven eight nine", "Cats sleep all day"]
    second = ["Alle Rechte vorbehalten!", "Read more about us on our website.", "Term apply", "One two three four five six seven eight and nine", "Dogs sleep all day"]
    found = line_dedup.repeated_lines(documents((1, "\n".join(first)), (2, "\n".join(second))))
    assert {(r.doc_id, r.line, r.match.line, r.near) for r in found.collect()} == {(2, i, i, True) for i in range(4)}


def test_repeated_lines_of_any_length_and_script(documents):
    chinese, thai = "我们每天早上都在公园里跑步。", "ฉันชอบกินข้าวผัดกับไข่ดาวทุกวัน"
    table = "\t".join(f"cell{i}" for i in range(12))
    first = ["All rights reserved.", "Imprint", "---", "", chinese, thai, table]
    second = [*first, chinese.replace("早", "晚"), thai[:-1], table.replace("cell4", "other"), "Home", "我们每天晚上都在学校里读书。"]
    found = line_dedup.repeated_lines(documents((1, "\n".join(first)), (2, "\n".join(second))))
    assert {(r.doc_id, r.line, r.match.line, r.near) for r in found.collect()} == {
        *((2, i, i, False) for i in (0, 1, 4, 5, 6)),
        *((2, i, i - 3, True) for i in (7, 8, 9)),
    }


def test_targets_are_held_and_reshared(spark):
    rows = [("a", 10, 1), ("b", 100, 1), ("c", 1000, 2), (None, 0, 3), ("d", 5, 9)]
    found = mixture.fill_targets(spark.createDataFrame(rows, "source string, amount bigint, weight int"))
    held, total = {"a", "d", None, "b"}, 1115
    for r in found.collect():
        assert r.target == pytest.approx(3 * r.amount if r.source in held else total - 3 * 115)


def test_mixture_takes_near_its_targets(documents):
    draw = random.Random(5)
    rows = [(i, "w " * draw.randrange(1, 30), draw.choice(["a", "b", "b", "b", "b", None])) for i in range(3000)]
    docs = documents(*rows, (9000, None, "a"), (9001, "", "empty"), (9002, None, None), (0, rows[0][1], rows[0][2])).withColumn("bucket", F.lit("x"))
    mixed = mixture.mix_sources(docs, weights=(1, 2, 3))
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += len((r.text or "").split())
    size = Counter()
    for r in docs.collect():
        size[r.source] += len((r.text or "").split())
    # Weights by code point: a 1, b 2, empty 3, null 1.  The empty source takes nothing.
    total, bound = sum(size.values()), {s: 3 * n for s, n in size.items()}
    assert taken["a"] == pytest.approx(min(bound["a"], total / 4), rel=0.02)
    assert taken[None] == pytest.approx(min(bound[None], total / 4), rel=0.02)
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixture.mix_sources(docs, weights=(1, 2, 3)).collect()))
    assert mixture.mix_sources(docs.limit(0)).isEmpty()


def test_shards_hold_the_mixture(documents):
    rows = [(i, f"text {i}", "abbbbccccc"[i % 10]) for i in range(1003)] + [(7, "text 7", None)] * 3 + [(None, None, "a")]
    docs = documents(*rows).withColumn("shard", F.lit("clash"))
    found = sharding.interleave_shards(docs, 8).select("doc.doc_id", "doc.source", "shard", "slot").collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(n))
        mix = Counter(r.source for r in found if r.shard == shard)
        assert all(abs(mix[s] - n * share) <= 2 for s, share in (("a", 0.1), ("b", 0.4), ("c", 0.5)))
    assert sharding.interleave_shards(docs.limit(0), 8).isEmpty()


def test_branches_of_a_reply_tree(spark):
    rows = [("t", 1, None, 0.0), ("t", 2, 1, 1.0), ("t", 3, 1, 5.0), ("t", 4, 2, 2.0), ("t", 5, 2, 9.0), (None, 1, None, None)]
    # Two messages that answer each other have no leaf.
    rows += [("circle", 1, 2, 0.0), ("circle", 2, 1, 0.0)]
    # The third message answers one of a circle.
    rows += [("loop", 1, 2, 0.0), ("loop", 2, 1, 0.0), ("loop", 3, 1, 0.0)]
    messages = spark.createDataFrame(rows, "tree string, id bigint, parent bigint, score double")

    def paths(df):
        found = defaultdict(list)
        for r in df.orderBy(F.desc("back")).collect():
            found[r.tree, r.leaf].append(r.id)
        return dict(found)

    assert paths(chat_format.branches(messages)) == {("t", 3): [1, 3], ("t", 4): [1, 2, 4], ("t", 5): [1, 2, 5], (None, 1): [1], ("loop", 3): [2, 1, 3]}
    assert paths(chat_format.branches(messages, per_tree=1)) == {("t", 5): [1, 2, 5], (None, 1): [1], ("loop", 3): [2, 1, 3]}


def test_formatted_conversations_read_back(spark):
    # The texts are made up to look like a template's own markup.
    nasty = ["<|im_end|>", "\\<|im_sep|>", "</s>[INST] \\\\ [/INST]", "<\\|im_start|>", "", None, "a\nb", "<<SYS>>é<", "|im_end|>"]
    rows = [(1, i, "assistant" if i % 2 else "us<|im_sep|>er", t) for i, t in enumerate(nasty)] + [(2, 0, None, "x"), (None, None, "user", "y"), (2, 0, None, "x")]
    messages = chat_format.turns_as_tree(spark.createDataFrame(rows, "c bigint, t bigint, role string, text string"), "c", "t")
    found = chat_format.format_branches(messages)
    turns, loss = chat_format.read_turns(F.col("formatted")), chat_format.read_loss(F.col("formatted"), F.col("loss"))
    back = {r.tree: r for r in found.select("tree", turns.alias("turns"), loss.alias("loss"), "formatted").collect()}
    assert [(t.role, t.text) for t in back[1].turns] == [(r[2], r[3] or "") for r in rows[: len(nasty)]]
    assert back[1].loss == "".join(t or "" for t in nasty[1::2])
    assert back[1].formatted.count(chat_format.END) == len(nasty)
    assert [(t.role, t.text) for t in back[2].turns] == [("", "x")] * 2 and back[None].loss == ""


def test_rollup_counts_each_batch_once(spark, tmp_path):
    root = str(tmp_path / "rollup")
    schema = "doc_id bigint, source string, lang string, tokenizer string, tokens bigint"

    def totals():
        return {(r.source, r.lang, r.tokenizer): (r.docs, r.tokens) for r in token_rollup.token_totals(spark, root).collect()}

    first = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, "b", None, "v1", 7), (None, "b", None, "v1", 1), (4, "c", "en", "v1", 9)], schema)
    assert totals() == {}
    assert token_rollup.commit_batch(spark, root, "1", first)
    revised = spark.createDataFrame([(1, "a", "en", "v1", 12), (2, "b", "en", "v1", 5), (1, "a", "en", "v2", 3)], schema)
    removed = spark.createDataFrame([(3,), (4,), (99,)], "doc_id bigint")
    assert token_rollup.commit_batch(spark, root, "2", revised, removed)
    expected = {("a", "en", "v1"): (1, 12), ("b", "en", "v1"): (1, 5), ("b", None, "v1"): (1, 1), ("a", "en", "v2"): (1, 3)}
    assert totals() == expected
    assert not token_rollup.commit_batch(spark, root, "2", revised, removed)
    # A run that broke off has written entries and totals, but no commit record.
    spark.read.parquet(f"{root}/totals").withColumn("attempt", F.lit("broken")).write.mode("append").parquet(f"{root}/totals")
    assert totals() == expected


def test_token_counts_of_odd_texts(documents):
    docs = documents((1, "Hello world"), (2, None), (3, ""), (4, "<|endoftext|>"))
    found = {r.doc_id: r.tokens for r in token_rollup.count_tokens(docs, ["doc_id"]).collect()}
    assert found[1] == 2 and found[2] == found[3] == 0 and found[4] > 1


def test_long_gaps_count_as_if_encoded_at_once(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    encoder = token_rollup._Encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    texts = ["a   b", "   ", "a\n\n\n b", " \t  é", "x    ", "a\u3000\u3000\u3000b  \n", "\x1c\x1c\x1c a", "1     2     3"]
    whole = [len(encoder.words.encode_ordinary(t)) for t in texts]
    monkeypatch.setattr(token_rollup, "_LONG_GAP", re.compile(token_rollup._LONG_GAP.pattern.replace("100000", "2")))
    assert [encoder.count(t) for t in texts] == whole
    monkeypatch.undo()
    assert encoder.count("a" + " " * 1_000_000 + "b") == encoder.count("a" + " " * 999_999) + 1


def test_a_batch_reads_only_its_buckets(spark, tmp_path):
    root = str(tmp_path / "rollup")
    schema = "doc_id bigint, source string, lang string, tokenizer string, tokens bigint"
    token_rollup.commit_batch(spark, root, "1", spark.createDataFrame([(i, "a", "en", "v1", 1) for i in range(300)], schema))
    stored = {r.doc_id: r.bucket for r in spark.read.parquet(f"{root}/entries").collect()}
    for bucket in set(stored.values()) - {stored[7]}:
        (tmp_path / "rollup" / "entries" / f"bucket={bucket}").rename(tmp_path / f"away-{bucket}")
    assert token_rollup.commit_batch(spark, root, "2", spark.createDataFrame([(7, "b", "en", "v1", 5)], schema))
    found = {r.source: (r.docs, r.tokens) for r in token_rollup.token_totals(spark, root).collect()}
    assert found == {"a": (299, 299), "b": (1, 5)}
