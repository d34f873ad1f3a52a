"""Fingerprints and the search for near ones."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from ledgerline.llm import simhash
from pyspark.sql import functions as F


def test_few_changes_move_few_bits():
    draw = random.Random(1)
    words = [[f"w{draw.randrange(10**6)}" for _ in range(300)] for _ in range(2)]
    texts = [" ".join(words[0]), " ".join([*words[0][:-3], "a", "b", "c"]), " ".join(words[0][:150] + words[1][:150]), " ".join(words[1])]
    prints = simhash.fingerprint_texts(pa.array([*texts, texts[0].upper(), None, "", " - "]))
    bits = [int(sum(int(x ^ y).bit_count() if x ^ y >= 0 else (int(x ^ y) + 2**64).bit_count() for x, y in zip(prints[0], p))) for p in prints]
    assert bits[0] == bits[4] == 0
    assert 0 < bits[1] < 30 < bits[2] < 105 < bits[3] < 160
    assert not prints[5:].any()


def test_a_text_has_one_fingerprint_in_any_company():
    draw = random.Random(2)
    texts = [" ".join(f"w{draw.randrange(99)}" for _ in range(draw.choice([1, 3, 40, 6000]))) for _ in range(120)]
    together = simhash.fingerprint_texts(pa.array(texts))
    assert all((simhash.fingerprint_texts(pa.array([t]))[0] == p).all() for t, p in zip(texts, together))


@pytest.mark.parametrize("radius", [0, 3, 7, 12])
def test_search_finds_every_near_fingerprint_once(spark, radius):
    draw = random.Random(radius)

    def signed(value):
        return [(value >> 64 * i & 2**64 - 1) - (value >> 64 * i + 63 & 1) * 2**64 for i in range(simhash.PARTS)]

    values = set()
    for centre in (0, draw.getrandbits(256)):
        for _ in range(70):
            values.add(centre ^ sum(1 << b for b in draw.sample(range(256), draw.randint(0, radius + 1))))
    values = sorted(values)
    asked = values[::3]
    table = spark.createDataFrame([(signed(v), str(v)) for v in values], "fingerprint array<bigint>, name string")
    names = [str(v) for v in asked]
    found = simhash.near_fingerprints(table.filter(F.col("name").isin(names)), table, radius)
    pairs = found.join(table.select(F.col("fingerprint").alias("query"), F.col("name").alias("asked")), "query").collect()
    truth = sorted((str(a), str(b), (a ^ b).bit_count()) for a in asked for b in values if (a ^ b).bit_count() <= radius)
    assert sorted((r.asked, r.name, r.distance) for r in pairs) == truth


def test_extra_columns_and_no_rows(spark):
    schema = "text string, fingerprint string, doc string"
    made = simhash.fingerprint_documents(spark.createDataFrame([("one two", "x", "y")], schema), ["fingerprint", "doc"]).first()
    assert (made.doc.fingerprint, made.doc.doc, len(made.text)) == ("x", "y", simhash.PARTS)
    assert simhash.fingerprint_documents(spark.createDataFrame([], schema), ["doc"]).isEmpty()
