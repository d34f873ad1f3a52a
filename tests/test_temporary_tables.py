"""Intermediate tables are removed with their block, and nothing else is."""

from __future__ import annotations

import os

import pytest

from ledgerline.sources import checkpoint_dir, materialize, temporary_tables


def _stored(spark):
    return set(os.listdir(f"{checkpoint_dir(spark).removeprefix('file:')}/tables"))


def test_tables_are_removed_with_their_block(spark):
    rows = spark.range(3)
    before = materialize(rows, "before")
    known = _stored(spark)
    with temporary_tables(spark):
        outer = materialize(rows, "outer")
        with temporary_tables(spark):
            kept = materialize(materialize(rows, "inner"), "kept", keep=True)
        assert sorted(name.split("-", 1)[1] for name in _stored(spark) - known) == ["kept", "outer"]
        assert outer.count() == 3
    assert {name.split("-", 1)[1] for name in _stored(spark) - known} == {"kept"}
    assert before.count() == kept.count() == 3
    with pytest.raises(ZeroDivisionError), temporary_tables(spark):
        materialize(rows, "failed")
        raise ZeroDivisionError
    assert not any(name.endswith("-failed") for name in _stored(spark))
