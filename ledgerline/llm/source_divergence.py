"""Compare the vocabulary of each source with that of its language and of its other sources.

Terms are counted under fixed-width digests.  The counts' table also holds the
terms themselves, but shuffles for counting read only the digests; texts are
read back to find digests that several terms share, which are then counted
term by term, and to name the few terms that are returned.

Probabilities are whole billionths with one occurrence added to every term, and
the divergence of p from q is the sum of ``(p - q)^2 / q``, rounded down term by
term, so that results are the same on every cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import LETTER_BYTES, slices, split_strings
from ledgerline.sources import materialize

#: Terms in fewer documents of a language than this are left out.
MIN_DOCS = 3
#: Terms returned for each source.
TOP_TERMS = 200
#: Text bytes counted together; more make fewer rows and need more memory.
_COUNTED_BYTES = 16 << 20
#: Most terms whose texts are looked up by sending their digests to every task.
BROADCAST_DIGESTS = 1_000_000

_COUNTED = "lang string, source string, term string, n bigint, docs bigint"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source of a slice has each term, and in how many documents."""
    for batch in batches:
        for part in slices(batch, "text", _COUNTED_BYTES):
            names: dict[tuple[str, str], int] = {}
            langs, sources = part.column("lang").to_pylist(), part.column("source").to_pylist()
            group = np.array([names.setdefault(key, len(names)) for key in zip(langs, sources)], np.int64)
            terms, text = split_strings(part.column("text"), LETTER_BYTES)
            terms = terms.dictionary_encode()
            size = max(len(terms.dictionary), 1)
            in_text, counts = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
            in_group = group[in_text // size] * size + in_text % size
            order = np.argsort(in_group, kind="stable")
            found, first = np.unique(in_group[order], return_index=True)
            n = np.add.reduceat(counts[order], first) if len(first) else counts
            docs = np.diff(first, append=len(order))
            lang, source = (pa.array([key[i] for key in names], pa.string()) for i in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [lang.take(pa.array(found // size)), source.take(pa.array(found // size)), terms.dictionary.take(pa.array(found % size)), pa.array(n), pa.array(docs)],
                ["lang", "source", "term", "n", "docs"],
            )


def _kept_terms(counted: DataFrame, min_docs: int) -> DataFrame:
    """Terms in enough documents of a language: ``n`` there, and for each source that has them (``sources``)."""
    by_source = counted.groupBy("lang", "digest", "shared", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    sources = F.collect_list(F.struct("source", "n")).alias("sources")
    by_lang = by_source.groupBy("lang", "digest", "shared").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), sources)
    return by_lang.filter(F.col("docs") >= min_docs).drop("docs")


def count_vocabulary(documents: DataFrame, min_docs: int = MIN_DOCS, digest_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """The terms that each language keeps, and the names of their digests.

    The first table has ``lang``, ``digest``, ``shared``, ``n`` and ``sources``
    (``source`` and ``n``), the second ``digest`` and ``term``.  Where several
    terms have one digest, ``shared`` holds the term itself; elsewhere it is null.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")], text)
    digest = F.shiftright(F.xxhash64("term"), 64 - digest_bits).alias("digest")
    counted = materialize(rows.mapInArrow(_count_terms, _COUNTED).select("*", digest), "term-counts")
    whole = counted.withColumn("shared", F.lit(None).cast("string"))
    kept = materialize(_kept_terms(whole, min_docs), "kept-terms")

    digests = kept.select("digest").distinct()
    if kept.count() <= BROADCAST_DIGESTS:
        digests = F.broadcast(digests)
    texts = counted.select("digest", "term").join(digests, "digest", "left_semi")
    names = texts.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last"))
    names = materialize(names, "term-names")
    several = names.filter("term <> last").select("digest")
    if not several.isEmpty():
        apart = counted.join(several, "digest", "left_semi").withColumn("shared", F.col("term"))
        kept = kept.join(several, "digest", "left_anti").unionByName(_kept_terms(apart, min_docs))
        kept = materialize(kept, "kept-terms")
    return kept, names.select("digest", "term")


def _share(n: Column | int, total: Column, terms: Column) -> Column:
    """Billionths of ``total`` that ``n`` occurrences are, with one more for each term; at least 1."""
    one_more = (F.lit(n) if isinstance(n, int) else n) + F.lit(1)
    scaled = F.lit(1_000_000_000).cast("decimal(10,0)") * one_more.cast("decimal(20,0)")
    return F.when(terms > 0, F.call_function("div", scaled, (total + terms).cast("decimal(20,0)")) + 1)


def _apart(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _source_pairs(groups: DataFrame, present: DataFrame) -> DataFrame:
    """The divergence of each source from each other source of its language, over all kept terms.

    All terms are first taken as if only one of both sources had them, which
    needs no more than how many terms each source has how often.  Terms that
    both have are then set right.
    """
    often = present.groupBy("lang", "source", "p").agg(F.count("*").alias("times"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("q"))
    one_sided = often.join(other, "lang").filter("source <> item")
    own = one_sided.select("lang", "source", "item", (F.col("times") * _apart("p", "q")).alias("value"))
    theirs = one_sided.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), (F.col("times") * _apart("q", "p")).alias("value"))
    neither = groups.join(other, "lang").filter("source <> item")
    missing = F.col("terms") - F.col("own_terms")
    base = neither.select("lang", "source", "item", F.coalesce(missing * _apart("absent", "q"), F.lit(0)).alias("value"))
    fewer = groups.select("lang", F.col("source").alias("item"), "absent", "own_terms").join(groups.select("lang", "source", F.col("absent").alias("p")), "lang")
    less = fewer.filter("source <> item").select("lang", "source", "item", F.coalesce(-F.col("own_terms") * _apart("p", "absent"), F.lit(0)).alias("value"))

    has = F.array_sort(F.collect_list(F.struct("source", "p", "absent"))).alias("has")
    both = present.groupBy("lang", "digest", "shared").agg(has).select("lang", "has", F.explode("has").alias("a"))
    both = both.select("lang", "a", F.explode("has").alias("b")).filter("a.source <> b.source")
    both = both.selectExpr("lang", "a.source", "b.source item", "a.p", "a.absent p0", "b.p q", "b.absent q0")
    more = _apart("p", "q") - _apart("p", "q0") - _apart("p0", "q") + _apart("p0", "q0")
    right = both.select("lang", "source", "item", more.alias("value"))
    parts = own.union(theirs).union(base).union(less).union(right)
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _top_terms(present: DataFrame, names: DataFrame, top: int) -> DataFrame:
    """The terms that most set each source apart from its language.

    Only terms at or above the last place are named, as ties are settled by name.
    """
    above = present.filter("p > q").select("lang", "source", "digest", "shared", _apart("p", "q").alias("value"))
    group = Window.partitionBy("lang", "source")
    place = F.row_number().over(group.orderBy(F.desc("value")))
    last = above.select("lang", "source", "value").withColumn("place", place).filter(F.col("place") <= top)
    last = last.groupBy("lang", "source").agg(F.min("value").alias("last"))
    named = above.join(last, ["lang", "source"]).filter("value >= last").join(names, "digest")
    named = named.select("lang", "source", F.coalesce("shared", "term").alias("item"), "value")
    rank = F.row_number().over(group.orderBy(F.desc("value"), "item"))
    return named.withColumn("rank", rank).filter(F.col("rank") <= top)


def compare_sources(documents: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS, digest_bits: int = 64) -> DataFrame:
    """How far each source's vocabulary is from others, and by which terms.

    ``documents`` has ``text``, ``lang`` and ``source``; nulls count as empty
    text.  A term is a run of letters and characters beyond ASCII, with A-Z
    lower-cased.  Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and
    ``rank``.  In part ``pair`` each other source of the language is an item; in
    part ``term`` the terms that the source uses more than its language does,
    down to rank ``top``.  A source without terms is compared as well; without
    any kept term in a language, its values are 0.  Fewer ``digest_bits`` only
    make terms share digests more often; the result is the same.
    """
    kept, names = count_vocabulary(documents, min_docs, digest_bits)
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_n"))
    entries = kept.select("lang", "digest", "shared", F.col("n").alias("in_lang"), F.explode("sources").alias("s")).select("*", "s.*").drop("s")
    used = entries.groupBy("lang", "source").agg(F.count("*").alias("own_terms"), F.sum("n").alias("own_n"))
    groups = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    groups = groups.join(used, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    groups = groups.withColumn("absent", _share(0, F.col("own_n"), F.col("terms")))
    groups = materialize(groups, "sources")
    present = entries.join(groups, ["lang", "source"]).select(
        "lang", "source", "digest", "shared", "absent",
        _share(F.col("n"), F.col("own_n"), F.col("terms")).alias("p"),
        _share(F.col("in_lang"), F.col("lang_n"), F.col("terms")).alias("q"),
    )
    present = materialize(present, "term-shares")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = _source_pairs(groups, present).withColumn("rank", rank)
    parts = [df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, df in (("pair", pairs), ("term", _top_terms(present, names, top)))]
    return parts[0].union(parts[1])
