"""Drop lines that repeat an earlier line of the corpus, but for one word or character at most.

Equal lines are found by hash.  For near matches every line has a deletion
neighbourhood: one key for each word left out, and one for each gap between
words, made of the words that remain and the place.  Two lines share a key
exactly if one word is exchanged, added or missing between them, and so does
every pair of lines with that key.  It is therefore enough to compare each line
with the earliest of its key, and no pairs are listed.

A neighbourhood has as many keys as the line has words.  Only lines that share
their first or second half with another line can have a near match, so the
neighbourhood is spelled out for these alone.

In a short line one word can be most of it.  There a word is only left out if it
takes a small share of the line's characters.  Short lines have a second
neighbourhood, with characters in the place of words, for small changes inside
long words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources import materialize

#: Lines without any letter or digit are markup or blank, and always stay.
_HOLDS_WORD = r"[\p{L}\p{N}]"
#: Characters of scripts without spaces between words, from Thai to Myanmar, Khmer, and Chinese and Japanese.
_UNSPACED = r"\u0E00-\u109F\u1780-\u17FF\u2E80-\u312F\u3190-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
#: In lines of so many words any one may differ; shorter lines are compared by their characters too.
LONG_WORDS = 10
#: Short lines need so many characters for one of them to differ.
MIN_NEAR_CHARS = 10
#: A word that differs between short lines is at most this part of each: one in so many characters.
WORD_PART = 5
#: Lines to look at more closely that are sent to every task; beyond it all lines are shuffled.
BROADCAST_LINES = 250_000


def _spaced(line: Column) -> Column:
    """The line with single spaces for tabs and fixed spaces, and one behind each character of a script without spaces."""
    cut = F.regexp_replace(line, rf"[\t\u00A0]|(?<=[{_UNSPACED}])(?=.)", " ")
    # Most lines are plain and need no search.
    beyond_ascii = F.octet_length(line) > F.char_length(line)
    return F.when(F.contains(line, F.lit("\t")) | (beyond_ascii & line.rlike(rf"[\u00A0{_UNSPACED}]")), cut).otherwise(line)


def _half_keys(line: Column, n: Column) -> Column:
    """Hashes of a line's first and last words.

    Lines of n words and of n or n + 1 words, with one edit between them, share
    their first or their last ``n div 2`` words; which line is longer is not
    known, so both lengths that may apply are used.
    """
    keys = []
    for words in (F.floor(n / 2), F.floor((n - 1) / 2)):
        k = words.cast("int")
        keys.append(F.xxhash64(F.lit("first"), k, F.call_function("substring_index", line, F.lit(" "), k)))
        keys.append(F.xxhash64(F.lit("last"), k, F.call_function("substring_index", line, F.lit(" "), -k)))
    return F.array_distinct(F.array(*keys))


def _corpus_lines(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    lines = documents.select(F.col(f"`{doc_id}`").alias("doc_id"), F.posexplode(F.split(F.col(f"`{text}`"), "\n")).alias("line", "content"))
    lines = lines.filter(F.col("content").rlike(_HOLDS_WORD))
    place, digest, words = F.struct("doc_id", "line").alias("place"), F.xxhash64("content").alias("hash"), _spaced(F.col("content")).alias("words")
    spaces = F.octet_length("words") - F.octet_length(F.replace("words", F.lit(" "), F.lit("")))
    return lines.select(place, digest, "content", words).withColumn("n", spaces + 1)


def _with_partner_halves(lines: DataFrame) -> DataFrame:
    """``hash``, ``n`` and ``longer`` of lines that share a half; longer: whether one of those has more words."""
    halves = lines.select("hash", "n", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high"), F.max("n").alias("most"))
    shared = shared.filter("low < high").select("half", "most")
    return halves.join(shared, "half").groupBy("hash").agg(F.max("n").alias("n"), (F.max("most") > F.max("n")).alias("longer"))


def _neighbourhood(lines: DataFrame) -> DataFrame:
    """One row for each key of each line: ``key``, ``at`` (the place of the word left out, or of a gap).

    Words longer than ``widest`` are not left out.
    """
    columns = ["hash", "by_char", "place", "longer", "widest"]
    words = lines.select(*columns, F.posexplode(F.split("content", " ")).alias("at", "word"))
    # A word's hash depends on its place; words behind the one left out move up by one.
    words = words.withColumn("here", F.xxhash64("at", "word")).withColumn("moved", F.xxhash64(F.col("at") - 1, "word"))
    line = Window.partitionBy("hash", "by_char").orderBy("at")
    before = F.coalesce(F.bit_xor("here").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    behind = F.coalesce(F.bit_xor("moved").over(line.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    whole = F.bit_xor("here").over(line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    last = F.lead("at").over(line).isNull()
    small = F.coalesce(F.char_length("word") <= F.col("widest"), F.lit(True))
    keys = words.select(*columns, "at", before.bitwiseXOR(behind).alias("less"), whole.alias("whole"), last.alias("last"), small.alias("small"))
    out = F.when(F.col("small"), F.struct(F.col("less").alias("left"), "at"))
    gap = F.when(F.col("longer"), F.struct(F.col("whole").alias("left"), "at"))
    end = F.when(F.col("longer") & F.col("last"), F.struct(F.col("whole").alias("left"), (F.col("at") + 1).alias("at")))
    keys = keys.select("hash", "by_char", "place", F.explode(F.array_compact(F.array(out, gap, end))).alias("key"))
    return keys.select("hash", "by_char", "place", "key.at", F.xxhash64("key.left", "key.at", "by_char").alias("key"))


def one_word_apart(a: Column, b: Column, at: Column) -> Column:
    """Whether two different lines are equal but for one word, exchanged, added or missing at place ``at``."""

    def words(line: Column) -> Column:
        return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1

    def part(line: Column, n: Column) -> Column:
        return F.call_function("substring_index", line, F.lit(" "), n.cast("int"))

    behind = F.greatest(words(a), words(b)) - 1 - at
    near = F.abs(words(a) - words(b)) <= 1
    return near & (part(a, at) == part(b, at)) & (part(a, -behind) == part(b, -behind))


def _short_lines(lines: DataFrame) -> DataFrame:
    """Short lines to compare by word, and those of them to compare by character too."""
    short = lines.filter("short IS NOT NULL").groupBy("hash").agg(F.min(F.struct("place", "n", "short")).alias("line"))
    short = materialize(short.select("hash", "line.*"), "short-lines")
    # Spaces are characters like others here, and a single space separates all.
    chars = F.regexp_replace(F.translate("short", " ", "\n"), r"(?s)(.)(?=.)", "$1 ")
    by_char = short.filter(F.col("n") < LONG_WORDS).select("hash", "place", chars.alias("content"), F.char_length("short").alias("n"))
    partners = _with_partner_halves(by_char.select("hash", "n", _half_keys(F.col("content"), F.col("n")).alias("halves")))
    by_char = by_char.drop("n").join(partners, "hash")
    widest = F.when(F.col("n") < LONG_WORDS, F.floor(F.char_length("short") / WORD_PART))
    words = _spaced(F.col("short")).alias("content")
    by_word = short.select("hash", F.lit(False).alias("by_char"), "place", words, F.lit(True).alias("longer"), widest.alias("widest"))
    none = F.lit(None).cast("bigint").alias("widest")
    return by_word.union(by_char.select("hash", F.lit(True), "place", "content", "longer", none))


def _near_matches(documents: DataFrame, lines: DataFrame, firsts: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``hash`` of each line with an earlier line one word or character apart, and the earliest such ``match``."""
    # Lines of LONG_WORDS words are partners of longer ones here, and of shorter ones among the short lines.
    chosen = _with_partner_halves(lines.filter("halves IS NOT NULL")).filter(F.col("n") > LONG_WORDS).drop("n")
    chosen = materialize(chosen.join(firsts.select("hash", F.col("first").alias("place")), "hash"), "lines-with-shared-halves")
    # Such lines are few, so their words are picked where they are read.
    if chosen.count() <= BROADCAST_LINES:
        chosen = F.broadcast(chosen)
    contents = _corpus_lines(documents, doc_id, text).select("hash", "place", "content")
    long = contents.join(chosen, ["hash", "place"]).dropDuplicates(["hash"])
    long = long.select("hash", F.lit(False).alias("by_char"), "place", _spaced(F.col("content")).alias("content"), "longer", F.lit(None).cast("bigint").alias("widest"))
    near = materialize(long.union(_short_lines(lines)), "near-lines")
    keys = materialize(_neighbourhood(near), "neighbourhoods")
    first = keys.groupBy("key").agg(F.min("place").alias("match"), F.max("place").alias("latest")).filter("match < latest")
    found = keys.join(first, "key").filter("match < place").groupBy("hash", "by_char").agg(F.min(F.struct("match", "at")).alias("found"))
    pairs = found.join(near.select("hash", "by_char", "content"), ["hash", "by_char"]).join(
        near.select(F.col("place").alias("match"), F.col("by_char").alias("alike"), F.col("content").alias("other")),
        (F.col("found.match") == F.col("match")) & (F.col("by_char") == F.col("alike")),
    )
    pairs = pairs.filter(one_word_apart(F.col("content"), F.col("other"), F.col("found.at")))
    return pairs.groupBy("hash").agg(F.min("match").alias("match"))


def repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The lines to drop: ``doc_id``, ``line`` (from 0), and ``match``, the place of an earlier line like it.

    Lines are parts between newlines, in the order of id and line, and words
    are parts between single spaces or tabs; in scripts without spaces every
    character is one.  Of equal lines the earliest stays, unless a still
    earlier line is one word apart.  Lines below :data:`LONG_WORDS` words need
    :data:`MIN_NEAR_CHARS` characters for that; they match if the word is at
    most one in :data:`WORD_PART` of each line's characters, or if a single
    character is exchanged, added or missing.  Lines without letters and digits
    always stay.  Rows that share an id count as one document; those without an
    id come first.  Documents without text have no lines.
    """
    lines = _corpus_lines(documents, doc_id, text)
    halves = F.when(F.col("n") >= LONG_WORDS, _half_keys(F.col("words"), F.col("n")))
    comparable = (F.col("n") == LONG_WORDS) | ((F.col("n") < LONG_WORDS) & (F.char_length("content") >= MIN_NEAR_CHARS))
    short = F.when(comparable, F.col("content"))
    lines = materialize(lines.select("place", "hash", "n", halves.alias("halves"), short.alias("short")), "lines")
    firsts = lines.groupBy("hash").agg(F.min("place").alias("first"), F.max("place").alias("latest"))
    near = _near_matches(documents, lines, firsts, doc_id, text)
    judged = firsts.join(near, "hash", "left").filter("match IS NOT NULL OR first < latest")
    dropped = lines.select("hash", "place").join(judged, "hash").filter("match IS NOT NULL OR first < place")
    return dropped.select("place.*", F.coalesce("match", "first").alias("match"), F.col("match").isNotNull().alias("near")).distinct()


def drop_repeated_lines(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without their repeated lines, and with ``dropped``: each dropped line and its match.

    Returns ``doc`` (the document's row as it was), ``text`` (what is left, null
    without text) and ``dropped``, sorted by line.
    """
    dropped = repeated_lines(documents, doc_id, text).groupBy("doc_id").agg(
        F.array_sort(F.collect_list(F.struct("line", "match", "near"))).alias("dropped")
    )
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("doc"))
    none = F.array().cast(dropped.schema["dropped"].dataType)
    joined = rows.join(dropped, F.col("doc")[doc_id].eqNullSafe(F.col("doc_id")), "left")
    joined = joined.select("doc", F.coalesce("dropped", none).alias("dropped"))
    lines = F.split(F.col("doc")[text], "\n")
    kept = F.filter(lines, lambda _, i: ~F.array_contains("dropped.line", i))
    left = F.when(F.size("dropped") == 0, F.col("doc")[text]).otherwise(F.array_join(kept, "\n"))
    return joined.select("doc", left.alias("text"), "dropped")
