"""Jobs that apply the corpus operators to the tables of a data folder.

Each takes ``(spark, folder)`` and returns a compact report with one row per
document, conversation or total; the operators themselves return texts, spans
and tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat_format,
    decontaminate,
    language_id,
    line_dedup,
    mixture,
    near_dedup,
    prefix_trie,
    quality_rules,
    secret_scan,
    sharding,
    simhash,
    source_divergence,
)
from ledgerline.sources import materialize


def _read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet").select(*columns)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain benchmark passages, from which items, and how many words of them."""
    found = decontaminate.find_matches(
        _read(spark, folder, "documents", "doc_id", "text"), _read(spark, folder, "benchmark", "item_id", "text")
    )
    items = F.array_sort(F.array_distinct("matches.item_id"))
    hit = decontaminate.hit_words(F.col("matches"))
    return found.select(
        "doc.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.n_words"), F.lit(0)).alias("longest_match"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, and which document of a group to keep."""
    groups = near_dedup.group_near_duplicates(_read(spark, folder, "documents", "doc_id", "text"), shingle=3, percent=85)
    return groups.select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document by its text alone, learned from four fifths of the labelled documents."""
    documents = _read(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    prototypes = language_id.learn_prototypes(documents.filter(~held_out))
    keep = F.struct("doc_id", held_out.alias("held_out"))
    return language_id.identify(documents, prototypes, keep=keep).select("doc.*", "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document; a document stands for a repository, and its source for the owner."""
    documents = _read(spark, folder, "documents", "doc_id", "source", "text")
    found = secret_scan.scan_secrets(documents, keep=["doc_id"], repo="doc_id", owner="source")
    kinds = F.array(*[F.lit(k) for k in secret_scan.KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    def count(keep: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("spans", keep)).cast("bigint")

    def of_kind(i: int) -> Callable[[Column], Column]:
        return lambda s: s["kind"] == i

    base = F.filter("spans", lambda s: s["kind"] < len(secret_scan.BASE_KINDS))
    return found.select(
        "doc.doc_id",
        *[count(of_kind(i)).alias(f"n_{kind}") for i, kind in enumerate(secret_scan.BASE_KINDS)],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        F.coalesce(F.array_max("spans.n_repos"), F.lit(0)).alias("most_repos"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document, and whether it passes the quality rules of its language."""
    documents = _read(spark, folder, "documents", "doc_id", "lang", "text")
    labels = _read(spark, folder, "labels", "doc_id", "quality", "toxic")
    labels = labels.select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("good"))
    judged = quality_rules.filter_by_rules(quality_rules.measure(documents, ["doc_id", "lang"]), labels)
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_cutoffs")
    return judged.select("doc.doc_id", *columns)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture takes of each document, with sources weighing 1, 2 and 3 in turn."""
    documents = _read(spark, folder, "documents", "doc_id", "source", "text")
    bucket = mixture.seeded_bucket(F.col("doc_id"), F.col("text"), seed=0)
    sized = documents.select("doc_id", "source", mixture.word_count(F.col("text")).alias("size"), bucket.alias("bucket"))
    sized = materialize(sized, "document-sizes")
    plan = mixture.plan_mixture(sized, weights=(1, 2, 3)).withColumnRenamed("source", "of")
    return sized.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * mixture.repetitions()).alias("taken")
    )


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document among eight shards with equal mixtures."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 1
    documents = _read(spark, folder, "documents", "doc_id", "source", "text").select(
        "doc_id", "source", size.alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")
    )
    placed = sharding.interleave_shards(materialize(documents, "document-sizes"), shards=8, text="text_crc32")
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc.doc_id", "doc.size", "doc.text_crc32", law, "shard", "slot", grown)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of each document that repeat an earlier line, and where that line stands."""
    documents = _read(spark, folder, "documents", "doc_id", "text")
    found = line_dedup.repeated_lines(documents).withColumnRenamed("doc_id", "id").groupBy("id")
    dropped = found.agg(F.array_sort(F.collect_list(F.struct("line", "match", "near"))).alias("dropped"))
    joined = documents.select("doc_id").join(dropped, F.col("doc_id").eqNullSafe(F.col("id")), "left")
    near = F.filter("dropped", lambda d: d["near"])
    return joined.withColumn("dropped", F.coalesce("dropped", F.array().cast(dropped.schema["dropped"].dataType))).select(
        "doc_id",
        F.size("dropped").cast("bigint").alias("n_dropped"),
        F.size(near).cast("bigint").alias("n_near"),
        "dropped.line",
        F.col("dropped.match.doc_id").alias("match_doc_id"),
        F.col("dropped.match.line").alias("match_line"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of each conversation as read back from its formatted text and loss mask."""
    formatted = chat_format.format_branches(chat_format.turns_as_tree(conversations, "conv_id", "turn"))
    turns = chat_format.read_turns(F.col("formatted"))
    as_text = F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = chat_format.read_loss(F.col("formatted"), F.col("loss"))
    return formatted.select(
        F.col("tree").alias("conv_id"),
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(as_text, ""), 256).alias("turns_sha256"),
        F.char_length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("bigint").alias("formatted_chars"),
    )


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of a language's sources are apart, and by which terms each stands out."""
    return source_divergence.compare_sources(_read(spark, folder, "documents", "text", "lang", "source"))


def shared_conversation_beginnings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each distinct beginning of a conversation, and what storing it once saves."""
    return prefix_trie.shared_beginnings(turns, conversations)


def fingerprint_likeness(documents: DataFrame) -> DataFrame:
    """Fingerprints of documents and their edited texts, and how alike they are.

    ``documents`` has ``doc_id``, ``text``, ``edited`` and ``next_id``, another
    document to compare with.  Every twentieth document is also searched for:
    ``n_near`` counts the other documents with a near fingerprint.
    """
    size = F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint")
    described = documents.select("*", size.alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    found = simhash.fingerprint_documents(described, ["doc_id", "next_id", "n_chars", "edited_sha256"], ["text", "edited"])
    found = materialize(found.select("doc.*", F.col("text").alias("fingerprint"), F.col("edited").alias("edited_print")), "fingerprints")
    following = found.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_print"))

    distinct = found.groupBy("fingerprint").agg(F.count("*").alias("docs"))
    asked = found.filter("doc_id % 20 = 0")
    near = simhash.near_fingerprints(asked.select("fingerprint").distinct(), distinct).groupBy("query").agg((F.sum("docs") - 1).alias("n_near"))
    counts = asked.join(near, F.col("fingerprint") == F.col("query")).select("doc_id", "n_near")
    return found.join(following, "next_id").join(counts, "doc_id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        simhash.as_hex(F.col("fingerprint")).alias("fingerprint"),
        simhash.as_hex(F.col("edited_print")).alias("edited_fingerprint"),
        simhash.likeness(F.col("fingerprint"), F.col("edited_print")).alias("near_edited"),
        simhash.likeness(F.col("fingerprint"), F.col("next_print")).alias("near_next"),
        "n_near",
    )
