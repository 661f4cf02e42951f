"""Corpus jobs over a folder of tables.

Each takes ``(spark, root)``, applies one operator to a whole table and returns its result per
document (per conversation for chats). Hashes stand for long texts, so results stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm import (
    centroids,
    chat,
    language,
    licenses,
    line_runs,
    mixing,
    neighbours,
    ngram_model,
    order_minhash,
    phrase_index,
    quality,
    simhash,
    token_counts,
    whitening,
)
from arrears.sources.tables import read_table


def slice_of(doc_id: str, parts: int) -> Column:
    """The slice from 0 that a document belongs to, by CRC-32 of its id as text; 0 without id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts, F.lit(0))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in 13-word phrases of benchmark texts."""
    found = phrase_index.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated",
                        F.size("near_items").cast("long").alias("n_near_items"))


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_runs.drop_frequent_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of each document by a word model learned from four fifths of the documents."""
    held_out = slice_of("doc_id", 5) == 1
    scores = ngram_model.score_texts(read_table(spark, root, "documents"), ~held_out)
    return scores.withColumn("held_out", ~F.col("trained")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its near-duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), words=3, max_bits=3, keep=["doc_id"])
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def word_count(text: str) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), quality.SPACES), "")).cast("long")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that a mix of all sources by weight takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled documents."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = slice_of("doc_id", 4) == 2
    model = language.train(docs.filter(~held_out))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    found = licenses.scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.col("phrase_labels").alias("base_labels"), F.col("license_labels").alias("labels"),
                        F.col("license_score").alias("score"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 512 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, limit=512).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Training texts of the logged conversations that no longer one contains."""
    return chat.format_chats(read_table(spark, root, "conversations"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document and whether fixed and learned quality rules keep it."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rules = quality.learn_rules(docs, read_table(spark, root, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality.with_measures(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & quality.verdict(rules)).alias("kept"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding on the four main components of the distinct embeddings, with variance one."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    model = whitening.fit_whitening(vectors)
    return whitening.component_rows(whitening.whiten(vectors, model, keep=["vec_id"]), model).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document, and how alike it stays after an edit of its last quarter.

    The edit puts the start of the next document there.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dealt = neighbours.with_head_copies(docs, "doc_id").repartition("part")
    signed = order_minhash.with_order_minhash(dealt, name="parts")
    paired = signed.withColumn("next", neighbours.next_row("doc_id", "text", "parts")).filter("NOT follows")
    n, cut = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = paired.select("doc_id", "parts", F.col("next.parts").alias("next_parts"), n.cast("long").alias("n_chars"),
                           F.concat(F.left("text", n - cut), F.left("next.text", cut)).alias("edited"))
    return order_minhash.with_order_minhash(edited, "edited", "edited_parts").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        order_minhash.as_text("parts").alias("fingerprint"),
        order_minhash.as_text("edited_parts").alias("edited_fingerprint"),
        order_minhash.likeness("parts", "edited_parts").alias("near_edited"),
        order_minhash.likeness("parts", "next_parts").alias("near_next"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of each 64-component embedding, with its squared distance to the cluster's centroid."""
    return centroids.cluster_vectors(read_table(spark, root, "embeddings"))
