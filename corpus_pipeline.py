"""From raw documents to a training mix, in five stages.

Every stage takes ``(spark, docs, root)``, works on all that its predecessor kept and returns a
DataFrame. ``run`` writes each stage's result as Parquet in the shared folder and reads it again
as the next one's input, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm import language, line_runs, mixing, phrase_index, simhash
from arrears.llm.jobs import word_count
from arrears.llm.storage import stored
from arrears.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, root: str,
                    languages: Collection[str] | None = None) -> DataFrame:
    """Give documents without a language the one they are written in, and drop those without any.

    A null ``lang`` is filled by the language model, which learns from the labelled documents.
    Documents with no text or no letter in it go. With ``languages``, so do those that are written
    in another one, whatever their label says. When no language could be learned, all documents
    with letters stay and ``lang`` is left as it is.
    """
    model = language.train(docs)
    found = language.with_language(docs, model).filter(language.has_letter(F.col("text")))
    if model is None:
        return found.select(*docs.columns)
    if languages is not None:
        found = found.filter(F.col("lang_pred").isin(*languages))
    return found.withColumn("lang", F.coalesce("lang", F.col("lang_pred"))).select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out the lines that ten or more documents share, and count characters anew if they are given."""
    kept = line_runs.drop_frequent_lines(docs, min_docs=10)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, words=3, max_bits=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark texts."""
    return phrase_index.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the mix takes, with ``copies``, how often each is used."""
    mixed = mixing.mix_sources(docs.withColumn("size", word_count("text")))
    return (mixed.filter("taken > 0").withColumn("copies", (F.col("taken") / F.col("size")).cast("int")))


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_shared_lines),
    ("near_duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmarks),
    ("source_mix", mixed_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
