"""From raw documents to a training mix, one stage after the other.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps; ``run``
writes each result as Parquet in the shared work folder and reads it back for the next
stage, so a lost executor never costs more than one stage.

Stages take null and empty texts, repeated rows and empty tables.  Rows without an id are
judged like others where the text alone decides and are kept where ids are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_movers.llm.decontamination import find_benchmark_passages, hit_words
from market_movers.llm.jobs import is_contaminated
from market_movers.llm.language_id import UNKNOWN, fit_language_model, identify_languages
from market_movers.llm.line_dedup import without_repeated_lines
from market_movers.llm.near_dedup import near_duplicates
from market_movers.llm.source_mix import mix_sources
from market_movers.operators.joins import join_dimension
from market_movers.session import checkpoint, work_dir


# Chance above which the identified language replaces another one that a document states.
SURE = 0.99


def _numbered(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns c0, c1 and so on, which clash with none that an operator adds."""
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def _named(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    return docs.select(*(F.col(c).alias(name) for name, c in names.items()))


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents written in some language, and set ``lang`` to it; those without a letter go.

    A stated language stays unless another one is nearly certain.  Without labels to learn
    from every language is unknown, and all texts with a letter stay as they are.
    """
    rows, names = _numbered(docs)
    model = fit_language_model(rows, names["doc_id"], names["text"], names["lang"])
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(rows, model, names["text"], keep=tuple(rows.columns))
    stated = F.col(names["lang"])
    lang = F.when(stated.isNull() | (F.col("score") >= SURE), F.col("lang_pred")).otherwise(stated)
    return _named(judged.where(F.col("lang_pred") != UNKNOWN).withColumn(names["lang"], lang), names)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that three or more documents share from all but one of them.

    Documents of which nothing is left go.
    """
    rows, names = _numbered(docs)
    text = names["text"]
    rest = without_repeated_lines(rows, names["doc_id"], text).where(
        (F.col("n_dropped") == 0) | (F.trim(text) != ""))
    if "n_chars" in names:
        rest = rest.withColumn(names["n_chars"], F.char_length(text).cast("long"))
    return _named(rest, names)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-duplicates.

    Of rows that repeat both id and text one stays.
    """
    dropped = checkpoint(near_duplicates(docs).where("not kept").select("doc_id").distinct())
    kept = join_dimension(docs, dropped, "doc_id", "left_anti")
    # Only texts of repeated ids are compared, so most tables are not shuffled.
    repeated = checkpoint(docs.where("doc_id is not null").groupBy("doc_id")
                          .agg(F.count("*").alias("n")).where("n > 1").select("doc_id"))
    once = join_dimension(kept, repeated, "doc_id", "left_anti")
    again = join_dimension(kept, repeated, "doc_id", "left_semi")
    return once.unionByName(again.dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that consist of benchmark passages to a twentieth or more."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark)
    dropped = checkpoint(found.where(is_contaminated(hit_words("spans"), F.col("n_words")))
                         .select("doc_id").distinct())
    return join_dimension(docs, dropped, "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights.

    Adds ``copy``, the number of the copy from 1; a column of that name is replaced.
    """
    times = checkpoint(mix_sources(docs).where("doc_id is not null").groupBy("doc_id")
                       .agg(F.max("copies").cast("int").alias("copies")))
    rows, names = _numbered(docs)
    names = {name: c for name, c in names.items() if name.lower() != "copy"}
    times = times.withColumnRenamed("doc_id", names["doc_id"])
    copies = F.coalesce("copies", F.lit(1))
    rows = join_dimension(rows, times, names["doc_id"], "left").where(copies > 0)
    return _named(rows.withColumn("copy", F.explode(F.sequence(F.lit(1), copies))), names | {"copy": "copy"})


STAGES = [
    ("identify_language", identify_language),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("mix_to_weights", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
