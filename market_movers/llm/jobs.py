"""The operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, works on whole tables, and returns one compact row
per document, page, conversation view or neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from market_movers.llm.chat_format import rotate_perspectives
from market_movers.llm.decontamination import find_benchmark_passages, hit_words
from market_movers.llm.language_id import fit_language_model, identify_languages
from market_movers.llm.lexical_search import search_documents
from market_movers.llm.line_dedup import without_repeated_lines
from market_movers.llm.near_dedup import near_duplicates
from market_movers.llm.page_text import extract_text
from market_movers.llm.sampling import remainder
from market_movers.llm.secret_scan import MODEL_KIND, fit_network, scan_secrets
from market_movers.llm.source_divergence import compare_sources
from market_movers.llm.source_mix import mix_sources
from market_movers.llm.toxicity import fit_toxicity, score_toxicity
from market_movers.llm.url_filter import judge_pages
from market_movers.llm.vector_search import nearest_neighbours


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out(parts: int, part: int) -> Column:
    return F.coalesce(remainder("doc_id", parts) == part, F.lit(False))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles."""
    return near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=85)


def repeated_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each document loses to line dedup, and a digest of what stays."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, at source weights 1, 2 and 3 in turn."""
    return mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is held out from training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~_held_out(3, 1)))
    return score_toxicity(docs, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by rule, and where they and the network's are."""
    docs = _table(spark, data_dir, "documents")
    found = scan_secrets(docs, fit_network(docs))
    base = F.filter("spans", lambda s: s.kind != MODEL_KIND)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of 13 words in every document, and whether they are a twentieth of it."""
    found = find_benchmark_passages(_table(spark, data_dir, "documents"),
                                    _table(spark, data_dir, "benchmark"))
    return found.withColumn("n_hit", hit_words("spans")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Benchmark passages make up at least a twentieth of the words."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its speakers."""
    return rotate_perspectives(_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~_held_out(4, 2)))
    return identify_languages(docs, model).select(
        "doc_id", _held_out(4, 2).alias("held_out"), "lang_pred", "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page, by rule or by its host's place in the link graph."""
    return judge_pages(_table(spark, data_dir, "pages")).select(
        "page_id", "host", "path", "rule", "verdict")


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that tell them apart."""
    return compare_sources(_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
