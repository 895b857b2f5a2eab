"""Removal of lines that many documents repeat, by sorted hashes and keep bitmaps.

Only hashes travel: every long enough line becomes (hash, document, position), the rows
are range-partitioned and sorted by hash, document and position, and each document's
first occurrence of a line is streamed off the sorted partitions.  A range may end inside
a very common line, so no line gathers in one task; what each range has found of a line
is one row.  The result is one bitmap per document that loses lines, not text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from market_movers.llm import ascii
from market_movers.operators.joins import join_dimension
from market_movers.session import checkpoint

LINE_HASH = ["h1", "h2"]
# A document is known by its id and the hash of its text, so that rows which repeat an id
# with another text keep their own bitmaps.
DOCUMENT = ["id", "version"]


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.withColumn("_id", F.col(id_col)).withColumn("_version", F.xxhash64(text_col))


def _occurrences(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    # Keys are made inside the array, once per line, before any filter can repeat the work.
    keys = F.transform(F.split(ascii.lower(F.col(text_col)), "\n", -1),
                       lambda line: F.btrim(line, F.lit(ascii.SPACE)))
    return (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                    F.posexplode(keys).alias("position", "key"))
            .where(F.char_length("key") >= min_chars)
            .select(F.xxhash64("key").alias("h1"), F.hash("key").alias("h2"),
                    *DOCUMENT, "position"))


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Bitmaps of the lines each document loses.

    Returns (id, version, n_dropped, dropped): bit p % 64 of element p / 64 of ``dropped``
    is set if the document's line at position p goes; later elements are left out.
    Documents that keep every line have no row.
    """
    seen = checkpoint(_occurrences(docs, id_col, text_col, min_chars))
    ordered = seen.repartitionByRange(*LINE_HASH, "id")
    firsts = (ordered.withColumn("nth", F.row_number().over(
                  W.partitionBy(*LINE_HASH, "id").orderBy("position")))
              .where("nth = 1"))
    repeated = checkpoint(firsts.groupBy(*LINE_HASH)
                          .agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper"))
                          .where(F.col("n_docs") >= min_docs).select(*LINE_HASH, "keeper"))
    bit = F.expr("shiftleft(1L, position % 64)")
    words = (join_dimension(seen, repeated, LINE_HASH).where("id <> keeper")
             .groupBy(*DOCUMENT, F.expr("position div 64").cast("int").alias("word"))
             .agg(F.bit_or(bit).alias("bits")))
    held = F.map_from_entries(F.collect_list(F.struct("word", "bits")))
    return (words.groupBy(*DOCUMENT)
            .agg(F.sum(F.bit_count("bits")).cast("long").alias("n_dropped"), held.alias("held"),
                 F.max("word").alias("last"))
            .select(*DOCUMENT, "n_dropped", F.transform(
                F.sequence(F.lit(0), "last"),
                lambda w: F.coalesce(F.try_element_at("held", w), F.lit(0).cast("long")))
                .alias("dropped")))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with repeated lines removed from its text, and n_lines and n_dropped added.

    Texts are split at line feeds.  A line counts by its key: the line without ASCII white
    space at its ends, A-Z lower-cased.  Keys of at least ``min_chars`` characters that
    occur in at least ``min_docs`` documents stay only in the document with the greatest
    id; all other lines stay where they are.  A null or empty text is one empty line and
    comes back empty.  Rows without an id keep all their lines and do not count as
    documents; rows that repeat an id count as one.  Other columns pass through; columns
    named n_lines or n_dropped are replaced.
    """
    bitmaps = checkpoint(dropped_lines(docs, id_col, text_col, min_chars, min_docs)
                         .withColumnsRenamed({"id": "_id", "version": "_version",
                                              "n_dropped": "_n_dropped", "dropped": "_dropped"}))
    joined = join_dimension(_documents(docs, id_col, text_col), bitmaps, ["_id", "_version"], "left")

    def stays(_line, i):
        word = F.coalesce(F.get("_dropped", F.floor(i / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(word, F.pmod(i, F.lit(64))) == 0

    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = F.array_join(F.filter(F.split(text, "\n", -1), stays), "\n")
    return (joined
            .withColumn("n_lines", F.regexp_count(text, F.lit("\n")).cast("long") + 1)
            .withColumn("n_dropped", F.coalesce("_n_dropped", F.lit(0).cast("long")))
            .withColumn(text_col, F.when(F.col("_dropped").isNull(), text).otherwise(rest))
            .drop("_id", "_version", "_n_dropped", "_dropped"))
