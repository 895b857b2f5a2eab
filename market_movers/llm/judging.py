"""New columns from the texts of a table, worked out batch by batch in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Judge = Callable[[list[str | None]], list]


def judge_texts(docs: DataFrame, text_col: str, keep: tuple[str, ...], found: dict[str, pa.DataType],
                make_judge: Callable[[], Judge]) -> DataFrame:
    """``keep`` columns of every row and the columns ``found``.

    ``make_judge`` is called once a task; what it returns takes the texts of a batch and
    returns one list or array of values for each column of ``found``.  Kept columns stay
    exactly as they are, whatever their type, and never pass through pandas.  Of a kept
    column with the name of a found one only the found one stays.
    """
    keep = tuple(c for c in keep if c.lower() not in {f.lower() for f in found})
    sent = [*dict.fromkeys((*keep, text_col))]
    at = sent.index(text_col)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judged = make_judge()
        for batch in batches:
            new = [pa.array(values, kind) for values, kind in
                   zip(judged(batch.column(at).to_pylist()), found.values())]
            columns = [*batch.columns[:len(keep)], *new]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [*(f"kept_{i}" for i in range(len(keep))), *found]
    kinds = {pa.string(): T.StringType(), pa.float64(): T.DoubleType()}
    schema = T.StructType(
        [T.StructField(name, docs.schema[c].dataType) for name, c in zip(names, keep)]
        + [T.StructField(name, kinds.get(kind) or SPAN_TYPE) for name, kind in found.items()])
    rows = docs.select(*(F.col(f"`{c}`").alias(f"sent_{i}") for i, c in enumerate(sent)))
    return rows.mapInArrow(judge, schema).toDF(*keep, *found)


# Findings in a text: where they start and end, in characters, and of what kind they are.
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
SPAN_TYPE = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()),
                                      T.StructField("end", T.IntegerType()),
                                      T.StructField("kind", T.StringType())]))
