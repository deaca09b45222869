"""Small helpers to run a Python function over the texts of a table, task by task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from vitrina.llm.textbytes import blocks


def map_texts(docs: DataFrame, key: str, text: str, schema: str,
              results: Callable[[list, list[str]], Iterable[tuple]]) -> DataFrame:
    """One row (key, *results) per row of ``docs``, of the given ``schema``, which begins with the key.

    ``results`` gets the keys and whole texts of a slice of some megabytes and gives the values of each
    row's further columns. A null text is passed on as an empty one.
    """
    arrow = to_arrow_schema(struct(schema))

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            keys = block.column("key").to_pylist()
            texts = [t or "" for t in block.column("text").to_pylist()]
            columns = list(zip(*((k, *r) for k, r in zip(keys, results(keys, texts), strict=True)), strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(over, schema)


def text_column(text: str | Column, kind: str, prepared: Callable[[], Callable[[str], object]]) -> Column:
    """A column of type ``kind`` with what a function makes of each whole text; null texts are passed on as empty ones.

    ``prepared`` is called once per task and gives that function.
    """
    def over(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        function = prepared()
        for texts in batches:
            yield pd.Series([function(t or "") for t in texts], dtype=object)

    over.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(over, kind)(text)


def struct(schema: str) -> StructType:
    """The struct type that a DDL string like ``a long, b string`` names."""
    kind = _parse_datatype_string(schema)
    assert isinstance(kind, StructType)
    return kind
