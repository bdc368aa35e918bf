"""Adding computed columns to a table of texts with one Arrow pass over its partitions."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TextFunction = Callable[[list[str]], list]
_LIBRARY = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def show_library(df: DataFrame) -> None:
    """Let Python workers look for the library where it is here, also if only sys.path names it."""
    paths = df.sparkSession.sparkContext.environment
    if _LIBRARY not in paths.get("PYTHONPATH", "").split(os.pathsep):
        paths["PYTHONPATH"] = os.pathsep.join(filter(None, [paths.get("PYTHONPATH"), _LIBRARY]))


def add_text_columns(
    docs: DataFrame, text_column: str, added: str, make: Callable[[], TextFunction], keep_text: bool = True
) -> DataFrame:
    """``docs`` with the columns of the DDL string ``added``, computed from whole texts.

    ``make`` runs once per task and returns a function from a list of texts (null becomes the
    empty text) to one list or Arrow array per added column.  Existing columns keep their order;
    those with the name of an added column are replaced.  ``keep_text=False`` leaves the text out.
    """
    show_library(docs)
    new = StructType.fromDDL(added)
    left_out = new.names if keep_text else [*new.names, text_column]
    kept = [f for f in docs.schema.fields if f.name not in left_out]
    schema = StructType(kept + new.fields)
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        types = [f.type for f in to_arrow_schema(new)]
        for batch in batches:
            texts = ["" if t is None else t for t in batch.column(text_column).to_pylist()]
            columns = [
                c if isinstance(c, pa.Array) else pa.array(c, type=t)
                for c, t in zip(compute(texts), types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(n) for n in names] + columns, names=names + new.names
            )

    return docs.mapInArrow(run, schema)
