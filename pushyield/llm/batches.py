"""Run NumPy code over whole texts inside Spark tasks, and draw bounded training rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pushyield.llm.words import chunks

#: Gets rows of a batch, their text bytes and the offset of each row; returns one array for each result column.
Compute = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Sequence[pa.Array]]


def with_results(rows: DataFrame, text: str, keep: Sequence[str], results: str, compute: Compute) -> DataFrame:
    """The columns named in keep, and the results (a DDL list of columns) that compute returns for each row.

    Columns of the input that are not in keep are not read.  A result replaces
    a kept column of the same name.
    """
    made = StructType.fromDDL(results)
    keep = [c for c in dict.fromkeys(keep) if c not in made.names]
    source = rows.select(*dict.fromkeys([*keep, text]))
    schema = StructType([source.schema[c] for c in keep] + made.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, text):
                kept = [part.column(part.schema.get_field_index(c)) for c in keep]
                yield pa.RecordBatch.from_arrays([*kept, *compute(part, data, offsets)], names=schema.names)

    return source.mapInArrow(run, schema)


def split_bucket(key: str) -> F.Column:
    """0 to 4 by the CRC-32 of the key as text; rows of bucket 0 are held out from training."""
    return F.crc32(F.col(key).cast("string")) % 5


def training_rows(documents: DataFrame, labels: DataFrame, label: str, bound: int, key: str = "doc_id") -> DataFrame:
    """Key, text and label of about `bound` labelled documents at most, the same ones in every run.

    Rows without a label and rows of bucket 0 (see split_bucket) are never used.
    """
    usable = labels.where(F.col(label).isNotNull() & (split_bucket(key) != 0)).select(key, F.col(label).alias("label"))
    share = bound / max(usable.count(), bound)
    chosen = usable.where(F.abs(F.hash(F.lit("training"), key)) < int(share * (2**31 - 1)) + 1)
    return documents.select(key, "text").join(F.broadcast(chosen), key)
