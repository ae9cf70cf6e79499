"""Filtering whole documents in the pass that judges their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def documents_where(docs: DataFrame, keeps: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """The rows of `docs` whose `text` passes, with all their columns, whatever those are called.

    `keeps` takes the texts of a record batch and tells for each whether its row stays.
    Nothing is shuffled, and each row is judged by its own text.
    """
    place = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keeps(batch.column(place)), pa.bool_()))

    # Python functions can't be given columns with a dot in their name, so all go by number.
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    return numbered.mapInArrow(keep, numbered.schema).toDF(*docs.columns)
