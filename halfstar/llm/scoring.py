"""Apply a text classifier to a DataFrame in a single pass, without a shuffle."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from halfstar.llm.arrays import rebatch_by_text_bytes
from halfstar.llm.tables import select_id_and_text


def score_texts(
    docs: DataFrame,
    score_fn: Callable[[pa.Array], np.ndarray],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return `doc_id`, the `carry` columns and each text's `score`, replacing any existing one."""
    passthrough_cols = list(
        dict.fromkeys(["doc_id", *(name for name in carry if name.lower() != "score")])
    )
    input_df = select_id_and_text(
        docs, *(docs[name] for name in passthrough_cols[1:] if name != "text")
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches):
            yield batch.select(passthrough_cols).append_column(
                "score", pa.array(score_fn(batch["text"]))
            )

    fields = [
        *(input_df.schema[name] for name in passthrough_cols),
        StructField("score", DoubleType()),
    ]
    return input_df.mapInArrow(score_batches, StructType(fields))
