"""Deduplication for streaming DataFrames."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row to arrive for each non-null ``key``, however late its duplicates arrive.

    Unlike the batch version, streaming ``dropDuplicates`` shuffles all rows before dropping any, so a hot key would
    overload a single task. To limit this skew, duplicates are first dropped within each Arrow batch. Only the key
    column leaves the JVM for that step.
    """

    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        _, first_indices = np.unique(
            keys.dictionary_encode().indices, return_index=True
        )
        return pa.array(np.bincount(first_indices, minlength=len(keys)) > 0)

    return stream_df.filter(
        arrow_udf(is_first_occurrence, "boolean").asNondeterministic()(key)
    ).dropDuplicates([key])
