"""Deterministic hash-based sampling. Results depend on row IDs, never on partitioning or row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from hearthmark.schemas import SEED


def uniform_hash(salt: str, *id_columns: Column | str, seed: int = SEED) -> Column:
    """Hash ``id_columns`` to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(lit(salt), lit(seed), *id_columns), 11) / float(
        1 << 53
    )


def sample_approx(
    df: DataFrame, sample_size: int, row_count: int, id_column: str, seed: int = SEED
) -> DataFrame:
    """Sample approximately ``sample_size`` rows, or return all rows if ``row_count`` does not exceed it."""
    return (
        df
        if row_count <= sample_size
        else df.filter(
            uniform_hash("sample", id_column, seed=seed) < sample_size / row_count
        )
    )
