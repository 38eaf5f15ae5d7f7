"""Mean imputation and standard scaling, fitted together in a single scan.

Spark ML's equivalents differ in three ways that matter here: its imputer fails on an all-null column, its scaler
divides by the sample standard deviation, and each needs its own scan.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, sqrt, try_divide, when

from hearthmark.functions.numbers import null_to_zero, sql_double
from hearthmark.sources.tables import create_small_df

STATISTICS_SCHEMA = "feature STRING, homes BIGINT, missing BIGINT, fill_value DOUBLE, center DOUBLE, scale DOUBLE"


def compute_feature_statistics(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute one ``STATISTICS_SCHEMA`` row per feature in a single aggregation that also works on a stream.

    Imputed values equal the mean and add nothing to the sum of squared deviations, so the standard deviation after
    imputation can be derived from the non-null values. A constant feature gets scale 1, and an all-null feature is
    imputed with 0.
    """

    def summarize_feature(name: str) -> Column:
        value = f"double(`{name}`)"
        return expr(
            f"""struct(
            '{name}' AS feature, count(*) AS homes, count({value}) AS present,
            min({value}) AS lowest, max({value}) AS highest, avg({value}) AS mean, var_pop({value}) AS variance)"""
        )

    summaries = df.agg(
        array(*map(summarize_feature, features)).alias("summaries")
    ).select(inline("summaries"))
    has_variance = col("lowest") < col("highest")
    mean = when(has_variance, col("mean")).otherwise(null_to_zero("lowest"))
    stddev = sqrt(col("variance") * try_divide("present", "homes"))
    return summaries.select(
        "feature",
        "homes",
        (col("homes") - col("present")).alias("missing"),
        mean.alias("fill_value"),
        mean.alias("center"),
        when(has_variance & (stddev > 0), stddev).otherwise(1.0).alias("scale"),
    )


class FeatureScaler(NamedTuple):
    """Imputation and standardisation parameters for one feature."""

    feature: str
    homes: int | None
    missing: int | None
    fill_value: float
    center: float
    scale: float

    def _filled_sql(self) -> str:
        return f"coalesce(double(`{self.feature}`), {sql_double(self.fill_value)})"

    def filled(self) -> Column:
        """Return the feature column with nulls imputed."""
        return expr(self._filled_sql())

    def scaled(self) -> Column:
        """Return the imputed and standardised feature column."""
        return expr(
            f"({self._filled_sql()} - {sql_double(self.center)}) / {sql_double(self.scale)}"
        )


@dataclass(frozen=True)
class Scaler:
    """A fitted imputer and scaler."""

    scales: tuple[FeatureScaler, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit on ``df``, which should contain only training rows."""
        return cls.from_table(compute_feature_statistics(df, features))

    @classmethod
    def from_table(cls, statistics: DataFrame) -> "Scaler":
        """Build a scaler from a ``STATISTICS_SCHEMA`` table with one row per feature."""
        return cls(
            tuple(
                FeatureScaler(*row)
                for row in statistics.select(*FeatureScaler._fields).collect()
            )
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters as a ``STATISTICS_SCHEMA`` table."""
        return create_small_df(spark, self.scales, STATISTICS_SCHEMA)

    def only(self, features: Sequence[str]) -> "Scaler":
        """Return a scaler restricted to ``features``."""
        return Scaler(
            tuple(scaler for scaler in self.scales if scaler.feature in features)
        )

    def rescaled_on(self, df: DataFrame) -> "Scaler":
        """Keep the fill values, and refit the centres and scales on ``df`` after imputing it with those values."""
        refitted = Scaler.fit(self.fill(df), [scaler.feature for scaler in self.scales])
        pairs = zip(self.scales, refitted.scales, strict=True)
        return Scaler(
            tuple(
                old._replace(center=new.center, scale=new.scale) for old, new in pairs
            )
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute nulls in the feature columns."""
        return df.withColumns(
            {scaler.feature: scaler.filled() for scaler in self.scales}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute and standardise the features that are present in ``df``."""
        input_columns = set(df.columns)
        return df.withColumns(
            {
                scaler.feature: scaler.scaled()
                for scaler in self.scales
                if scaler.feature in input_columns
            }
        )
