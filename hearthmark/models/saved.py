"""Saved models: rows of the model table, each with its own state encoding, imputer, scaler, weights and trees."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exp,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from hearthmark.functions.batches import to_matrix
from hearthmark.models.boosting import BoostedModel
from hearthmark.models.forest import MAX_MODEL_ENTRIES, Forest
from hearthmark.models.linear import LinearModel
from hearthmark.models.neighbours import NeighbourModel
from hearthmark.models.price_model import PriceModel
from hearthmark.operators.homes import total_rooms, with_features
from hearthmark.operators.registry import (
    TRAINING_ORDER,
    REJECTED,
    select_champion,
    replay_promotions,
)
from hearthmark.operators.scaling import FeatureScaler, Scaler
from hearthmark.schemas import MEASURES, MODEL_INPUTS, TABLE_SCHEMAS
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.workspace import materialize


@dataclass(frozen=True)
class SavedModel:
    """One row of the model table."""

    model_id: int
    state_codes: tuple[str, ...]
    fill_values: np.ndarray
    centers: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    intercept: float
    forest: Forest

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "SavedModel":
        """Deserialize a row of the model table."""
        vectors = (
            np.array(row[name].as_py())
            for name in ("fill_values", "centers", "scales", "weights")
        )
        forest = Forest.from_nodes(pa.Table.from_struct_array(row["nodes"].values))
        state_codes = tuple(row["state_codes"].as_py())
        return cls(
            row["model_id"].as_py(),
            state_codes,
            *vectors,
            row["intercept"].as_py(),
            forest,
        )

    @property
    def scaler(self) -> Scaler:
        """The model's imputer and scaler."""
        values = zip(
            MODEL_INPUTS,
            self.fill_values.tolist(),
            self.centers.tolist(),
            self.scales.tolist(),
            strict=True,
        )
        return Scaler(
            tuple(FeatureScaler(name, None, None, *params) for name, *params in values)
        )

    def with_inputs(self, homes: DataFrame) -> DataFrame:
        """Add the two derived features, unscaled. States unknown to the model are encoded as null."""
        pos = array_position(
            lit(list(self.state_codes)).cast("array<string>"), col("state_code")
        )
        return homes.withColumns(
            {"total_rooms": total_rooms(), "state_encoding": when(pos > 0, pos - 1)}
        )

    def predict_batch(
        self, numeric_features: np.ndarray, states: pa.Array
    ) -> np.ndarray:
        """Predict log prices from a batch of numeric features (NaN where missing) and state codes."""
        encoding = pc.index_in(
            states, pa.array(self.state_codes, states.type), skip_nulls=True
        )
        inputs = np.column_stack(
            [numeric_features, encoding.to_numpy(zero_copy_only=False)]
        )
        scaled = (
            np.where(np.isfinite(inputs), inputs, self.fill_values) - self.centers
        ) / self.scales
        return (
            self.intercept
            + (scaled * self.weights).sum(axis=1)
            + self.forest.total(scaled)
        )

    def predict(self, homes: DataFrame) -> DataFrame:
        """Add the log-price ``prediction``. Requires ``state_code`` and the measure columns (finite or null)."""
        if len(self.forest.roots):
            return homes.withColumn("prediction", predict_with_models([self])[0])
        linear = LinearModel(MODEL_INPUTS, tuple(self.weights.tolist()), self.intercept)
        scaled = self.scaler.transform(
            self.with_inputs(homes.withColumn("_home", struct("*")))
        )
        return scaled.select(
            col("_home").withField("prediction", linear.expression()).alias("home")
        ).select("home.*")


@dataclass(frozen=True)
class FileBackedModel:
    """Adapts a model whose family cannot be stored in the model table to the :class:`SavedModel` interface."""

    model_id: int
    price_model: PriceModel

    @property
    def scaler(self) -> Scaler:
        """The model's imputer and scaler."""
        return self.price_model.preparation.scaler.only(MODEL_INPUTS)

    def with_inputs(self, homes: DataFrame) -> DataFrame:
        """Add the two derived features, unscaled. States unknown to the model are encoded as null."""
        return with_features(homes, self.price_model.preparation.states)

    def predict(self, homes: DataFrame) -> DataFrame:
        """Add the log-price ``prediction``. Requires ``state_code`` and the measure columns (finite or null)."""
        input_df = homes.select(struct("*").alias("home"), "state_code", *MEASURES)
        if isinstance(self.price_model.model, NeighbourModel):
            input_df = materialize(
                input_df.withColumn("row_id", monotonically_increasing_id())
            )
        home = col("home").withField("prediction", col("prediction"))
        return (
            self.price_model.predict(input_df)
            .select(home.alias("home"))
            .select("home.*")
        )


Champion = SavedModel | FileBackedModel


def predict_with_models(
    models: Sequence[SavedModel], selected_id: Column | None = None
) -> Column:
    """Return an array column of every model's prediction, or only that of the model matching each ``selected_id``.

    A single UDF scores all models, so the rows are transferred to Python only once.
    """
    payload = [{**vars(model), "forest": tuple(model.forest)} for model in models]
    broadcast = SparkSession.active().sparkContext.broadcast(payload)
    use_all = selected_id is None

    def score_batch(*columns: pa.Array) -> pa.Array:
        ids, states, numeric_features = *columns[:2], to_matrix(columns[2:])
        values = np.full((len(states), len(broadcast.value) if use_all else 1), np.nan)
        for index, fields in enumerate(broadcast.value):
            model = SavedModel(**{**fields, "forest": Forest(*fields["forest"])})
            rows = np.flatnonzero(
                use_all | np.asarray(pc.equal(ids, model.model_id).fill_null(False))
            )
            values[rows, index if use_all else 0] = model.predict_batch(
                numeric_features[rows], states.take(rows)
            )
        offsets = np.arange(len(states) + 1, dtype=np.int32) * values.shape[1]
        return pa.ListArray.from_arrays(
            offsets, pa.array(values.ravel(), from_pandas=not use_all)
        )

    id_col = lit(0) if use_all else selected_id
    return arrow_udf(score_batch, "array<double>")(
        id_col, "state_code", *MEASURES, total_rooms()
    )


def _model_size() -> Column:
    return size("nodes") + size("state_codes") + len(MODEL_INPUTS)


def _collect_models(versions: DataFrame) -> list[SavedModel]:
    """Collect rows of the model table. A model too large to broadcast raises an error before it reaches the driver."""
    error = raise_error(
        lit(f"A saved model may have at most {MAX_MODEL_ENTRIES:,} entries.")
    )
    rows = versions.select(
        when(_model_size() <= MAX_MODEL_ENTRIES, struct("*"))
        .otherwise(error)
        .alias("row")
    )
    return [SavedModel.from_row(row) for row in rows.toArrow()["row"]]


def load_champion(versions: DataFrame) -> SavedModel | None:
    """Load the champion model, or return None if no model has a score."""
    return next(iter(_collect_models(select_champion(versions))), None)


def load_model_batches(versions: DataFrame) -> Iterator[list[SavedModel]]:
    """Yield all models in the table in one or more batches, each small enough to broadcast."""
    batch_ids, batch_size = [], 0
    for model_id, model_size in sorted(
        versions.select("model_id", _model_size()).collect()
    ):
        if batch_ids and batch_size + model_size > MAX_MODEL_ENTRIES:
            yield _collect_models(versions.where(col("model_id").isin(batch_ids)))
            batch_ids, batch_size = [], 0
        batch_ids = [*batch_ids, model_id]
        batch_size = batch_size + model_size
    yield _collect_models(versions.where(col("model_id").isin(batch_ids)))


def with_estimate(predictions: DataFrame, model_id: int | None) -> DataFrame:
    """Add the ``model_id`` that produced ``prediction``, and the ``estimate`` in dollars."""
    return predictions.withColumns(
        {"model_id": lit(model_id).cast("bigint"), "estimate": exp("prediction")}
    )


def with_champion_prediction(homes: DataFrame, model: Champion | None) -> DataFrame:
    """Add ``prediction``, ``model_id`` and the ``estimate`` in dollars; all null if there is no model."""
    predictions = (
        model.predict(homes)
        if model
        else homes.withColumn("prediction", lit(None).cast("double"))
    )
    return with_estimate(predictions, model.model_id if model else None)


def with_prediction_as_of(
    homes: DataFrame, versions: DataFrame, as_of: Column
) -> DataFrame:
    """Add the ``model_id`` and ``prediction`` of the champion at each row's ``as_of`` time; null if there was none."""
    champions = versions.join(
        replay_promotions(versions).where(col("status") != REJECTED),
        "model_id",
        "left_semi",
    )
    history = champions.agg(sort_array(collect_list(struct(*TRAINING_ORDER)))).scalar()
    eligible = F.filter("_succession", lambda version: version.trained_at <= as_of)
    homes = homes.withColumn("_succession", history).withColumn(
        "model_id", array_max(eligible).model_id
    )
    prediction_cols = (
        predict_with_models(models, col("model_id"))[0]
        for models in load_model_batches(champions)
    )
    scored = homes.drop("_succession").withColumn("prediction", next(prediction_cols))
    for prediction in prediction_cols:
        scored = materialize(scored).withColumn(
            "prediction", coalesce("prediction", prediction)
        )
    return scored


def with_all_predictions(homes: DataFrame, models: Sequence[SavedModel]) -> DataFrame:
    """Return each home's ``label`` and a ``predictions`` array with one element per model."""
    return homes.select("label", predict_with_models(models).alias("predictions"))


def explode_predictions(
    predictions: DataFrame, models: Sequence[SavedModel]
) -> DataFrame:
    """Explode the output of :func:`with_all_predictions` into ``model_id``, ``label`` and ``prediction`` rows."""
    ids = lit([model.model_id for model in models]).cast("array<bigint>")
    # With an inner explode, Spark would evaluate the UDF a second time just to filter out empty arrays.
    exploded = predictions.select(
        "label", posexplode_outer("predictions").alias("index", "prediction")
    )
    return exploded.dropna(subset=["index"]).select(
        ids[col("index")].alias("model_id"), "label", "prediction"
    )


def to_version_row(
    fitted: PriceModel, family: str, trained_at: datetime, test_mse: float | None
) -> DataFrame:
    """Serialize a newly fitted model as a row of the model table, with no id assigned yet.

    The table stores linear and boosted models trained on ``MODEL_INPUTS``, up to ``MAX_MODEL_ENTRIES`` in size. For any
    other model, only the metadata columns are populated.
    """
    model = fitted.model
    states = fitted.preparation.states
    row = [None, family, trained_at, test_mse]
    if isinstance(model, LinearModel | BoostedModel) and model.features == MODEL_INPUTS:
        is_linear = isinstance(model, LinearModel)
        weights, forest = (
            (model.weights, Forest.empty())
            if is_linear
            else ([0.0] * len(MODEL_INPUTS), model.forest)
        )
        if states.count() + len(forest.value) + len(weights) <= MAX_MODEL_ENTRIES:
            scalers = fitted.preparation.scaler.only(MODEL_INPUTS).scales
            codes = [
                state.state_code for state in states.orderBy("state_encoding").collect()
            ]
            row += [
                codes,
                *zip(
                    *(
                        (scaler.fill_value, scaler.center, scaler.scale)
                        for scaler in scalers
                    )
                ),
            ]
            row += [model.intercept, weights, forest.to_nodes().to_pylist()]
    schema = StructType.fromDDL(TABLE_SCHEMAS["model_versions"])
    return create_small_df(
        states.sparkSession, [row + [None] * (len(schema) - len(row))], schema
    )
