"""A model bundled with its fitted preprocessing, for predicting prices from raw home records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from hearthmark.models.base import Model
from hearthmark.models.boosting import BoostedModel
from hearthmark.models.linear import LinearModel
from hearthmark.models.neighbours import NeighbourModel
from hearthmark.models.network import NetworkModel
from hearthmark.models.preparation import Preparation
from hearthmark.models.support_vector import KernelModel
from hearthmark.models.trees import TreeModel
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.versions import Version

MODEL_CLASSES = {
    cls.__name__: cls
    for cls in (
        LinearModel,
        KernelModel,
        TreeModel,
        BoostedModel,
        NetworkModel,
        NeighbourModel,
    )
}
KIND_SCHEMA = "kind STRING"


@dataclass(frozen=True)
class PriceModel:
    """A fitted log-price model with its state encoding, imputer and scaler."""

    preparation: Preparation
    model: Model

    def predict(self, homes_df: DataFrame) -> DataFrame:
        """Preprocess the homes and add ``prediction``. Requires ``row_id``, ``state_code`` and the raw measures."""
        return self.model.predict(self.preparation.transform(homes_df))

    def save(self, version: Version) -> None:
        """Write the model and its preprocessing as plain tables; nothing is pickled."""
        self.preparation.save(version)
        self.model.save(version)
        version.write(
            kind=create_small_df(
                version.spark, [(type(self.model).__name__,)], KIND_SCHEMA
            )
        )

    @classmethod
    def load(cls, version: Version) -> "PriceModel":
        """Load the model and preprocessing written by :meth:`save`."""
        return cls(
            Preparation.load(version),
            MODEL_CLASSES[version.read("kind", KIND_SCHEMA).first().kind].load(version),
        )
