"""Input loaders shared by the jobs: landed objects, homes, offers, models and prepared train/test sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hearthmark.models.preparation import PreparedSets, prepare_sets
from hearthmark.models.saved import Champion, load_champion, with_champion_prediction
from hearthmark.operators.homes import select_usable_homes
from hearthmark.operators.offers import select_house_offers
from hearthmark.operators.splits import split_by_stratum
from hearthmark.schemas import MODEL_INPUTS
from hearthmark.sources.model_registry import ModelRegistry
from hearthmark.sources.objects import read_object_files
from hearthmark.sources.tables import read_table
from hearthmark.sources.versions import VersionedFolder
from hearthmark.sources.workspace import materialize_as_parquet


def load_objects(
    spark: SparkSession, data_dir: str, objects_dir: str | None = None
) -> DataFrame:
    """Load the landed objects from ``objects_dir`` if given, otherwise from the ``landed_objects`` table."""
    return (
        read_object_files(spark, objects_dir)
        if objects_dir
        else read_table(spark, data_dir, "landed_objects")
    )


def load_current_model(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> Champion | None:
    """Load the champion from a training job's registry in ``registry_dir`` if given, else from ``model_versions``."""
    if registry_dir:
        return ModelRegistry(VersionedFolder(spark, registry_dir)).load()
    return load_champion(read_table(spark, data_dir, "model_versions"))


def load_houses_on_sale(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    """Load deduplicated single-family offers, selecting only ``offer_id`` and ``columns``."""
    return (
        select_house_offers(read_table(spark, data_dir, "offers"))
        .select("offer_id", *columns)
        .distinct()
    )


def load_homes_with_predictions(
    spark: SparkSession, data_dir: str, model: Champion | None
) -> DataFrame:
    """Load all usable homes with predictions from ``model``. The result is empty if there is no model."""
    homes = select_usable_homes(read_table(spark, data_dir, "listings"))
    return with_champion_prediction(homes if model else homes.limit(0), model)


def load_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable homes, materialized because most jobs scan them several times."""
    return materialize_as_parquet(
        select_usable_homes(read_table(spark, data_dir, "listings"))
    )


def load_split_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable homes with a ``split`` column, materialized so that later scans do not recompute the split."""
    return materialize_as_parquet(split_by_stratum(load_homes(spark, data_dir)))


def load_model_sets(spark: SparkSession, data_dir: str) -> PreparedSets:
    """Build the train and test sets with scaled model inputs and no outlier removal."""
    return prepare_sets(load_split_homes(spark, data_dir), MODEL_INPUTS)


def load_published_sets(
    spark: SparkSession,
    data_dir: str,
    sets_dir: str | None,
    fallback_output: VersionedFolder,
) -> PreparedSets:
    """Load the train and test sets that a preparation job published to ``sets_dir``.

    If ``sets_dir`` is not given, first build the sets from the listings, dropping training outliers, and write them to
    ``fallback_output``.
    """
    if sets_dir:
        return PreparedSets.load(VersionedFolder(spark, sets_dir).current())
    with fallback_output.new_version() as version:
        prepare_sets(load_split_homes(spark, data_dir), drop_outliers=True).save(
            version
        )
    return PreparedSets.load(version)
