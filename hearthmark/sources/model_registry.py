"""Persistent model registry. Its two tables are published atomically, so there is at most one current model."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, struct

from hearthmark.models.price_model import PriceModel
from hearthmark.models.saved import (
    Champion,
    FileBackedModel,
    to_version_row,
    load_champion,
)
from hearthmark.operators.registry import (
    ARCHIVED,
    CURRENT,
    select_champion,
    replay_promotions,
    version_name,
)
from hearthmark.schemas import TABLE_SCHEMAS
from hearthmark.sources.tables import create_small_df
from hearthmark.sources.versions import VersionedFolder
from hearthmark.sources.workspace import materialize

logger = logging.getLogger(__name__)

SCORES_TYPE = "array<struct<split: string, metric: string, fold: int, score: double>>"
ENTRY_SCHEMA = f"{TABLE_SCHEMAS['model_versions']}, version_name STRING, scores {SCORES_TYPE}, archived_at TIMESTAMP"
IDS_SCHEMA = "highest_id BIGINT"


@dataclass(frozen=True)
class ModelRegistry:
    """Registry of ``current`` and ``archived`` models.

    Both tables extend the model table's schema with ``version_name``, ``scores`` and ``archived_at``. Each promoted
    model is also saved in full under ``models/<version_name>-<model_id>``. This is the only copy for model families
    that the model table cannot represent. A folder with no published versions is treated as an empty registry.
    """

    folder: VersionedFolder

    def _table(self, name: str, schema: str) -> DataFrame:
        latest_version = self.folder.latest()
        return (
            latest_version.read(name, schema)
            if latest_version
            else create_small_df(self.folder.spark, [], schema)
        )

    def _files(self, name: str, model_id: int) -> VersionedFolder:
        return self.folder / f"models/{name}-{model_id}"

    def current(self) -> DataFrame:
        """Return the current model's entry, or an empty DataFrame before the first promotion."""
        return self._table(CURRENT, ENTRY_SCHEMA)

    def archived(self) -> DataFrame:
        """Return the entries of previously current models."""
        return self._table(ARCHIVED, ENTRY_SCHEMA)

    def load(self, archived_id: int | None = None) -> Champion | None:
        """Load the current model, or the archived model with the given ID, of any family. Return None if not found."""
        entries_df = (
            self.current()
            if archived_id is None
            else self.archived().filter(col("model_id") == archived_id)
        )
        if (
            file_backed := entries_df.filter(col("intercept").isNull())
            .select("version_name", "model_id")
            .first()
        ):
            return FileBackedModel(
                file_backed.model_id,
                PriceModel.load(self._files(*file_backed).current()),
            )
        return load_champion(entries_df)

    def rebuild(self, versions_df: DataFrame) -> DataFrame:
        """Rebuild and publish the registry by replaying the model table, and return the promotion history."""
        history_df = materialize(replay_promotions(versions_df))
        models_df = versions_df.join(history_df, "model_id").withColumn(
            "scores", lit(None).cast(SCORES_TYPE)
        )
        columns = [*versions_df.columns, "version_name", "scores", "archived_at"]
        tables = {
            status: models_df.filter(col("status") == status).select(*columns)
            for status in (CURRENT, ARCHIVED)
        }
        self.folder.publish(
            **tables, ids=versions_df.agg(F.max("model_id").alias("highest_id"))
        )
        return history_df

    def challenge(
        self,
        model: PriceModel,
        family: str,
        trained_at: datetime,
        scorecard_df: DataFrame,
    ) -> bool:
        """Promote a fitted model of any family if its test MSE in ``scorecard_df`` is below the current model's.

        Return whether the model is current afterwards. Idempotent: resubmitting the model changes nothing and returns
        the same result.
        """
        test_mse = (
            scorecard_df.filter("split = 'test' AND metric = 'mse'").first().score
        )
        candidate_df = to_version_row(model, family, trained_at, test_mse).withColumn(
            "version_name", version_name()
        )
        champion = self.current().select("version_name", "test_mse").first()
        challenger = select_champion(
            candidate_df.select("version_name", "test_mse", "trained_at", "model_id")
        ).first()
        if challenger is None:
            return False
        if champion is not None and test_mse >= champion.test_mse:
            logger.info(
                "%s stays current: test MSE %.6g against %.6g", *champion, test_mse
            )
            return challenger[:2] == tuple(champion)

        model_id = (
            self._table("ids", IDS_SCHEMA).agg(F.max("highest_id")).first()[0] or 0
        ) + 1
        with self._files(challenger.version_name, model_id).new_version() as version:
            model.save(version)
        model_id_col = lit(model_id).cast("bigint")
        scores_df = scorecard_df.agg(
            model_id_col.alias("model_id"), collect_list(struct("*")).alias("scores")
        )
        entry_df = candidate_df.withColumn("model_id", model_id_col).join(
            scores_df, "model_id"
        )
        self.folder.publish(
            current=entry_df.withColumn("archived_at", lit(None).cast("timestamp")),
            archived=self.archived().unionByName(
                self.current().withColumn("archived_at", lit(trained_at))
            ),
            ids=create_small_df(self.folder.spark, [(model_id,)], IDS_SCHEMA),
        )
        logger.info("Promoted %s with test MSE %.6g", challenger.version_name, test_mse)
        return True
