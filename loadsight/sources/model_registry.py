"""Registered models: the stored registry together with a folder of models trained since.

The folder only grows. A training session writes its models and trees first and
the events that register them last, in one commit, so a session that was
stopped registers nothing, and no event names a model that isn't there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loadsight.sources.tables import MODEL_ARTIFACTS, REGISTRY_EVENTS, Tables, read_or_empty

# A saved model, with the mean and deviation of the loads it was trained on (a later drift check needs them).
TRAINED_MODELS = T.StructType([*MODEL_ARTIFACTS.fields, T.StructField("train_mw_mean", T.DoubleType()),
                               T.StructField("train_mw_std", T.DoubleType())])
TREES = "run_id string, tree int, feature array<int>, at array<double>, left array<int>, value array<double>"
RUN_LOG = ("area_id long, model_name string, run_id string, kind string, name string, text_value string, "
           "metric_value double")


class ModelRegistry:
    """Events and models of the stored tables, and of ``folder`` if one is given."""

    def __init__(self, tables: Tables, folder: str | None = None):
        self.tables, self.folder = tables, folder

    def _added(self, name: str, schema: T.StructType | str) -> DataFrame:
        if self.folder is None:
            return self.tables.spark.createDataFrame([], schema)
        return read_or_empty(self.tables.spark, f"{self.folder}/{name}", schema)

    @property
    def events(self) -> DataFrame:
        """All registry events."""
        events = self.tables.registry_events
        return events if self.folder is None else events.unionByName(self._added("events", REGISTRY_EVENTS))

    @property
    def models(self) -> DataFrame:
        """All saved models, one row per training run."""
        models = self.tables.model_artifacts
        added = self._added("models", TRAINED_MODELS)
        return models if self.folder is None else models.unionByName(added.select(*models.columns))

    @property
    def trees(self) -> DataFrame | None:
        """Trees of the models trained since, one row per run and tree."""
        return None if self.folder is None else self._added("trees", TREES)

    @property
    def log(self) -> DataFrame:
        """The run log: one row per tag, parameter, setting and metric of a training."""
        return self._added("log", RUN_LOG)

    def add_log(self, entries: DataFrame) -> None:
        """Append the entries of new training runs."""
        entries.write.mode("append").parquet(f"{self.folder}/log")

    def register(self, models: DataFrame, trees: DataFrame, events: DataFrame) -> None:
        """Save models with their trees, then append the events that register them."""
        models.write.mode("append").parquet(f"{self.folder}/models")
        trees.write.mode("append").parquet(f"{self.folder}/trees")
        events.write.mode("append").parquet(f"{self.folder}/events")
