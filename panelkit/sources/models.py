"""Named, stored regression models with their training-time evaluation.

Each save of a name writes a new version folder (the linear model's fill and
coefficient tables, or an MLlib ``PipelineModel``, plus the one-row evaluation
computed when it was trained) and then commits it; loading a name reads the
latest committed version. Saving a name again therefore replaces the earlier
model for every reader without deleting it, and an interrupted save leaves
the previous model in place.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelkit.operators.linear import LinearModel, load_model, save_model
from panelkit.sources.tables import PanelStore, new_version

EVALUATION_SCHEMA = T.StructType([])


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = PanelStore(spark, root)

    def _new(self, name: str) -> tuple[str, str]:
        version = new_version()
        return version, self.store.version_path(name, version)

    def _current(self, name: str) -> str:
        current = self.store.current_version(name)
        if current is None:
            raise FileNotFoundError(f"no model named {name} under {self.store.root}")
        return self.store.version_path(name, current[0])

    def _finish(self, name: str, version: str, folder: str, evaluation: DataFrame | None) -> None:
        schema = EVALUATION_SCHEMA
        if evaluation is not None:
            # One file, but every partition is computed by a task of its own.
            evaluation.repartition(1).write.mode("errorifexists").parquet(f"{folder}/evaluation")
            schema = evaluation.schema
        self.store.commit(name, version, schema)

    def save(self, name: str, model: PipelineModel, evaluation: DataFrame | None = None) -> None:
        """Stores an MLlib ``PipelineModel`` under ``name``, replacing an earlier one for readers."""
        version, folder = self._new(name)
        model.write().save(f"{folder}/model")
        self._finish(name, version, folder, evaluation)

    def load(self, name: str) -> PipelineModel:
        return PipelineModel.load(f"{self._current(name)}/model")

    def save_linear(self, name: str, model: LinearModel, evaluation: DataFrame | None = None) -> None:
        """Stores a linear model's fills and coefficients under ``name``, replacing an earlier one for readers."""
        version, folder = self._new(name)
        save_model(model, f"{folder}/linear", self.spark)
        self._finish(name, version, folder, evaluation)

    def load_linear(self, name: str) -> LinearModel:
        return load_model(f"{self._current(name)}/linear", self.spark)

    def evaluation(self, name: str) -> DataFrame:
        """The evaluation stored when ``name`` was trained."""
        return self.spark.read.parquet(f"{self._current(name)}/evaluation")
