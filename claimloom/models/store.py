"""Model persistence: small parameters are stored as JSON, and artifacts that grow with the data as Parquet."""

import json
import logging
from collections.abc import Callable
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimloom.sources.files import FileSystem, check_schema, read_table, table_path
from claimloom.sources.tables import Table

logger = logging.getLogger(__name__)


class ModelFolder:
    """Artifact folder for one model. Training is skipped if the model exists, so retraining requires a new folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark)
        self._pointer = f"{path}/_TRAINED"
        self._attempt: str | None = None

    def train_once(self, train_fn: Callable[[], None], **parameters: object) -> None:
        """Call ``train_fn``, which saves the model here, unless training has already completed with these parameters.

        Each attempt writes to its own subfolder, so a failed attempt does not block a retry. Raises
        ``FileExistsError`` if the folder contains a model trained with different parameters.
        """
        requested = {name: str(value) for name, value in parameters.items()}
        if self._files.exists(self._pointer):
            if (saved := self._training()["parameters"]) != requested:
                raise FileExistsError(
                    f"The model in {self.path} was trained with {saved}, not {requested}"
                )
            logger.info("Using the model in %s", self.path)
            return
        self._attempt = f"attempt-{uuid4().hex}"
        try:
            train_fn()
            self._files.create_text(
                self._pointer,
                json.dumps({"attempt": self._attempt, "parameters": requested}),
            )
        finally:
            self._attempt = None

    def save(self, name: str, data: Any) -> None:
        self._files.create_text(
            f"{self._folder()}/{name}.json", json.dumps(data, indent=2)
        )

    def load(self, name: str) -> Any:
        return json.loads(self._files.read_text(f"{self._folder()}/{name}.json"))

    def save_table(self, table: Table, df: DataFrame) -> None:
        check_schema(df, table)
        df.select(*table.columns).write.parquet(table_path(self._folder(), table))

    def load_table(self, table: Table) -> DataFrame:
        return read_table(self.spark, self._folder(), table)

    def report_quality(self, metrics: dict[str, Any]) -> None:
        """Log evaluation metrics. Only the first set, from the training run, is saved to ``quality.json``."""
        logger.info("Quality of the model in %s: %s", self.path, metrics)
        if not self._files.exists(f"{self._folder()}/quality.json"):
            self.save("quality", metrics)

    def _training(self) -> dict:
        return json.loads(self._files.read_text(self._pointer))

    def _folder(self) -> str:
        return f"{self.path}/{self._attempt or self._training()['attempt']}"
