"""Trained models kept as numbered versions below one folder."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from churnkit.session import list_folders, make_dir

MODEL, PUBLISHED = "model", "published"


class ModelVersions:
    """The versions of one model; the current one is the last that was saved in full.

    A version counts once its folder holds the mark ``published``, which is made after the
    model is saved.  So a run that fails while training or saving leaves the
    current version as it was; its number isn't used again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, number: int) -> str:
        return f"{self.folder}/version={number}"

    def numbers(self) -> list[int]:
        """All versions begun, in order."""
        names = [name.split("=", 1)[1] for name in list_folders(self.spark, self.folder) if name.startswith("version=")]
        return sorted(int(n) for n in names if n.isdigit())

    def current(self) -> int | None:
        """The last published version, or None."""
        for number in reversed(self.numbers()):
            if PUBLISHED in list_folders(self.spark, self._path(number)):
                return number
        return None

    def publish(self, model: PipelineModel) -> int:
        """Save the model as the next version and make it the current one."""
        number = max(self.numbers(), default=0) + 1
        model.save(f"{self._path(number)}/{MODEL}")
        make_dir(self.spark, f"{self._path(number)}/{PUBLISHED}")
        return number

    def load(self, number: int) -> PipelineModel:
        return PipelineModel.load(f"{self._path(number)}/{MODEL}")
