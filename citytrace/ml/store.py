"""Published models that every application on the cluster can find.

A model is published under a name in a shared folder. Each version is written
to a folder of its own, and a mark is set when it is complete, in one step. Readers take the
latest marked version, so they see a whole model or none.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from citytrace.session import shared_dir

_MARK = "_PUBLISHED"


class ModelStore:
    """Models by name below ``root``, which is by default a folder next to all applications' workspaces."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/citytrace-models").rstrip("/")

    def _path(self, *parts: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def publish(self, name: str, model: PipelineModel) -> str:
        """Save ``model`` as the latest version of ``name``; earlier versions stay. Returns its path."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        model.save(f"{self.root}/{name}/{version}")
        mark, files = self._path(name, version, _MARK)
        files.create(mark, False).close()
        return f"{self.root}/{name}/{version}"

    def find(self, name: str) -> str | None:
        """Path of the latest complete version of ``name``, or None."""
        folder, files = self._path(name)
        if not files.exists(folder):
            return None
        versions = sorted((status.getPath().getName() for status in files.listStatus(folder)), reverse=True)
        found = next((version for version in versions if files.exists(self._path(name, version, _MARK)[0])), None)
        return found and f"{self.root}/{name}/{found}"

    def load(self, name: str) -> PipelineModel:
        """The latest complete version of ``name``; an error if there is none."""
        path = self.find(name)
        if path is None:
            raise FileNotFoundError(f"no published model {name!r} in {self.root}")
        return PipelineModel.load(path)
