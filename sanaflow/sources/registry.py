"""A model registry kept as tables in a shared folder.

Each registration saves the fitted pipeline under
``<root>/models/<name>/<version>`` and appends one row to the index table
``<root>/index``. Versions are whole numbers; 'latest' is the highest number.
Appending to the index is the publishing step, so a model is visible only
once it is completely saved.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

INDEX_SCHEMA = ("model_name string, model_version bigint, family string, threshold double, "
                "params map<string,string>, meta string, trained_on string, registered_at timestamp_ntz, "
                "path string")


class ModelRegistry:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _index(self):
        try:
            return self.spark.read.parquet(f"{self.root}/index")
        except AnalysisException:
            return self.spark.createDataFrame([], INDEX_SCHEMA)

    def register(self, name: str, model: PipelineModel, family: str, threshold: float, params: dict,
                 meta: dict, trained_on: str) -> int:
        current = self._index().where(F.col("model_name") == name).agg(F.max("model_version")).first()[0]
        version = int(current or 0) + 1
        path = f"{self.root}/models/{name}/{version}"
        model.write().overwrite().save(path)
        row = (name, version, family, float(threshold), {k: str(v) for k, v in params.items()},
               json.dumps(meta, default=str), trained_on, dt.datetime.now(dt.UTC).replace(tzinfo=None), path)
        self.spark.createDataFrame([row], INDEX_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/index")
        return version

    def entry(self, name: str | None = None, version: str = "latest", trained_on: str | None = None) -> dict:
        """Index row of a model; 'latest' resolves to the highest version number.

        Asking for a name without versions raises ``LookupError``.
        """
        idx = self._index()
        if name is not None:
            idx = idx.where(F.col("model_name") == name)
        if trained_on is not None:
            idx = idx.where(F.col("trained_on") == trained_on)
        if version != "latest":
            idx = idx.where(F.col("model_version") == int(version))
        rows = idx.orderBy(F.col("registered_at").desc(), F.col("model_version").desc()).limit(1).collect()
        if not rows:
            raise LookupError(f"no registered model {name or ''} {version}".strip())
        out = rows[0].asDict()
        out["meta"] = json.loads(out["meta"]) if out["meta"] else {}
        return out

    def load(self, entry: dict) -> PipelineModel:
        return PipelineModel.load(entry["path"])
