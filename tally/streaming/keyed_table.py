"""A keyed Parquet table that takes atomic, idempotent merges.

Every merge adds one layer: a folder with the new rows and one with the keys they replace.
A key's rows are those of the newest layer that names the key, so a merge writes in
proportion to what it delivers, not to what is stored. A small manifest lists the layers
and is replaced in one rename. A merge that stops half-way leaves the manifest, and so the
table, as it was; running the same merge again gives the same table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.sources import fs

MANIFEST = "_manifest.json"

MAX_LAYERS = 16
"""A merge that would leave more layers than this writes all current rows as a single one."""


class KeyedTable:
    """Rows of ``schema`` under ``path``, replaced together by their values of ``keys``.

    A key may hold several rows: with the day as key, a merge replaces whole days. Rows
    whose key is null are not kept. Folders of layers that a later merge has combined stay,
    because a reader may still be using them; those that the manifest no longer names can be
    deleted once no such reader is left.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys

    def _manifest(self) -> dict:
        text = fs.read_small_text(self.spark, f"{self.path}/{MANIFEST}")
        return json.loads(text) if text else {"version": 0, "layers": []}

    def read(self) -> DataFrame:
        """The current rows."""
        return self._rows(self._manifest()["layers"])

    def _columns(self) -> list[str]:
        return [f.split()[0] for f in self.schema.split(",")]

    def _rows(self, layers: list[str]) -> DataFrame:
        if not layers:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(f"{self.schema}, _layer bigint").parquet(
            *[f"{self.path}/{layer}/rows" for layer in layers])
        if len(layers) > 1:
            newest = (self.spark.read.parquet(*[f"{self.path}/{layer}/keys" for layer in layers])
                      .groupBy(*self.keys).agg(F.max("_layer").alias("_layer")))
            stored = stored.join(newest, [*self.keys, "_layer"], "left_semi")
        return stored.select(*self._columns())

    def _write_layer(self, rows: DataFrame, replaced_keys: DataFrame | None, version: int) -> str | None:
        """The folder of a new layer, or None if it names no key."""
        layer = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path}/{layer}"
        number = F.lit(version).cast("bigint").alias("_layer")
        present = F.lit(True)
        for key in self.keys:
            present = present & F.col(key).isNotNull()
        rows.where(present).select(*self._columns(), number).write.parquet(f"{target}/rows")
        written = self.spark.read.schema(self.schema).parquet(f"{target}/rows")
        keys = written.select(*self.keys)
        if replaced_keys is not None:
            keys = keys.unionByName(replaced_keys.where(present).select(*self.keys))
        keys.distinct().select(*self.keys, number).write.parquet(f"{target}/keys")
        return None if self.spark.read.parquet(f"{target}/keys").isEmpty() else layer

    def merge(self, updates: DataFrame, replaced_keys: DataFrame | None = None) -> None:
        """Merge ``updates`` atomically: each of their keys replaces all current rows with it.

        ``replaced_keys`` names further keys whose rows go even if ``updates`` has none for them.
        """
        manifest = self._manifest()
        version = int(manifest["version"]) + 1
        layer = self._write_layer(updates, replaced_keys, version)
        if layer is None:
            return
        layers = [*manifest["layers"], layer]
        if len(layers) > MAX_LAYERS:
            version += 1
            combined = self._write_layer(self._rows(layers), None, version)
            layers = [combined] if combined else []
        fs.replace_pointer(self.spark, f"{self.path}/{MANIFEST}",
                           json.dumps({"version": version, "layers": layers}, sort_keys=True))
