"""Atomic multi-table commits: readers see either all of a run's writes or none of them.

Each write creates a new directory, called a layer, and existing files are immutable. A release is a
small JSON manifest listing the layers of each partition. It is committed by a single rename once
all layers are complete, so output from a failed run is never referenced or read. Layers are stored
under a separate directory so that readers cannot mistake them for a regular table.
"""

import json
import re
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from heatrank.operators.lookup import Lookup
from heatrank.sinks.warehouse import (
    PartitionValue,
    Table,
    Warehouse,
    repartition_for_write,
)
from heatrank.storage import FileSystemClient

RELEASES_DIR = "releases"
LAYER = "layer"


class Release:
    """A snapshot of the warehouse tables at the latest release, or empty if none was published.

    Writes are visible to this instance immediately, and to other readers after :meth:`publish`.
    ``label`` is the label of the latest release. Concurrent writers are not supported.
    """

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.root = warehouse.root
        self._folders = FileSystemClient(self.spark, self.root)
        file_names = self._folders.names(f"{self.root}/{RELEASES_DIR}")
        matches = (re.fullmatch(r"([0-9]+)\.json", name) for name in file_names)
        self.number = max((int(match[1]) for match in matches if match), default=0)
        manifest_path = self._file(self.number)
        manifest = (
            json.loads(self._folders.read_text(manifest_path)) if self.number else {}
        )
        self.label: str | None = manifest.get("label")
        self._layers: dict[str, dict[str, list[str]]] = manifest.get("layers", {})

    def layers(self, table: Table, partition: PartitionValue | str) -> list[str]:
        """Return the IDs of the layers that make up a partition."""
        return self._layers.get(table.name, {}).get(str(partition), [])

    def exists(self, table: Table, partition: PartitionValue) -> bool:
        """Return whether a partition has been written, even if it is empty."""
        return str(partition) in self._layers.get(table.name, {})

    def read(
        self, table: Table, partitions: Collection[PartitionValue] | None = None
    ) -> DataFrame:
        """Read a table or the given partitions. Later writes do not affect the result."""
        base_path = self._folder(table)
        selected_partitions = (
            self._layers.get(table.name, {}) if partitions is None else partitions
        )
        paths = {
            f"{base_path}/{LAYER}={layer}/{table.partition}={partition}"
            for partition in selected_partitions
            for layer in self.layers(table, partition)
        }
        reader = self.spark.read.schema(table.stored_schema().add(LAYER, "string"))
        reader = reader.option("basePath", base_path) if paths else reader
        return reader.parquet(*sorted(paths)).select(*table.columns())

    def append(self, table: Table, rows: DataFrame, arranged: bool = False) -> None:
        """Append rows to their partitions as a new layer."""
        layer = uuid.uuid4().hex
        path = f"{self._folder(table)}/{LAYER}={layer}"
        repartition_for_write(table, rows, arranged).write.partitionBy(
            table.partition
        ).parquet(path)
        layers_by_partition = self._layers.setdefault(table.name, {})
        for column, _, partition in (
            name.partition("=") for name in self._folders.names(path)
        ):
            if column == table.partition:
                layers_by_partition.setdefault(partition, []).append(layer)

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: Collection[PartitionValue]
    ) -> None:
        """Overwrite ``partitions`` with ``rows``. Every row must belong to one of them."""
        if partitions:
            self._layers.setdefault(table.name, {}).update(
                {str(value): [] for value in partitions}
            )
            self.append(table, rows)

    def merge(
        self,
        table: Table,
        keys: DataFrame,
        rows: DataFrame,
        partitions: Collection[PartitionValue] | None = None,
    ) -> None:
        """Delete the existing rows that match ``keys`` and insert ``rows``.

        Matching is null-safe, and each key is expected to match only a few rows. If ``partitions``
        is given and covers all keys and rows, new keys may be omitted from ``keys``.
        """
        join_key = struct(*keys.columns).alias("_key")
        changed_keys = Lookup(keys.select(join_key))
        if partitions is None:
            partitions = table.partitions_of(changed_keys.frame.select("_key.*"))
        existing = self.read(table, partitions).select("*", join_key)
        unchanged = changed_keys.join(existing, ["_key"], "left_anti", balanced=True)
        merged = table.conform(unchanged).unionByName(table.conform(rows))
        self.replace_partitions(table, merged, partitions)

    def publish(self, label: str) -> None:
        """Commit all writes atomically. Fails if another run has published in the meantime."""
        manifest = json.dumps({"label": label, "layers": self._layers})
        self._folders.publish_text(self._file(self.number + 1), manifest)
        self.number, self.label = self.number + 1, label

    def _folder(self, table: Table) -> str:
        return f"{self.root}/layers/{table.name}"

    def _file(self, number: int) -> str:
        return f"{self.root}/{RELEASES_DIR}/{number:06}.json"
