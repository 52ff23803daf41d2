"""Merge-on-read upserts that write only the rows for incoming keys.

Each load is written to its own partition, called a layer, and reads resolve every key to the latest
layer containing it. Existing rows are rewritten only by compaction, which keeps the layer count
small. Loads and compactions write a new partition before deleting anything, so a failure never
loses an earlier load. Rerunning a load overwrites its own layer; retry it if that fails. Concurrent
writers are not supported.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, struct, to_json, unhex

from cuffline.functions.parsing import or_default
from cuffline.operators.joins import lookup_join, null_safe_join
from cuffline.sources.warehouse import PathDataset

LAYER = "layer"
FIRST_LOAD = "first_load"
LAST_LOAD = "last_load"

MAX_LAYERS = 16
# Load n is written to layer 10 * n, reserving layer numbers for compactions between loads.
LAYERS_PER_LOAD = 10


@dataclass(frozen=True)
class KeyedStore:
    """A table or folder that supports upserts by key. Key comparisons are null-safe.

    The caller must assign load numbers in ascending order.
    """

    store: PathDataset
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return the current rows, unshuffled if the newer layers' keys can be broadcast."""
        return self._current(self._layers())

    def upsert(self, updates: DataFrame, load_no: int) -> None:
        """Replace all rows for matching keys and insert new keys, leaving other keys unchanged."""
        self._write(updates, load_no * LAYERS_PER_LOAD)
        if len(layers := self._layers()) > MAX_LAYERS:
            self._fold(self._without_large_old_ones(layers))

    def merge(
        self,
        updates: DataFrame,
        load_no: int,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert `combine(existing, updates)`, where `existing` is the incoming keys' prior state.

        The initial load is written without calling `combine`.
        """
        prior_layers = [
            layer for layer in self._layers() if layer < load_no * LAYERS_PER_LOAD
        ]
        if not prior_layers:
            self.upsert(updates, load_no)
            return
        updates.persist()
        try:
            update_keys = updates.select(*self.keys).distinct()
            existing = lookup_join(
                self._current(prior_layers), update_keys, self.keys, "left_semi"
            )
            self.upsert(combine(existing, updates), load_no)
        finally:
            updates.unpersist()

    def upsert_tracked(
        self, updates: DataFrame, load_no: int, only_changes: bool = False
    ) -> None:
        """Upsert one row per key, recording which load inserted it and which last updated it.

        With `only_changes`, unchanged rows are skipped.
        """
        row_hash = unhex(md5(to_json(struct(*updates.columns))))

        def preserve_first_load(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            existing_hashes = existing.select(
                *self.keys, FIRST_LOAD, row_hash.alias("_digest")
            )
            joined = null_safe_join(
                incoming.drop(FIRST_LOAD), existing_hashes, self.keys, "left"
            )
            if only_changes:
                joined = joined.filter(~row_hash.eqNullSafe(col("_digest")))
            first_load = or_default(FIRST_LOAD, load_no)
            return joined.withColumn(FIRST_LOAD, first_load).select(existing.columns)

        tracked = updates.withColumns(
            {FIRST_LOAD: lit(load_no), LAST_LOAD: lit(load_no)}
        )
        self.merge(tracked, load_no, preserve_first_load)

    def compact(self) -> None:
        """Compact all layers into one, removing superseded rows from storage."""
        if len(layers := self._layers()) > 1:
            self._fold(layers)

    def _layers(self) -> list[int]:
        return sorted(map(int, self.store.partition_values(LAYER)))

    def _current(self, layers: list[int]) -> DataFrame:
        df = self.store.read().filter(col(LAYER).isin(layers))
        if len(layers) < 2:
            return df.drop(LAYER)
        deltas = df.filter(col(LAYER) > layers[0])
        latest_layers = deltas.groupBy(*self.keys).agg(F.max(LAYER).alias("_newest"))
        return (
            lookup_join(df, latest_layers, self.keys, "left")
            .filter(col(LAYER) == or_default("_newest", layers[0]))
            .drop(LAYER, "_newest")
        )

    def _without_large_old_ones(self, layers: list[int]) -> list[int]:
        """Skip old layers larger than all newer ones combined, to limit write amplification."""
        sizes = dict.fromkeys(layers, 0) | dict(
            self.store.read().groupBy(LAYER).count().collect()
        )
        while len(layers) > 2 and sizes[layers[0]] > sum(
            sizes[layer] for layer in layers[1:]
        ):
            layers = layers[1:]
        return layers

    def _fold(self, layers: list[int]) -> None:
        target_layer = layers[-1] + bool((layers[-1] + 1) % LAYERS_PER_LOAD)
        self._write(self._current(layers), target_layer)
        self.store.clear_partitions(
            LAYER, [layer for layer in layers if layer != target_layer]
        )

    def _write(self, df: DataFrame, layer: int) -> None:
        self.store.replace_partitions(df.withColumn(LAYER, lit(layer)), LAYER)
