"""An idempotent streaming sink that commits each micro-batch exactly once."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from halfstar.sources.store import Store, Version

PARTS_PER_TIER = 8


@dataclass(frozen=True)
class LiveTable:
    """A table that publishes one part per batch and lists the active parts in its latest manifest.

    Without `combine`, the table is the union of those parts. With it, the table has one row per
    key: `combine` merges rows with the same key, e.g. by summing them or selecting the latest, and
    must be commutative and associative.

    Every `parts_per_tier` parts in a tier are compacted into one part in the next, so both the part
    count and write amplification grow logarithmically with the number of batches.
    """

    store: Store
    combine: Callable[[DataFrame], DataFrame] | None = None
    parts_per_tier: int = PARTS_PER_TIER

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch, unless it is a replay of the last committed batch after a restart."""
        latest = self.store.latest()
        if latest and latest.notes["batch_id"] > batch_id:
            raise ValueError(
                f"{self.store.folder} is ahead of the stream, whose progress is lost"
            )
        if latest and latest.notes["batch_id"] == batch_id:
            # The stream's state only advances when the batch is fully consumed.
            df.write.format("noop").mode("append").save()
            return
        part_tiers, target_tier = latest.notes["parts"] if latest else {}, 0
        while list(part_tiers.values()).count(target_tier) >= max(
            self.parts_per_tier - 1, 1
        ):
            target_tier += 1
        retained_parts = {
            name: tier for name, tier in part_tiers.items() if tier >= target_tier
        }
        if target_tier:
            df = self._combined(
                df.unionByName(
                    self._parts(latest, part_tiers.keys() - retained_parts.keys())
                )
            )
        with self.store.new_version() as version:
            version.write("part", df)
            version.notes.update(
                batch_id=batch_id, parts=retained_parts | {version.name: target_tier}
            )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        latest = self.store.current()
        parts = self._parts(latest, latest.notes["parts"])
        return self._combined(parts) if len(latest.notes["parts"]) > 1 else parts

    def _parts(self, latest: Version, part_names: Iterable[str]) -> DataFrame:
        reader = self.store.spark.read.schema(
            StructType.fromJson(latest.schemas["part"])
        )
        return reader.parquet(
            *(f"{self.store.folder}/{name}/part" for name in part_names)
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.combine(df) if self.combine else df
