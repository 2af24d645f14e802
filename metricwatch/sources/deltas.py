"""A merge-on-read table for streaming upserts, with write cost proportional to the micro-batch size.

Each batch appends a delta, a Parquet directory named ``batches=<first>-<last>``, and reads merge the deltas.
Compaction is size-tiered: the latest deltas are combined whenever they cover similar numbers of batches. Both write
amplification and the number of directories per read therefore grow only logarithmically.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.sources.sinks import publish
from metricwatch.sources.storage import Location, create_empty_df

_DELTA_NAME_PATTERN = re.compile(r"batches=(\d+)-(\d+)")


class DeltaFolder:
    """A single-writer upsert table. ``merge_fn`` must yield one row per key, unaffected by row order or duplicates.

    Compacted deltas are retained until the next compaction so in-flight reads can finish. The writer then deletes only
    those it wrote itself; any left by an earlier run are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
    ):
        self._spark = spark
        self._folder = Location(spark, path)
        self._schema = schema
        self._resolve, self._fan_in = merge_fn, fan_in
        self._written: dict[range, Location] = {}

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert the next micro-batch and compact if needed. Batches already written are skipped."""
        if not any(batch_id in batch_range for batch_range in self._deltas()):
            self._write(df, range(batch_id, batch_id + 1))
        while len(
            latest_deltas := self._deltas()[-self._fan_in :]
        ) == self._fan_in and len(latest_deltas[0]) < 2 * len(latest_deltas[-1]):
            for obsolete_delta in self._written.keys() - self._deltas():
                self._written.pop(obsolete_delta).discard()
            self._write(
                self._rows(latest_deltas),
                range(latest_deltas[0].start, latest_deltas[-1].stop),
            )

    def read(self, keys: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``keys``, a predicate on the key columns."""
        deltas = self._deltas()
        df = self._rows(deltas).filter(F.lit(True) if keys is None else keys)
        return self._resolve(df).select(df.columns) if len(deltas) > 1 else df

    def _deltas(self) -> list[range]:
        """Return the batch ID range of each active delta, oldest first."""
        batch_ranges = (
            range(int(m[1]), int(m[2]) + 1)
            for m in map(_DELTA_NAME_PATTERN.fullmatch, self._folder.names())
            if m
        )
        deltas = []
        for batch_range in sorted(batch_ranges, key=lambda r: (r.start, -r.stop)):
            if not deltas or batch_range.start >= deltas[-1].stop:
                deltas.append(batch_range)
        return deltas

    def _rows(self, deltas: list[range]) -> DataFrame:
        paths = [
            str(self._folder / _format_delta_name(batch_range))
            for batch_range in deltas
        ]
        return (
            self._spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, self._schema)
        )

    def _write(self, df: DataFrame, batch_range: range) -> None:
        self._written[batch_range] = publish(
            self._resolve(df), str(self._folder), _format_delta_name(batch_range)
        )


def _format_delta_name(batch_range: range) -> str:
    return f"batches={batch_range[0]}-{batch_range[-1]}"
