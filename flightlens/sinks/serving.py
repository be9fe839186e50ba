"""Keyed upsert into the serving table of best flights.

A row replaces every stored row with the same key. Against a keyed store
(for example the Cassandra connector, whose insert is an upsert) the new rows
are simply appended. Against a file table the new version is written to a
new folder: the stored rows whose key no new row has, with their repeats,
plus the new rows. That is one shuffle of the stored keys against the new
keys, with no collect on the driver.

The number of rows written is counted while writing, through an observed
metric, so reporting it costs no extra pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from flightlens.schema import SERVING_COLUMNS, SERVING_KEY

FILE_FORMATS = ("parquet", "orc", "json")


def upsert(store: DataFrame, updates: DataFrame, keys: Sequence[str] = SERVING_KEY) -> DataFrame:
    """The serving table after replacing, key by key, stored rows with ``updates``.

    ``updates`` must hold one row per key.
    """
    kept = store.join(updates.select(*keys), list(keys), "left_anti")
    return kept.select(*SERVING_COLUMNS).unionByName(updates.select(*SERVING_COLUMNS))


@dataclass
class WriteReport:
    """What a serving-table write did."""

    rows_written: int
    target: str


def write_serving_table(
    updates: DataFrame,
    target: str,
    store: DataFrame | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    keys: Sequence[str] = SERVING_KEY,
) -> WriteReport:
    """Upsert ``updates`` into the serving table and report the rows written.

    For a file format, ``store`` is the current table and ``target`` a new
    folder that receives the new version. For any other format ``target`` is
    ignored and the rows are appended through the connector given by ``fmt``
    and ``options``, which performs the upsert itself.
    """
    obs = Observation("serving_write")
    counted = updates.select(*SERVING_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows_written"))
    if fmt in FILE_FORMATS:
        if store is None:
            raise ValueError("a file-based serving table needs the current table as `store`")
        upsert(store, counted, keys).write.format(fmt).options(**(options or {})).mode("errorifexists").save(target)
    else:
        counted.write.format(fmt).options(**(options or {})).mode("append").save()
    return WriteReport(rows_written=int(obs.get.get("rows_written", 0)), target=target)
