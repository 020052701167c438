"""Bronze layer storage: all ingested rows as Parquet, with one subfolder per load."""

from __future__ import annotations

import logging
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstar.schema import BIGINT, BRONZE, SALE_COLUMNS
from tillstar.sources.files import Folder
from tillstar.sources.inputs import read_folders

log = logging.getLogger(__name__)

_LOAD_PREFIX = "load_id="
_RECEIPT_FILE = "_receipt.json"
_HISTORY = "_history"
_HISTORY_FILE = "history.json"


class Bronze:
    """An append-only folder of loads. Each load is committed atomically with a receipt that records its source.

    `history` holds rows ingested elsewhere before this folder was created. Once registered with `record_history`,
    they are visible to every reader of the folder.
    """

    def __init__(
        self, spark: SparkSession, path: str, history: DataFrame | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.history = history

    def read(
        self, after_load: int | None = None, through_load: int | None = None
    ) -> DataFrame:
        """Read all ingested rows, or only a range of loads. Files of loads outside the range are not listed."""
        load_ids = [
            load_id
            for load_id in self._loads()
            if through_load is None or load_id <= through_load
        ]
        selected_ids = [
            load_id
            for load_id in load_ids
            if after_load is None or load_id > after_load
        ]
        df = read_folders(
            self.spark,
            BRONZE.schema,
            [self.folder.child(f"{_LOAD_PREFIX}{n}") for n in selected_ids],
        )
        if (metadata := self.recorded_history()) is None:
            if self.history is not None and selected_ids == load_ids:
                df = df.unionByName(self._given_history)
        elif after_load is None or after_load < metadata["last_load_id"]:
            history = read_folders(self.spark, BRONZE.schema, [metadata["path"]])
            df = df.unionByName(
                history.filter(col("load_id") <= metadata["last_load_id"])
            )
        return df if after_load is None else df.filter(col("load_id") > after_load)

    def last_load_id(self) -> int:
        """Return the latest load ID, or 0 if nothing has been ingested."""
        if load_ids := self._loads():
            return load_ids[-1]
        return (
            metadata["last_load_id"]
            if (metadata := self.recorded_history())
            else self._last_load_in_history
        )

    def last_receipt(self, origin: str) -> dict | None:
        """Return the receipt of the latest load from `origin`, which a restarted job uses to resume."""
        for load_id in reversed(self._loads()):
            # Loads written by external programs have no receipt.
            receipt_path = f"{_LOAD_PREFIX}{load_id}/{_RECEIPT_FILE}"
            receipt = (
                self.folder.read_json(receipt_path)
                if self.folder.has(receipt_path)
                else {}
            )
            if receipt.pop("origin", None) == origin:
                return receipt
        return None

    def land(self, sales_df: DataFrame, load_id: int, origin: str, **receipt) -> None:
        """Append `sales_df` as load `load_id`. Raises `ConcurrentLoadError` if that load is already committed."""
        now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat()
        bronze_df = sales_df.select(
            *SALE_COLUMNS,
            lit(load_id).cast(BIGINT).alias("load_id"),
            lit(now).cast("timestamp_ntz").alias("loaded_at"),
        )
        staging_dir = Folder.staging_name()
        bronze_df.write.parquet(self.folder.child(staging_dir))
        self.folder.write_json(
            f"{staging_dir}/{_RECEIPT_FILE}", {"origin": origin, **receipt}
        )
        self.folder.reveal(staging_dir, f"{_LOAD_PREFIX}{load_id}")
        log.info("landed load %d (%s) in %s", load_id, origin, self.folder.path)

    def record_history(self, path: str | None = None) -> None:
        """Persist the history's location, once. Without `path`, the history is copied into this folder."""
        if self.history is None or self.recorded_history():
            return
        staging_dir = Folder.staging_name()
        if path is None:
            self._given_history.write.parquet(self.folder.child(f"{staging_dir}/rows"))
        location = (
            Folder(self.spark, path).path
            if path
            else self.folder.child(f"{_HISTORY}/rows")
        )
        metadata = {"path": location, "last_load_id": self._last_load_in_history}
        self.folder.write_json(f"{staging_dir}/{_HISTORY_FILE}", metadata)
        self.folder.reveal(staging_dir, _HISTORY)

    def recorded_history(self) -> dict | None:
        """Return the `path` and `last_load_id` of the registered history, or None if there is none."""
        return (
            self.folder.read_json(f"{_HISTORY}/{_HISTORY_FILE}")
            if self.folder.has(_HISTORY)
            else None
        )

    def _loads(self) -> list[int]:
        return sorted(
            int(name.removeprefix(_LOAD_PREFIX))
            for name in self.folder.matching(f"{_LOAD_PREFIX}*")
        )

    @cached_property
    def _given_history(self) -> DataFrame:
        """History before this folder's first load. Avoids duplicates if a mart is given its own bronze as history."""
        load_ids = self._loads()
        return (
            self.history.filter(col("load_id") < load_ids[0])
            if load_ids
            else self.history
        )

    @cached_property
    def _last_load_in_history(self) -> int:
        if self.history is None:
            return 0
        return self._given_history.agg(F.max("load_id")).first()[0] or 0
