"""An LSM-style store of previously seen line hashes, kept as sorted runs in a shared folder.

A run is a Parquet table bucketed and sorted by ``line_hash``. All runs use the same bucketing, so a
batch is shuffled once and then sort-merge joined with each run without shuffling the run. Runs are
immutable; a small JSON manifest lists the active ones.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.filesystem import qualify_path, read_json_file, write_note
from lotledger.operators.joins import union_all
from lotledger.scratch import freeing_shuffles

_SCHEMA = "line_hash binary, doc_id long"


class LineRunStore:
    """Maps each ``line_hash`` to the ``doc_id`` that retains the line. Supports a single writer.

    When a level reaches ``fanout`` runs, they are compacted into one run on the next level, so both
    the number of runs joined per batch and the write amplification are logarithmic. Superseded runs
    stay in the folder for readers still using them; ``current_folders`` lists the active ones.
    ``buckets`` is fixed on first use of the folder and defaults to the shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fanout: int = 3,
    ) -> None:
        if fanout < 2:
            raise ValueError("compaction merges at least two runs")
        self._spark, self._fanout = spark, fanout
        self._folder = qualify_path(spark, folder)
        self._note = f"{self._folder}/_runs.json"
        self._state = read_json_file(spark, self._note) or {
            "buckets": buckets or int(spark.conf.get("spark.sql.shuffle.partitions")),
            "levels": [[]],
        }

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line_hash`` and ``doc_id``, assigning each new hash to its largest id.

        Idempotent: adding a batch again inserts no hashes, so an interrupted job can be retried.
        """
        new_hashes = self._in_buckets(
            lines.groupBy("line_hash").agg(F.max("doc_id").alias("doc_id"))
        )
        for name in self._names():
            new_hashes = new_hashes.join(
                self._read(name).hint("merge"), "line_hash", "anti"
            )
        levels = [list(level) for level in self._state["levels"]]
        levels[0].append(self._write(new_hashes))
        self._compact(levels)
        state = {**self._state, "levels": levels}
        write_note(self._spark, self._note, state)
        self._state = state

    def keepers(self) -> DataFrame:
        """Return one row per stored ``line_hash``, with the ``doc_id`` that retains the line."""
        runs = [self._read(name) for name in self._names()]
        return union_all(runs or [self._spark.createDataFrame([], _SCHEMA)])

    def runs_per_level(self) -> list[int]:
        """Return the number of active runs per level, starting with the newest, smallest level."""
        return [len(level) for level in self._state["levels"]]

    def current_folders(self) -> list[str]:
        """Return the folder paths of the active runs."""
        return [f"{self._folder}/{name}" for name in self._names()]

    def _names(self) -> list[str]:
        return [name for level in self._state["levels"] for name in level]

    def _compact(self, levels: list[list[str]]) -> None:
        for level_index, level in enumerate(levels):
            if len(level) < self._fanout:
                continue
            folders = [f"{self._folder}/{name}" for name in level]
            merged = self._spark.read.schema(_SCHEMA).parquet(*folders)
            if level_index + 1 == len(levels):
                levels.append([])
            levels[level_index + 1].append(self._write(self._in_buckets(merged)))
            level.clear()

    def _in_buckets(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self._state["buckets"], "line_hash")

    def _write(self, rows: DataFrame) -> str:
        name = f"run-{uuid.uuid4().hex}"
        writer = rows.write.bucketBy(self._state["buckets"], "line_hash").sortBy(
            "line_hash"
        )
        with self._table_name() as table, freeing_shuffles(self._spark):
            writer.saveAsTable(table, format="parquet", path=f"{self._folder}/{name}")
        return name

    def _read(self, name: str) -> DataFrame:
        location = f"{self._folder}/{name}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_SCHEMA}) USING parquet "
                "CLUSTERED BY (line_hash) SORTED BY (line_hash) "
                f"INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog, so runs are registered there briefly.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
