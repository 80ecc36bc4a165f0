"""One table that backfills and many upload runs fill at the same time.

A job writes the files of its run, or of many runs, into a folder of its own,
partitioned by run and country, and then one small record that names the
folder and the runs.  A reader follows the records, so it sees a run whole or
not at all:

* a run that fails leaves no record, hence no rows;
* a run that is tried again under its name adds its rows once;
* runs never touch each other's files, whatever their order and overlap.

Compaction is a run that stands for others: its record names them.  It
counts only while all of them are there, so of two compactions of the same
runs one has no effect, and the table always holds each run's rows once.
Files that nothing reads any more stay until a retention job removes the
folders in ``unread_folders``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airshed.sinks.schema_merge import merged_type

RECORD = "runs array<string>, folder string, columns string, level int, stands_for array<string>"
FOLDER, RUN = "_run_folder", "_run"
FILE_BYTES = 256 << 20


@dataclass
class RunTable:
    """A table at ``path``; ``fmt`` and ``options`` go to Spark's writer as they are."""

    spark: SparkSession
    path: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def runs(self) -> dict[str, dict | None]:
        """All runs by name, with the record of those that count now; None: a compaction stands for the run.

        There is one name a run, so the driver holds fewer of them than it
        holds file names whenever Spark reads the table.
        """
        try:
            found = self.spark.read.schema(RECORD).json(f"{self.path}/runs/*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        live: dict[str, dict | None] = {}
        for record in sorted((r.asDict() for r in found), key=lambda r: (r["level"], r["folder"])):
            if all(live.get(run) for run in record["stands_for"]):
                # Another job may have added some of its runs at the same time.
                record["doubled"] = [run for run in record["runs"] if run in live]
                live.update(dict.fromkeys(record["stands_for"]))  # their names stay taken
                live.update({run: record for run in record["runs"] if run not in live})
        return live

    def records(self) -> dict[str, dict]:
        """The runs that count now, by name."""
        return {run: record for run, record in self.runs().items() if record}

    def append(self, rows: DataFrame, run: str) -> None:
        """Add the rows of one run; a run that is there already adds nothing."""
        if run not in self.runs():
            self._write(rows.withColumn(RUN, F.lit(run)), [run], uuid.uuid4().hex)

    def append_each(self, rows: DataFrame, run: Column, runs: Iterable[str]) -> None:
        """Add many ``runs`` in one job; ``run`` names the run of a row.

        Each is a run as if it were appended alone, with data files of its
        own; those that are there already add nothing.  The time follows the
        rows, not the number of runs.
        """
        runs, known = set(runs), self.runs().keys()
        if runs <= known:
            return
        named = rows.withColumn(RUN, run)
        if runs & known:
            named = named.where(~F.col(RUN).isin(sorted(runs & known)))
        self._write(named.hint("rebalance", RUN), sorted(runs - known), uuid.uuid4().hex)

    def _write(self, rows: DataFrame, runs: list[str], folder: str, level: int = 0, stands_for: Iterable[str] = ()) -> None:
        (rows.write.format(self.fmt).options(**self.options).partitionBy(RUN, "country")
         .save(f"{self.path}/rows/{FOLDER}={folder}"))
        record = [(runs, folder, rows.drop(RUN).schema.json(), level, list(stands_for))]
        # One file in a folder of its own appears by a single rename.
        self.spark.createDataFrame(record, RECORD).coalesce(1).write.json(f"{self.path}/runs/{folder}")

    def _load(self, records: Iterable[dict]) -> DataFrame:
        schema, records = StructType(), {r["folder"]: r for r in records}.values()
        for columns in sorted({r["columns"] for r in records}):
            schema = merged_type(schema, StructType.fromJson(json.loads(columns)))
        folders = [f"{self.path}/rows/{FOLDER}={r['folder']}" for r in records]
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.format(self.fmt).options(**self.options).option("basePath", f"{self.path}/rows")
        rows = reader.schema(StructType([*schema, *(StructField(n, StringType()) for n in (FOLDER, RUN))])).load(folders)
        for r in records:
            if r["doubled"]:
                rows = rows.where((F.col(FOLDER) != r["folder"]) | ~F.col(RUN).isin(r["doubled"]))
        return rows.drop(FOLDER, RUN)

    def read(self) -> DataFrame:
        """The rows of all runs; a column that a run lacks is NULL."""
        return self._load(self.records().values())

    def files(self) -> DataFrame:
        """``country``, ``rows``, ``files`` and ``bytes`` of the data files that a reader uses now."""
        records = self.records().values()
        if not records:
            return self.spark.createDataFrame([], "country string, rows long, files long, bytes long")
        each = self._load(records).groupBy("country", "_metadata.file_path").agg(
            F.count(F.lit(1)).alias("n"), F.max("_metadata.file_size").alias("size"))
        return each.groupBy("country").agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Rewrite the files of all runs there are now into files of about ``file_bytes``.

        Rows and columns stay.  Until the record is written, and for readers
        that have begun, the old files count, so a job that stops midway
        loses nothing; runs that end meanwhile stay beside the new files.
        """
        records = self.records()
        wanted = {r.country: -(-r.bytes // file_bytes) for r in self.files().collect()}
        if len(records) < 2:
            return
        rows = self._load(records.values())
        parts = F.lit(1)
        for country, n in wanted.items():
            if n > 1:
                parts = F.when(F.col("country").eqNullSafe(country), n).otherwise(parts)
        dealt = rows.repartition(max(1, sum(wanted.values())), "country", F.pmod(F.xxhash64(*rows.columns), parts))
        folder = uuid.uuid4().hex
        self._write(dealt.withColumn(RUN, F.lit(folder)), [folder], folder, 1 + max(r["level"] for r in records.values()), records)

    def unread_folders(self) -> list[str]:
        """Folders of runs that compactions stand for: no new reader opens them."""
        found = self.spark.read.schema(RECORD).json(f"{self.path}/runs/*").select("folder").collect()
        used = {r["folder"] for r in self.records().values()}
        return sorted(f"{self.path}/rows/{FOLDER}={r.folder}" for r in found if r.folder not in used)
