"""Versioned access to a job's input tables and outputs."""

from collections.abc import Callable, Sequence
from posixpath import basename
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.sources import files
from claimflow.sources.parallelism import repartition_if_small
from claimflow.sources.schemas import SCHEMAS, check_layout
from claimflow.sources.scratch import (
    Counters,
    Counts,
    Result,
    get_application_folder,
    write_with_counters,
)
from claimflow.sources.versions import APPEND, REPLACE, REVISE, VersionHistory, Version

# Fully rewrite a revised table after this many versions, to compact small files and let old folders expire.
VERSIONS_PER_REPLACEMENT = 64
_SUPERSEDED_FILE = "_superseded.txt"


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None
) -> DataFrame:
    """Read Parquet paths. With a schema, inference is skipped and an empty path list gives an empty DataFrame."""
    if schema is None:
        return spark.read.parquet(*paths)
    if not paths:
        null_columns = (
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        )
        return spark.range(0).select(*null_columns).filter(F.lit(False))
    return spark.read.schema(schema).parquet(*paths)


def _versions_since_last_replace(versions: list[Version]) -> list[Version]:
    """Return the latest REPLACE version and all later versions, or an empty list if the table was never replaced."""
    replace_indexes = [
        index for index, version in enumerate(versions) if version.mode == REPLACE
    ]
    return versions[replace_indexes[-1] :] if replace_indexes else []


class Warehouse:
    """A table store backed by a source folder of ``<table>.parquet`` files and a versioned output folder.

    Reading a table returns its latest full snapshot, or the source file if it has none, plus later appends
    and revisions. A second run with the same output therefore sees the first run's writes. The two
    folders may be the same. Without an output, this is a dry run: it writes to a private temporary folder
    under ``spark.checkpoint.dir`` that is deleted when the application ends.

    Passing a ``run`` ID makes a write idempotent. If that run has already committed the write, the existing
    version is returned and nothing is written, so a job or micro-batch can resume after an interruption.
    """

    def __init__(self, spark: SparkSession, source: str, output: str | None = None):
        self.spark = spark
        self.source = str(source).rstrip("/")
        self.output = str(
            output or f"{get_application_folder(spark)}/trial-{uuid4().hex}"
        ).rstrip("/")

    def history(self, name: str) -> VersionHistory:
        """Return the version history of a table or export."""
        return VersionHistory(self.spark, f"{self.output}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return bool(self._parts(name))

    def parts(self, name: str) -> list[str]:
        """Return the paths of the files and folders that currently make up a table."""
        if paths := self._parts(name):
            return paths
        raise FileNotFoundError(f"There is no table {name} in {self.source}")

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later writes don't affect the returned DataFrame."""
        return read_parquet(self.spark, self.parts(name), schema or SCHEMAS.get(name))

    def table_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame if it doesn't exist yet."""
        return read_parquet(self.spark, self._parts(name), schema)

    def check_layout(self, name: str) -> None:
        """Raise if a table's files don't match its declared schema."""
        check_layout(name, read_parquet(self.spark, self.parts(name), None).schema)

    def claims(self) -> DataFrame:
        """Read the claims table, repartitioned if small, for jobs that decode many of its documents."""
        return repartition_if_small(self.table("pre_billing"), ["pm_sk"])

    def code_set(self, name: str) -> DataFrame:
        """Read a lookup code set, with one row per code."""
        return (
            self.table("code_sets").filter(F.col("code_set") == name).drop("code_set")
        )

    def inbox(self, folder: str) -> DataFrame:
        """Read the files received in an inbox folder as rows of file_name, line_no and line."""
        return (
            self.table("inbox_lines").filter(F.col("folder") == folder).drop("folder")
        )

    def publish(
        self,
        name: str,
        rows: DataFrame,
        counters: Counters | None = None,
        run: str | None = None,
        notes: Sequence[str] = (),
    ) -> Result:
        """Atomically overwrite a table and return the stored rows.

        A table with a declared schema stores only its declared columns, though counters may reference others.
        ``notes`` lists audit columns that record what the job did to each row. They are stored and returned with
        this version, so the job needn't write a second copy of the table, but are hidden from the table's readers.
        """
        return self._write(REPLACE, name, rows, counters, run, notes)

    def append(
        self,
        name: str,
        rows: DataFrame,
        counters: Counters | None = None,
        run: str | None = None,
    ) -> Result:
        """Atomically append rows to a table and return the appended rows as stored."""
        return self._write(APPEND, name, rows, counters, run)

    def revise(
        self,
        name: str,
        keys: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        counters: Counters | None = None,
        run: str | None = None,
    ) -> Result:
        """Atomically rewrite only the files that contain any of ``keys`` (copy-on-write) and return the full table.

        ``transform`` receives the rows of those files and returns their replacement. It may update, delete and
        insert rows with these keys, and must pass all other rows through unchanged. The first revision copies
        the full table, so that no version depends on source files that their owner might replace.
        """
        history = self.history(name)
        schema = SCHEMAS.get(name)
        if run and (version := history.of_run(run)):
            return Result(self.table(name), history.counts(version))
        mode, paths = REPLACE, self._parts(name)
        if (
            0
            < len(_versions_since_last_replace(history.complete()))
            < VERSIONS_PER_REPLACEMENT
        ):
            key_files = read_parquet(self.spark, paths, schema).selectExpr(
                *keys.columns, "_metadata.file_name AS _file"
            )
            matched_files = (
                key_files.join(keys, keys.columns, "left_semi")
                .select("_file")
                .distinct()
            )
            affected_files = {file for (file,) in matched_files.collect()}
            all_files = self._files(paths)
            if len(affected_files) < len(all_files):
                mode = REVISE
                paths = [path for path in all_files if basename(path) in affected_files]
        transformed = transform(
            read_parquet(self.spark, paths, schema or self.table(name).schema)
        )
        result = self._write(mode, name, transformed, counters, run, superseded=paths)
        return Result(self.table(name), result.counts)

    def append_new(self, name: str, rows: DataFrame) -> int:
        """Append the distinct rows that aren't already in a table and return their count."""
        new_rows = (
            rows.subtract(self.table(name, rows.schema))
            if self.has(name)
            else rows.distinct()
        )
        return self.append(name, new_rows, {"added": F.count("*")}).counts["added"]

    def quarantine(self, name: str, lines: DataFrame) -> int:
        """Quarantine lines with a non-null ``reason``, skipping duplicates, and return the number added."""
        rejected = lines.filter("reason IS NOT NULL").select(
            "file_name", "line_no", "line", "reason"
        )
        return self.append_new(f"quarantine/{name}", rejected)

    def export(
        self,
        name: str,
        write_fn: Callable[[str], Counts | None],
        run: str | None = None,
    ) -> Version:
        """Call ``write_fn`` to write files of any format to a new version folder. It may return counts to store."""
        return self.history(name).add(APPEND, write_fn, run)

    def finished(self, name: str, run: str) -> Result | None:
        """Return the result that a run committed to a table, or None if it hasn't committed one."""
        version = self.history(name).of_run(run)
        return self._stored(name, version, SCHEMAS.get(name)) if version else None

    def _parts(self, name: str) -> list[str]:
        source_path = f"{self.source}/{name}.parquet"
        source_paths = [source_path] if files.exists(self.spark, source_path) else []
        # Source and output may be different paths to the same folder, so deduplicate the versions.
        versions = (
            VersionHistory(self.spark, f"{self.source}/{name}").complete()
            + self.history(name).complete()
        )
        versions = list(dict.fromkeys(versions))
        if not (active_versions := _versions_since_last_replace(versions)):
            return source_paths + [version.path for version in versions]
        folders = [version.path for version in active_versions]
        manifests = [
            f"{version.path}/{_SUPERSEDED_FILE}"
            for version in active_versions
            if version.mode == REVISE
        ]
        superseded = {
            file
            for path in manifests
            for file in files.read_text(self.spark, path).splitlines()
        }
        return (
            [path for path in self._files(folders) if basename(path) not in superseded]
            if superseded
            else folders
        )

    def _files(self, parts: Sequence[str]) -> list[str]:
        """List the data files under the given version paths. Spark gives each file a unique name."""
        listings = (
            (
                [part]
                if part.endswith(".parquet")
                else files.glob(self.spark, f"{part}/part-*")
            )
            for part in parts
        )
        return [path for listing in listings for path in listing]

    def _stored(self, name: str, version: Version, schema: StructType | None) -> Result:
        return Result(
            read_parquet(self.spark, [version.path], schema),
            self.history(name).counts(version),
        )

    def _write(
        self,
        mode: str,
        name: str,
        rows: DataFrame,
        counters: Counters | None,
        run: str | None,
        notes: Sequence[str] = (),
        superseded: Sequence[str] = (),
    ) -> Result:
        schema = rows.schema
        if name in SCHEMAS:
            check_layout(name, schema)
            schema = StructType(
                [
                    column
                    for column in schema
                    if column.name in {*SCHEMAS[name].names, *notes}
                ]
            )

        def write_version(path: str) -> Counts:
            counts = write_with_counters(rows, path, counters or {}, schema.names)
            if mode == REVISE:
                files.write_text(
                    self.spark,
                    f"{path}/{_SUPERSEDED_FILE}",
                    "\n".join(map(basename, superseded)),
                )
            return counts

        return self._stored(
            name, self.history(name).add(mode, write_version, run), schema
        )
