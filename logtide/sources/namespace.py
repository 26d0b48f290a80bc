"""A namespace of log streams stored as Parquet tables.

Layout of a namespace folder (each table is a Parquet file or folder, with or
without a ``.parquet`` suffix)::

    log_records    pos BIGINT, txid BIGINT, payload BINARY, stream STRING
    log_streams    stream STRING, created_at TIMESTAMP      (registry)
    reader_cursors reader, stream, last_pos, saved_at       (saved read positions)
    campaign_ads   seq, campaign_id, ad_id, written_at      (lookup write log)
    text_uploads   file_id, path, charset, body, uploaded_at
    lexicon        term, score

A namespace may be read-only (an export, a snapshot on shared storage). All
writes of this library then go to an *overlay* folder: appended records land
in ``<overlay>/log_records_appended``, registry additions in
``<overlay>/log_streams_appended``, published tables beside them. Reads see the
base tables and the overlay together. Without an overlay, writes go to the
namespace folder itself.

A table can also be replaced. ``<table>_versions`` then holds numbered folders
with whole tables, and an empty file ``<number>.complete`` beside each that was
written to its end. The complete version with the highest number is the table,
and everything older is no longer read. So readers see the old table or the new
one, also when a replacement breaks off.

Exports may repeat a record; rows equal in ``(stream, pos)`` are copies and
:meth:`Namespace.distinct_records` keeps one of each.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide import schema as S
from logtide.session import folder_names, is_directory, make_dirs, path_exists, work_dir

TABLE_SCHEMAS = {
    "log_records": S.RECORD_SCHEMA,
    "log_streams": S.REGISTRY_SCHEMA,
    "reader_cursors": S.CURSOR_SCHEMA,
    "stream_truncations": S.TRUNCATION_SCHEMA,
    "campaign_ads": S.CAMPAIGN_ADS_SCHEMA,
    "text_uploads": S.UPLOAD_SCHEMA,
    "lexicon": S.LEXICON_SCHEMA,
}


def _glob_escape(path: str) -> str:
    out = []
    for ch in path:
        out.append("\\" + ch if ch in "*?[]{}\\" else ch)
    return "".join(out)


@dataclass
class Namespace:
    spark: SparkSession
    root: str
    overlay: str | None = None

    @classmethod
    def open(cls, spark: SparkSession, root: str, overlay: str | None = None) -> "Namespace":
        return cls(spark, root.rstrip("/"), overlay.rstrip("/") if overlay else None)

    @classmethod
    def open_with_scratch_overlay(cls, spark: SparkSession, root: str, name: str) -> "Namespace":
        """Open ``root`` read-only, with writes going to a fresh folder under
        the session's checkpoint folder."""
        return cls.open(spark, root, work_dir(spark, name))

    # ------------------------------------------------------------------ paths
    @property
    def write_root(self) -> str:
        return self.overlay or self.root

    @property
    def _places(self) -> list[str]:
        return list(dict.fromkeys([self.root, self.write_root]))

    def overlay_path(self, table: str) -> str:
        return f"{self.write_root}/{table}"

    def versions_path(self, table: str) -> str:
        """The folder for whole new versions of ``table``."""
        return f"{self.write_root}/{table}_versions"

    def _versions(self, place: str, table: str) -> list[str]:
        """Paths of the complete versions of ``table`` in ``place``, the newest last."""
        names = folder_names(self.spark, f"{place}/{table}_versions")
        return [f"{place}/{table}_versions/{name[:-9]}" for name in names if name.endswith(".complete")]

    def appended_path(self, table: str) -> str:
        """The folder that appends to ``table`` go to: one of their own, so
        that they never change how the files already there are read."""
        newest = self._versions(self.write_root, table)[-1:] or [self.overlay_path(table)]
        return f"{newest[0]}_appended"

    def _generations(self, table: str) -> list[list[str]]:
        """Existing paths of ``table``: those of the original table, then of each version that replaced what came before."""
        generations: list[list[str]] = [[]]
        for place in self._places:
            plain = [f"{place}/{table}.parquet", f"{place}/{table}"]
            generations[-1] += [path for path in plain if path_exists(self.spark, path)][:1]
            generations[-1] += [path for path in [f"{place}/{table}_appended"] if path_exists(self.spark, path)]
            for version in self._versions(place, table):
                generations.append([path for path in (version, f"{version}_appended") if path_exists(self.spark, path)])
        return generations

    def table_paths(self, table: str) -> list[str]:
        """The files and folders that make up ``table`` now."""
        return self._generations(table)[-1]

    def retired_paths(self, table: str) -> list[str]:
        """Files and folders of ``table`` that newer versions replaced. Nothing reads them any more, except for queries
        that started before; the library leaves it to the owner of the storage to delete them."""
        return [path for paths in self._generations(table)[:-1] for path in paths]

    # ------------------------------------------------------------------ reads
    def table(self, table: str) -> DataFrame:
        """Every row of a table: the base table and the overlay's rows."""
        schema = TABLE_SCHEMAS[table]
        frames = [self.spark.read.schema(schema).parquet(path).select(*schema.names) for path in self.table_paths(table)]
        if not frames:
            return self.spark.createDataFrame([], schema)
        return reduce(lambda a, b: a.unionByName(b), frames)

    def records(self, streams: list[str] | None = None) -> DataFrame:
        """All record rows as exported, copies included."""
        df = self.table("log_records")
        if streams is not None:
            df = df.where(F.col("stream").isin(list(streams)))
        return df

    def distinct_records(
        self,
        streams: list[str] | None = None,
        prefixes: tuple[str, ...] | None = None,
        columns: list[str | Column] | None = None,
    ) -> DataFrame:
        """One row per record ``(stream, pos)``; export copies collapse.

        Copies are identical rows, so a hash ``distinct`` over the wanted
        columns or expressions (which must include ``stream`` and ``pos``)
        is exact. Asking only for what a query needs keeps payloads out of
        the scan and the shuffle: a size column, say, moves eight bytes per
        record instead of the payload. Filters on stream are applied first
        so they reach the Parquet scan."""
        df = self.records(streams)
        if prefixes:
            df = df.where(reduce(lambda a, b: a | b, [F.col("stream").startswith(p) for p in prefixes]))
        cols = columns or ["pos", "txid", "payload", "stream"]
        return df.select(*cols).distinct()

    def registry(self) -> DataFrame:
        """The stream registry; one row per name, the earliest entry kept."""
        reg = self.table("log_streams")
        return reg.groupBy("stream").agg(F.min("created_at").alias("created_at"))

    def cursors(self) -> DataFrame:
        return self.table("reader_cursors")

    def campaign_ads(self) -> DataFrame:
        return self.table("campaign_ads")

    def uploads(self) -> DataFrame:
        return self.table("text_uploads")

    def lexicon(self) -> DataFrame:
        return self.table("lexicon")

    # -------------------------------------------------------------- streaming
    def stream_paths(self, table: str = "log_records") -> list[str]:
        """Paths a file stream can follow for ``table``.

        A folder is followed as it is; a single file is matched by an
        escaped glob, because the file source only lists folders or globs.
        With an overlay, its folder (this run's own scratch space) is created
        so that appends made while the stream runs are picked up. Without
        one the namespace is only read: its append folder is followed when
        it already exists, and nothing is created under the root."""
        if self.overlay:
            make_dirs(self.spark, self.appended_path(table))
        paths = []
        for path in self.table_paths(table):
            if not is_directory(self.spark, path):
                path = _glob_escape(path[:-1]) + "[" + _glob_escape(path[-1]) + "]"
            paths.append(path)
        return paths

    def read_records_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The log table read as a stream: every file present, then new files."""
        frames = []
        for p in self.stream_paths("log_records"):
            reader = self.spark.readStream.schema(S.RECORD_SCHEMA)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
            frames.append(reader.parquet(p).select(*S.RECORD_SCHEMA.names))
        return reduce(lambda a, b: a.unionByName(b), frames)
