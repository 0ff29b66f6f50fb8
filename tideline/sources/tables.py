"""Versioned Parquet result tables with atomic commits.

Spark alone can neither upsert into Parquet nor overwrite it safely, so jobs write through these sinks.
A version is a micro-batch, an hourly load or a rerun. Its rows are written to a new directory and become
visible only once a small commit file is added. Failed writes are therefore never read, nothing is
overwritten, and writes are idempotent per version. A commit can include ``notes``: metadata,
such as a watermark, that must be saved atomically with the rows.

Each table supports one writer at a time. Reading ``before`` a version returns the state that version's
writer saw, which lets a job that writes several tables retry a partially completed step.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    any_value,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    regexp_extract,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tideline.sources.commits import (
    COMMITS_DIR,
    VERSION_DIR_PATTERN,
    CommitLog,
    parse_version,
)
from tideline.sources.files import Files, OwnFolder
from tideline.sources.scratch import materialize

_STAGED, _OUTBOX = "_staged", "_staged/outbox"
_RETAINED_VERSIONS = 3
_VERSION = "_version"
_DELETED = "_deleted"
_SEGMENT = "segment"
_KEY_HASH = "_key_hash"

# Lookup-optimized tables use small Parquet pages. Page pruning applies to up to _MAX_LOOKUPS keys at once,
# unless the table is so small that those keys would hit most of its pages.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}
_MAX_LOOKUPS = 1000
_BYTES_PER_LOOKUP = 8192

# Maps each segment of a keyed table to the version directories that contain its layers.
_Layers = dict[str, list[str]]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that Catalyst can optimize out of any plan."""
    return (
        spark.range(0)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class _VersionedTable:
    """Base class for versioned tables. An instance sees the commits made before it was opened, plus its own."""

    _STAGING_FOLDER = ""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._spark = spark
        self._schema = schema
        self._files = Files(spark, path)
        self._staging = Files(spark, self._files.path(self._STAGING_FOLDER))
        self._written: dict[str, OwnFolder] = {}
        self.commits = CommitLog(self._files)

    def last_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version, optionally restricted to versions below ``before``."""
        candidates = [
            version
            for version in self.commits.versions
            if before is None or version < before
        ]
        if not candidates and not self.commits.are_all_remembered:
            raise LookupError(
                f"{self._files.root} no longer remembers what came before version {before}"
            )
        return max(candidates, default=None)

    def has(self, version: int) -> bool:
        """Return whether ``version`` is among the recent commits."""
        return version in self.commits.versions

    def notes(self, before: int | None = None) -> dict[str, Any]:
        """Return the ``notes`` metadata of the latest commit, or an empty dict if there is none."""
        return self.last_commit(before).get("notes", {})

    def last_commit(self, before: int | None = None) -> dict[str, Any]:
        """Return the contents of the latest commit file, or an empty dict if there is none."""
        version = self.last_version(before)
        return {} if version is None else self.commits.content(version)

    @property
    def schema(self) -> StructType:
        """The schema passed to the constructor, falling back to that of the latest version."""
        if self._schema is not None:
            return self._schema
        if not self.commits.versions:
            raise FileNotFoundError(
                f"no version has been committed to {self._files.root}"
            )
        return StructType.fromJson(self.last_commit()["schema"])

    def unused_folders(self) -> list[str]:
        """Return the paths of superseded and failed versions from earlier runs. The table never deletes these."""
        in_use = self._folders_in_use()
        latest = self.last_version()
        unused = [
            name
            for name in self._staging.names()
            if VERSION_DIR_PATTERN.fullmatch(name) and name not in in_use
        ]
        return [
            self._staging.path(name)
            for name in unused
            if latest is not None and parse_version(name) <= latest
        ]

    def _folders_in_use(self) -> set[str]:
        return set()

    def _is_new(self, version: int) -> bool:
        """Return whether ``version`` is not yet committed. Raise ``ValueError`` if it is out of order."""
        if self.has(version):
            return False
        if (latest := self.last_version()) is not None and version < latest:
            raise ValueError(
                f"version {version} is older than version {latest} of {self._files.root}"
            )
        return True

    def _stage(
        self, version: int, rows: DataFrame, *partition_cols: str, **options: str
    ) -> str:
        version_dir = self._staging.new_folder(f"v{version:012d}")
        self._written[version_dir.name] = version_dir
        rows.write.options(**options).parquet(
            version_dir.path, partitionBy=list(partition_cols) or None
        )
        return version_dir.name

    def _commit(self, version_dir: str, schema: StructType, **content: Any) -> None:
        self.commits.add(
            version_dir,
            {"kind": type(self).__name__, "schema": schema.jsonValue(), **content},
        )

    def _scan(self, directories: Collection[str], schema: StructType) -> DataFrame:
        if not directories:
            return empty_table(self._spark, schema)
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._files.path, directories))

    def _recent_versions(self) -> list[int]:
        return self.commits.versions[-_RETAINED_VERSIONS:]

    def _remove_own_folders(self) -> None:
        """Delete superseded version directories, but only those written by this instance."""
        for name in self._written.keys() - self._folders_in_use():
            self._written.pop(name).remove()


class AppendTable(_VersionedTable):
    """An append-only table with one ``batch=<version>`` directory per non-empty version.

    Rows are written to a staging directory and then renamed into place. The result is a standard partitioned
    Parquet dataset that any engine can read and downstream jobs can stream. If ``divided_by`` names a column,
    each version is partitioned into ``part=<value>`` directories; the column is also kept in the data files.
    """

    _STAGING_FOLDER = _STAGED

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        divided_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._layout = {} if divided_by is None else {"part": col(divided_by)}
        self._landing = ""

    def append(self, version: int, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` as ``version``. A note may be an aggregate ``Column`` or a function of the written rows."""
        if not self._is_new(version):
            return
        version_dir = self._stage(
            version, rows.withColumns(self._layout), *self._layout
        )
        written_df = self._move_into_place(version_dir, version, rows.schema)
        if aggregates := [
            note.alias(name) for name, note in notes.items() if isinstance(note, Column)
        ]:
            notes |= written_df.agg(*aggregates).first().asDict()
        notes |= {
            name: note(written_df) for name, note in notes.items() if callable(note)
        }
        self._commit(version_dir, rows.schema, notes=notes)

    def read(self, versions: Collection[int] | None = None) -> DataFrame:
        """Read all committed rows, or only the rows of the given ``versions``."""
        if versions is not None:
            return self._scan(
                list(filter(self._files.exists, map("batch={}".format, versions))),
                self.schema,
            )
        if (latest := self.last_version()) is None:
            return empty_table(self._spark, self.schema)
        version = regexp_extract("_metadata.file_path", r".*/batch=(-?\d+)/", 1).cast(
            "long"
        )
        return (
            self._scan([""], self.schema)
            .filter(version <= latest)
            .select(*self.schema.names)
        )

    def use_outbox(self) -> None:
        """Write subsequent versions to the :meth:`outbox`, where they stay until :meth:`release` is called."""
        self._landing = f"{_OUTBOX}/"

    def outbox(self) -> DataFrame:
        """Stream new versions. Unlike streaming the whole table, this lists only one version's files."""
        self._files.make_folder(_OUTBOX)
        return self._spark.readStream.schema(self.schema).parquet(
            self._files.path(_OUTBOX), recursiveFileLookup=True
        )

    def release(self, version: int) -> None:
        """Move a version from the outbox into the table. All outbox consumers must have finished with it."""
        if self._files.exists(outbox_dir := f"{_OUTBOX}/batch={version}"):
            self._files.rename(outbox_dir, f"batch={version}")

    def _move_into_place(
        self, version_dir: str, version: int, schema: StructType
    ) -> DataFrame:
        """Publish a staged version and return its rows.

        If an earlier attempt failed between rename and commit, its rows are already visible and are kept.
        """
        staged_dir = f"{_STAGED}/{version_dir}"
        target_dir = f"{self._landing}batch={version}"
        is_single_file = len(self._files.names(staged_dir)) <= 1
        if self._files.exists(target_dir):
            if (
                self._scan([target_dir], schema).count()
                != self._scan([staged_dir], schema).count()
            ):
                raise OSError(
                    f"a failed run left {self._files.path(target_dir)} incomplete; delete it and start again"
                )
        elif not (
            is_single_file and self._scan([staged_dir], schema).coalesce(1).isEmpty()
        ):
            self._files.rename(staged_dir, target_dir)
        self._remove_own_folders()
        return self._scan(
            [target_dir] if self._files.exists(target_dir) else [], schema
        )


class SnapshotTable(_VersionedTable):
    """A table in which each version fully replaces the previous one."""

    def replace(
        self, rows: DataFrame, version: int | None = None, **notes: Any
    ) -> None:
        """Replace the table's contents with ``rows``. ``version`` defaults to the next version."""
        if version is None:
            version = max(self.commits.versions, default=-1) + 1
        if self._is_new(version):
            self._commit(self._stage(version, rows), rows.schema, notes=notes)
            self._remove_own_folders()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot."""
        version = self.last_version(before)
        return self._scan(
            [] if version is None else [self.commits.folder(version)], self.schema
        )

    def _folders_in_use(self) -> set[str]:
        return set(map(self.commits.folder, self._recent_versions()))


class KeyedTable(_VersionedTable):
    """A merge-on-read table with one row per key, including null keys, that supports upserts and deletes.

    Each version stores only its changed rows, as a delta layer, and reads resolve each key from its latest
    layer. ``segment`` is an optional integer expression over the keys, such as their hour, that partitions
    the layers. Segments that a version does not touch are neither read nor written. When a segment exceeds
    ``max_layers`` layers, its newest layers are compacted, stopping at the first layer larger than their
    combined size. A large layer is therefore rewritten only after a comparable amount of data has changed.

    With ``for_lookups``, the table is sorted by key hash, at the cost of one extra shuffle per version.
    Point lookups then read one small Parquet page per key instead of scanning the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        segment: Column | None = None,
        max_layers: int = 16,
        for_lookups: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._segment = None if segment is None else zeroifnull(segment)
        self._max_layers = max_layers
        commit = self.last_commit()
        self._for_lookups = (
            commit.get("for_lookups", False) if commit else for_lookups and bool(keys)
        )

    def upsert(
        self,
        version: int,
        rows: DataFrame,
        deleted: Column | bool = False,
        **notes: Any,
    ) -> None:
        """Upsert ``rows``, which must be unique by key, as ``version``. Rows matching ``deleted`` delete their key."""
        if not self._is_new(version):
            return
        schema = self._schema or rows.schema
        changes_df = rows.withColumns(
            {_VERSION: lit(version).cast("long"), _DELETED: lit(deleted)}
        )

        layers = self._layers()
        version_dir = self._add_layer(
            layers, version, changes_df.select(*schema.names, _VERSION, _DELETED)
        )
        self._merge_crowded(layers, version)
        self._commit(
            version_dir,
            schema,
            keys=self.keys,
            layers=layers,
            for_lookups=self._for_lookups,
            notes=notes,
        )
        self._remove_own_folders()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current row for each key."""
        return (
            self._newest(self._layers(before))
            .filter(~col(_DELETED))
            .drop(_VERSION, _DELETED)
        )

    def with_stored(
        self, rows: DataFrame, before: int | None = None, few_keys: bool = False
    ) -> DataFrame:
        """Add a ``stored`` struct with each key's current row, or null. ``rows`` must be unique by key.

        A single shuffle both matches the rows and selects the latest layer. Set ``few_keys`` if the rows touch
        a small part of the table, as a micro-batch does, to filter out other keys before that shuffle.
        Rows in a new segment are not shuffled at all.
        """
        layers = self._layers(before)
        if not layers or self._segment is None:
            return self._pair(rows, layers, few_keys)
        input_segments = {
            f"{_SEGMENT}={value}": value
            for (value,) in rows.select(self._segment).distinct().collect()
        }
        affected_layers = {
            segment: dirs
            for segment, dirs in layers.items()
            if segment in input_segments
        }
        needs_lookup = self._segment.isin(
            [input_segments[segment] for segment in affected_layers]
        )
        lookup_df = rows.filter(needs_lookup)
        if few_keys and affected_layers:
            # Materialize for accurate size statistics, so the keys are broadcast if there are few enough.
            lookup_df = materialize(lookup_df, "revisits")
        return self._pair(lookup_df, affected_layers, few_keys).union(
            self._pair(rows.filter(~needs_lookup), {}, few_keys)
        )

    def _pair(self, rows: DataFrame, layers: _Layers, few_keys: bool) -> DataFrame:
        if not layers:
            return rows.withColumn("stored", lit(None).cast(self.schema))

        stored_row = when(~col(_DELETED), struct(*self.schema.names))
        layers_df = self._scan_layers(
            layers,
            self._pages_of(rows, layers) if few_keys and self._for_lookups else None,
        )
        stored_df = layers_df.select(*self.keys, _VERSION, stored_row.alias("stored"))
        if few_keys and self.keys:
            join_key = struct(*self.keys)
            stored_df = stored_df.join(
                rows.select(join_key.alias("_wanted")),
                join_key == col("_wanted"),
                "left_semi",
            )
        union_df = rows.select(*self.keys, struct("*").alias("_row")).unionByName(
            stored_df, allowMissingColumns=True
        )
        matched_df = union_df.groupBy(*self.keys).agg(
            any_value("_row", True).alias("_row"),
            max_by("stored", _VERSION).alias("stored"),
        )
        return matched_df.filter(isnotnull("_row")).select("_row.*", "stored")

    def _folders_in_use(self) -> set[str]:
        dir_lists = [
            dirs
            for version in self._recent_versions()
            for dirs in self._layers(version + 1).values()
        ]
        return {name for dirs in dir_lists for name in dirs}

    def _layers(self, before: int | None = None) -> _Layers:
        return self.last_commit(before).get("layers", {})

    def _add_layer(self, layers: _Layers, version: int, rows: DataFrame) -> str:
        rows = rows.withColumn(
            _SEGMENT, lit(0) if self._segment is None else self._segment
        )
        if self._for_lookups:
            hashed_df = rows.withColumn(_KEY_HASH, xxhash64(*self.keys))
            rows = _partition_by_hash_range(hashed_df).sortWithinPartitions(
                _SEGMENT, _KEY_HASH
            )
        version_dir = self._stage(
            version,
            rows,
            _SEGMENT,
            **(_SMALL_PAGE_OPTIONS if self._for_lookups else {}),
        )
        for name in self._files.names(version_dir):
            layers.setdefault(name, []).append(version_dir)
        return version_dir

    def _merge_crowded(self, layers: _Layers, version: int) -> None:
        to_compact: _Layers = {}
        for segment, dirs in layers.items():
            if len(dirs) > self._max_layers:
                sizes = [self._files.size(f"{name}/{segment}") for name in dirs]
                split_index = next(
                    (
                        n
                        for n in range(len(dirs) - 2, 0, -1)
                        if sizes[n - 1] > sum(sizes[n:])
                    ),
                    0,
                )
                to_compact[segment], layers[segment] = (
                    dirs[split_index:],
                    dirs[:split_index],
                )
        if to_compact:
            # Retain tombstones as long as an older layer may still contain their keys.
            should_retain = ~col(_DELETED) | lit(
                any(layers[segment] for segment in to_compact)
            )
            self._add_layer(
                layers, version, self._newest(to_compact).filter(should_retain)
            )

    def _pages_of(self, rows: DataFrame, layers: _Layers) -> Column | None:
        """Build a Parquet page-pruning filter for the keys in ``rows``, or return None if there are too many.

        Uses OR-ed equalities because, for an IN list, Parquet reads every page between the min and max values.
        """
        total_bytes = sum(
            self._files.size(f"{name}/{segment}")
            for segment, dirs in layers.items()
            for name in dirs
        )
        max_keys = min(_MAX_LOOKUPS, total_bytes // _BYTES_PER_LOOKUP)
        if (
            not max_keys
            or len(hashes := rows.select(xxhash64(*self.keys)).take(max_keys + 1))
            > max_keys
        ):
            return None
        return expr(
            " OR ".join(f"{_KEY_HASH} = {value}L" for (value,) in hashes) or "false"
        )

    def _scan_layers(
        self, layers: _Layers, page_filter: Column | None = None
    ) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(_VERSION, "long")
            .add(_DELETED, "boolean")
            .add(_KEY_HASH, "long")
        )
        df = self._scan(
            [f"{name}/{segment}" for segment, dirs in layers.items() for name in dirs],
            schema,
        )
        return (df if page_filter is None else df.filter(page_filter)).drop(_KEY_HASH)

    def _newest(self, layers: _Layers) -> DataFrame:
        """Return the latest row or tombstone for each key."""
        df = self._scan_layers(layers)
        if all(len(dirs) <= 1 for dirs in layers.values()):
            return df
        latest_df = df.groupBy(*self.keys).agg(
            max_by(struct("*"), _VERSION).alias("_row")
        )
        # Select the keys from the grouping columns so that filters on them are pushed down to the scan.
        columns = [name if name in self.keys else f"_row.{name}" for name in df.columns]
        return latest_df.filter(isnotnull("_row")).select(*columns)


def _partition_by_hash_range(hashed_df: DataFrame) -> DataFrame:
    """Repartition by key hash range. Rebalancing also splits large ranges, but stateful streams run without AQE."""
    bucketed_df = hashed_df.withColumn("_range", shiftright(_KEY_HASH, 58))
    if hashed_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return bucketed_df.hint("rebalance", _SEGMENT, "_range").drop("_range")
    return bucketed_df.repartition(_SEGMENT, "_range").drop("_range")


def write_snapshot(rows: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the :class:`SnapshotTable` at ``path`` and return the written rows."""
    table = SnapshotTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def is_append_table(spark: SparkSession, path: str) -> bool:
    """Return whether an :class:`AppendTable` has been initialized at ``path``."""
    return Files(spark, path).exists(_STAGED)


def open_table(
    spark: SparkSession, path: str
) -> AppendTable | SnapshotTable | KeyedTable:
    """Open the versioned table at ``path`` for reading."""
    commit = _VersionedTable(spark, path).last_commit()
    match commit.get("kind"):
        case AppendTable.__name__:
            return AppendTable(spark, path)
        case SnapshotTable.__name__:
            return SnapshotTable(spark, path)
        case KeyedTable.__name__:
            return KeyedTable(spark, path, commit["keys"])
    raise FileNotFoundError(f"no version has been committed to {path}")


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a job's output table, whether versioned or plain Parquet."""
    return (
        open_table(spark, path).read()
        if Files(spark, path).exists(COMMITS_DIR)
        else spark.read.parquet(path)
    )
