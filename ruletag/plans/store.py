"""A versioned profile table.

Each version of the profile is immutable data plus a commit marker. A version is
written to its own folder and becomes visible only when its marker is published with an
atomic rename, so a stopped or failed write is never read as the profile and the last
committed version stays readable throughout. The data being read is never overwritten.

Versions are either *snapshots* (the full profile) or *tag deltas* (per-user new tag
sets to merge, keyed by userId). Merging is an add-only set union, so any number of
deltas applies in one pass: deltas are grouped per user and merged into the last
snapshot with one keyed join. :meth:`ProfileStore.compact` writes that result as a new
snapshot. This keeps a multi-model run at one profile rewrite instead of one per model.

Layout under ``root``::

    _commits/v000001.json    marker: kind, data path, and caller metadata
    data/v000001-<id>/       Parquet data of the version

Writers must be serialised per store (run models one after another on one profile).
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ruletag.operators.literal import literal_frame
from ruletag.operators.profiles import MERGE, merged_profile, tag_set_diff
from ruletag.plans import files
from ruletag.sources.tables import is_missing_path

SNAPSHOT = "snapshot"
TAG_DELTA = "tag_delta"


def _sql_text(value: str) -> str:
    """Escape text for a single-quoted Spark SQL literal."""
    return value.replace("\\", "\\\\").replace("'", "\\'")


class CommitConflict(RuntimeError):
    """Another writer committed the same version first."""


@dataclass(frozen=True)
class Commit:
    version: int
    kind: str
    path: str
    meta: dict

    def to_json(self) -> str:
        return json.dumps({"version": self.version, "kind": self.kind, "path": self.path, "meta": self.meta}, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> "Commit":
        d = json.loads(text)
        return Commit(int(d["version"]), d["kind"], d["path"], dict(d.get("meta") or {}))


class VersionedTable:
    """Immutable versions of one table, each made visible by an atomic commit marker."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Called after a version's data is written and before its marker is published.
        self.before_publish: Callable[[int, dict], None] | None = None

    def commits(self) -> list[Commit]:
        folder = f"{self.root}/_commits"
        out = []
        for name in files.list_names(self.spark, folder):
            if name.startswith("v") and name.endswith(".json"):
                out.append(Commit.from_json(files.read_text(self.spark, f"{folder}/{name}")))
        return sorted(out, key=lambda c: c.version)

    def latest_version(self) -> int:
        """The last committed version number, from marker names alone (no marker is read)."""
        versions = [
            int(name[1:-5])
            for name in files.list_names(self.spark, f"{self.root}/_commits")
            if name.startswith("v") and name.endswith(".json") and name[1:-5].isdigit()
        ]
        return max(versions, default=0)

    def commit(
        self,
        df: DataFrame,
        kind: str,
        meta: dict | None = None,
        writer: Callable[[DataFrame, str, int], dict] | None = None,
    ) -> Commit:
        """Write ``df`` as the next version and publish its marker.

        ``writer(df, path, version)`` replaces the plain Parquet write; what it returns is
        added to the version's metadata.
        """
        version = self.latest_version() + 1
        path = f"{self.root}/data/v{version:06d}-{uuid.uuid4().hex[:8]}"
        meta = dict(meta or {})
        if writer is None:
            df.write.parquet(path)
        else:
            meta.update(writer(df, path, version))
        commit = Commit(version, kind, path, meta)
        if self.before_publish is not None:
            self.before_publish(version, commit.meta)
        marker = f"{self.root}/_commits/v{version:06d}.json"
        if not files.publish_text(self.spark, marker, commit.to_json()):
            raise CommitConflict(f"version {version} of {self.root} was committed by another writer")
        return commit

    def read_commit(self, commit: Commit) -> DataFrame:
        return self.spark.read.parquet(commit.path)


class ProfileStore(VersionedTable):
    """Versioned (userId, tagsId) profile, starting from an optional existing base profile.

    ``base`` is read when no snapshot has been committed yet. An absent base means an
    empty profile (first run); a base that exists but cannot be read raises.

    With ``buckets`` set, snapshots are written bucketed and sorted by userId and read
    back as bucketed tables of the session catalog, so the next run's keyed merge reads
    the profile without shuffling it; only the new tag sets are shuffled.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None, buckets: int | None = None):
        super().__init__(spark, root)
        self.base = base
        self.buckets = buckets

    def _table_name(self, path: str) -> str:
        """A catalog name unique to one write attempt (its data folder), so a retried version never collides."""
        attempt = path.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")
        return f"ruletag_profile_{hashlib.sha1(self.root.encode()).hexdigest()[:10]}_{attempt}"

    def _bucketed_writer(self, df: DataFrame, path: str, version: int) -> dict:
        name = self._table_name(path)
        df.write.bucketBy(self.buckets, "userId").sortBy("userId").option("path", path).saveAsTable(name)
        return {"table": name, "buckets": self.buckets}

    def _read_snapshot(self, commit: Commit) -> DataFrame:
        name, buckets = commit.meta.get("table"), commit.meta.get("buckets")
        if name is None:
            return self.spark.read.parquet(commit.path).select("userId", "tagsId")
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} (userId BIGINT, tagsId STRING) USING parquet "
                f"CLUSTERED BY (userId) SORTED BY (userId) INTO {int(buckets)} BUCKETS LOCATION '{_sql_text(commit.path)}'"
            )
        return self.spark.table(name).select("userId", "tagsId")

    def read_commit(self, commit: Commit) -> DataFrame:
        if commit.kind == SNAPSHOT:
            return self._read_snapshot(commit)
        return super().read_commit(commit)

    def commit_snapshot(self, profile: DataFrame, meta: dict | None = None) -> Commit:
        """Write a full profile (userId, tagsId) as the next version."""
        writer = self._bucketed_writer if self.buckets else None
        return self.commit(profile.select("userId", "tagsId"), SNAPSHOT, meta, writer)

    def commit_tag_delta(self, new_sets: DataFrame, meta: dict | None = None) -> Commit:
        """Write per-user new tag sets (userId, new) to be merged, as the next version."""
        return self.commit(new_sets.select("userId", "new"), TAG_DELTA, meta)

    # -- reading -------------------------------------------------------------------
    def _read_base(self) -> DataFrame | None:
        if self.base is None:
            return None
        try:
            return self.spark.read.parquet(self.base).select("userId", "tagsId")
        except AnalysisException as error:
            if is_missing_path(error):
                return None
            raise

    def current(self) -> DataFrame | None:
        """The profile as of the last commit (None when there is none and no base yet)."""
        return self.as_of(self.latest_version())

    def as_of(self, version: int) -> DataFrame | None:
        """The profile as it was after ``version`` was committed (0: the base profile)."""
        commits = [c for c in self.commits() if c.version <= version]
        snaps = [i for i, c in enumerate(commits) if c.kind == SNAPSHOT]
        if snaps:
            snapshot, pending = self._read_snapshot(commits[snaps[-1]]), commits[snaps[-1] + 1 :]
        else:
            snapshot, pending = self._read_base(), commits
        deltas = [c for c in pending if c.kind == TAG_DELTA]
        if not deltas:
            return snapshot
        folded = self.spark.read.parquet(*[c.path for c in deltas]).groupBy("userId").agg(
            F.array_distinct(F.flatten(F.collect_list("new"))).alias("new")
        )
        return merged_profile(snapshot, folded, MERGE)

    def diff(self, before: int, after: int) -> DataFrame:
        """(userId, added, removed): raw tokens gained and lost between two versions.

        One keyed full outer join of the two profiles; users whose token sets are equal
        are left out.
        """
        a = self.as_of(before)
        b = self.as_of(after)
        empty = StructType([StructField("userId", LongType()), StructField("tagsId", StringType())])
        a = a if a is not None else literal_frame(self.spark, [], empty)
        b = b if b is not None else literal_frame(self.spark, [], empty)
        joined = a.withColumnRenamed("tagsId", "_before").join(b.withColumnRenamed("tagsId", "_after"), "userId", "full_outer")
        added, removed = tag_set_diff(F.col("_before"), F.col("_after"))
        out = joined.select("userId", added.alias("added"), removed.alias("removed"))
        return out.where((F.size("added") > 0) | (F.size("removed") > 0))

    def compact(self, meta: dict | None = None) -> Commit | None:
        """Fold pending deltas into a new snapshot; returns None when there is nothing to fold."""
        commits = self.commits()
        if commits and commits[-1].kind == SNAPSHOT:
            return None
        profile = self.current()
        if profile is None:
            return None
        return self.commit_snapshot(profile, meta)
