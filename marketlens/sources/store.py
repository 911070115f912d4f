"""Output tables that change only by atomic commits.

A table folder holds data files written by Spark and a ``_commits`` folder of
small JSON manifests.  Commit ``n`` lists, per named part of the table (an
event day, a stream batch, "all"), the data folders that make up that part.
A writer first lets Spark write the new data under ``data/commit=<id>``, then
publishes the manifest by writing it under a temporary name and renaming it to
``_commits/<n>.json``.  Readers only follow the newest manifest, so a job that
stops half way leaves the table exactly as the previous commit left it, and
nothing is ever deleted or overwritten in place.

Manifests also record tags (for example the stream batches or input batches
already applied), which makes replays of the same step no-ops.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

COMMITS = "_commits"


class _FS:
    """The Hadoop file system of a path, reached through the session's JVM."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self.fs = self._path(root).getFileSystem(self._conf)

    def path(self, p: str):
        return self._path(p)

    def exists(self, p: str) -> bool:
        return self.fs.exists(self.path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_new(self, p: str, text: str) -> bool:
        """Publish ``text`` at ``p`` by a rename; False when ``p`` already exists."""
        tmp = f"{p.rsplit('/', 1)[0]}/.tmp-{uuid.uuid4().hex}"
        out = self.fs.create(self.path(tmp), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return bool(self.fs.rename(self.path(tmp), self.path(p)))


def content_key(spark: SparkSession, paths: Iterable[str]) -> str:
    """A name for what files and folders hold now, from the path, size and time of each file."""
    found = []
    for path in paths:
        store = _FS(spark, path)
        files = store.fs.listFiles(store.path(path), True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath().toString()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


class VersionedTable:
    """A table folder whose content is the data listed by its newest commit."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._fs = _FS(spark, self.root)

    # Reading ------------------------------------------------------------------------------

    def _commit_numbers(self) -> list[int]:
        names = self._fs.list_names(f"{self.root}/{COMMITS}")
        return sorted(int(n[: -len(".json")]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def manifest(self) -> dict:
        """The newest manifest, or an empty table's manifest when nothing is committed."""
        numbers = self._commit_numbers()
        if not numbers:
            return {"commit": 0, "parts": {}, "tags": [], "rows": None}
        return json.loads(self._fs.read_text(f"{self.root}/{COMMITS}/{numbers[-1]:010d}.json"))

    def is_committed(self) -> bool:
        return bool(self._commit_numbers())

    def has_tag(self, tag: str) -> bool:
        return tag in self.manifest()["tags"]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The committed rows, optionally only those of the named parts.

        All folders are read in one scan, pruned to the listed parts.
        """
        listed = self.manifest()["parts"]
        names = listed if parts is None else [p for p in parts if p in listed]
        # "data/commit=<id>/part=<name>", with the name as partition discovery decodes it
        listed_pairs = [(folder.split("/")[1], name) for name in names for folder in listed[name]]
        if not listed_pairs:
            return self.spark.createDataFrame([], self.schema)
        stored = StructType([*self.schema.fields, StructField("commit", StringType()), StructField("part", StringType())])
        commits = sorted({commit for commit, _ in listed_pairs})
        return (
            self.spark.read.schema(stored)
            .option("basePath", f"{self.root}/data")
            .parquet(*[f"{self.root}/data/{commit}" for commit in commits])
            .where(F.concat(F.lit("commit="), "commit", F.lit("/"), "part").isin([f"{c}/{name}" for c, name in listed_pairs]))
            .select(*self.schema.fieldNames())
        )

    def part_names(self) -> list[str]:
        return sorted(self.manifest()["parts"])

    # Writing ------------------------------------------------------------------------------

    def commit(
        self,
        df: DataFrame | None,
        part: str | None = None,
        replace: bool | Collection[str] = True,
        drop_others: bool = False,
        tag: str | None = None,
        rows: int | None = None,
    ) -> dict:
        """Write ``df`` and publish it in one new commit.

        ``part`` names a string column whose values split the rows into parts
        (it is not stored in the files); without it the rows form the part
        "all".  A written part replaces the committed part of the same name when
        ``replace`` (or when ``replace`` names it), else it is added next to it.  ``drop_others`` leaves every
        unwritten part out of the new commit.  ``tag`` is recorded so that
        callers can skip a step that was already committed.
        """
        base = self.manifest()
        commit_id = uuid.uuid4().hex
        written: dict[str, list[str]] = {}
        if df is not None:
            folder = f"data/commit={commit_id}"
            if part is None:
                df.select(*self.schema.fieldNames()).write.parquet(f"{self.root}/{folder}/part=all")
                written["all"] = [f"{folder}/part=all"]
            else:
                # One file set per part value; the value only names the folder.
                # Rebalance so each part's rows meet in few tasks of about the advisory size;
                # AQE splits a part that is much larger than the others.
                out = df.select(*self.schema.fieldNames(), df[part].cast("string").alias("part"))
                out.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.root}/{folder}")
                for name in self._fs.list_names(f"{self.root}/{folder}"):
                    if name.startswith("part="):
                        value = self.spark.sparkContext._jvm.java.net.URLDecoder.decode(name[5:], "UTF-8")
                        written[value] = [f"{folder}/{name}"]
        parts = {} if drop_others else dict(base["parts"])
        for name, folders in written.items():
            anew = replace if isinstance(replace, bool) else name in replace
            parts[name] = folders if anew or name not in parts else parts[name] + folders
        manifest = {
            "commit": base["commit"] + 1,
            "parts": parts,
            "tags": base["tags"] + ([tag] if tag else []),
            "rows": rows,
        }
        target = f"{self.root}/{COMMITS}/{manifest['commit']:010d}.json"
        if not self._fs.exists(f"{self.root}/{COMMITS}"):
            self._fs.fs.mkdirs(self._fs.path(f"{self.root}/{COMMITS}"))
        if not self._fs.write_new(target, json.dumps(manifest, ensure_ascii=False, sort_keys=True)):
            raise RuntimeError(f"another writer committed {target} first")
        return manifest
