"""The report bucket: a folder of named JSON files that links point to, and its manifest."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    substring_index,
    unix_millis,
    when,
    xxhash64,
)

from myolake.operators.skew import lookup_join
from myolake.schemas import INPUT_TABLES, LONG, TEXT, schema
from myolake.session import materialize, get_shuffle_partitions
from myolake.sources.filesystem import Folder
from myolake.sources.object_files import EXISTS, FAILED, write_objects
from myolake.sources.table import KeyedTable

log = logging.getLogger(__name__)

# `last_action` values for externally written objects and deleted objects, respectively.
KEPT, ERASED = "kept", "erased"

_OBJECT_SCHEMA = INPUT_TABLES["stored_reports"]
_OUTCOME_SCHEMA = schema(_OBJECT_SCHEMA, file_time=LONG, outcome=TEXT, error=TEXT)

# Whether an external object replaces its manifest entry (`held`). On a timestamp tie, it only
# replaces another external object.
_IS_NEWER_CONDITION = f"""held IS NULL OR stored_at > held.stored_at
    OR stored_at = held.stored_at AND held.last_action = '{KEPT}' AND body != held.body"""


class ReportBucket:
    """Writes objects as files on the executors and tracks them in a manifest table.

    The manifest stores each object's key, timestamp, body and last action. Jobs read it instead of
    the files, because fetching one small file per user would dominate their runtime. A file is
    always written before its manifest entry. Keys in `withheld` are pending erasure, so no new
    files are created for them.
    """

    def __init__(
        self, folder: str, manifest: KeyedTable, withheld: DataFrame | None = None
    ):
        self.folder = folder
        self.manifest = manifest
        self._withheld = withheld

    def objects(self) -> DataFrame:
        """Return the `object_key`, `stored_at` and `body` of every object that is not erased."""
        return (
            self.manifest.read()
            .filter(col("last_action") != ERASED)
            .select(_OBJECT_SCHEMA.names)
        )

    def take_in(self, objects: DataFrame) -> None:
        """Upsert externally written `objects` that are new or newer than their manifest entry."""
        entries = objects.withColumns(
            {"last_action": lit(KEPT), "file_time": lit(None)}
        )
        if not self.manifest.exists():
            self.manifest.upsert(entries)
            return
        version_cols = ("stored_at", xxhash64("body").alias("body"))
        entry = struct(*version_cols, "last_action").alias("held")
        existing = self.manifest.read().select("object_key", entry)
        newer = (
            objects.select("object_key", *version_cols)
            .join(existing, "object_key", "left")
            .filter(_IS_NEWER_CONDITION)
        )
        self._enter(
            lookup_join(entries, newer.select("object_key"), ["object_key"], "semi")
        )

    def take_in_files(self, unless: Column) -> None:
        """Upsert externally added or replaced files, skipping those whose `body` matches `unless`.

        Lists the whole directory, but only fetches files whose key and modification time are not
        in the manifest.
        """
        spark = self.manifest.spark
        if not Folder(spark, self.folder).has("."):
            return
        listing = scan_bucket(spark, self.folder).withColumn(
            "file_time", unix_millis("stored_at")
        )
        changed = listing.join(
            self.manifest.read(), ["object_key", "file_time"], "anti"
        )
        fetched = self._write(
            changed.withColumn("body", lit("")), lit(False), lit(False)
        )
        external = fetched.filter((col("outcome") == EXISTS) & ~unless.eqNullSafe(True))
        self._enter(external.withColumn("last_action", lit(KEPT)))

    def put(self, objects: DataFrame, action: str, replace: bool = False) -> DataFrame:
        """Eagerly write `objects` and return each with its `outcome` and its `body` as read back.

        The outcome is `written`, `exists` or `failed`. With `replace`, objects in the manifest are
        overwritten. Files missing from the manifest come from an interrupted run and are kept.
        """
        objects = _with_key_flag(objects, self.objects() if replace else None, "known")
        objects = _with_key_flag(objects, self._withheld, "withheld")
        outcomes = self._write(objects, ~col("withheld"), col("known"))
        stored_count, failed_count, error = outcomes.agg(
            count("body"), count("error"), F.min("error")
        ).first()
        if failed_count:
            log.warning(
                "%d objects could not be written to %s: %s",
                failed_count,
                self.folder,
                error,
            )
        if stored_count:
            entries = outcomes.filter(col("outcome") != FAILED)
            last_action = when(col("outcome") == EXISTS, KEPT).otherwise(action)
            self.manifest.upsert(entries.withColumn("last_action", last_action))
        return outcomes

    def erase(self, keys: DataFrame, as_of: datetime) -> None:
        """Truncate the files for `keys` and tombstone their manifest entries.

        Empty files are treated as missing and left for the store's lifecycle policy to delete.
        """
        to_erase = self.objects().join(keys, "object_key", "semi")
        cleared_cols = {"body": lit(""), "stored_at": greatest("stored_at", lit(as_of))}
        outcomes = self._write(
            to_erase.withColumns(cleared_cols), lit(False), lit(True)
        )
        tombstone_cols = {"body": lit(None), "last_action": lit(ERASED)}
        self._enter(
            outcomes.filter(col("outcome") != FAILED).withColumns(tombstone_cols)
        )
        if failure := outcomes.filter(col("outcome") == FAILED).first():
            raise OSError(f"{failure.object_key} could not be erased: {failure.error}")

    def _enter(self, entries: DataFrame) -> None:
        if not entries.isEmpty():
            self.manifest.upsert(entries)

    def _write(
        self, objects: DataFrame, may_create: Column, may_replace: Column
    ) -> DataFrame:
        spark = self.manifest.spark
        writer = partial(write_objects, uri=Folder(spark, self.folder).uri())
        write_flags = (may_create.alias("may_create"), may_replace.alias("may_replace"))
        requests = objects.select(*_OBJECT_SCHEMA.names, *write_flags)
        # Repartition to use every task: the cost depends on the file count, not the data size.
        repartitioned = requests.repartition(
            get_shuffle_partitions(spark), "object_key"
        )
        return materialize(repartitioned.mapInArrow(writer, _OUTCOME_SCHEMA))


def scan_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Read a bucket's files with the `stored_reports` schema, skipping hidden and empty files."""
    files = spark.read.format("binaryFile").load(folder)
    return files.select(
        substring_index("path", "/", -1).alias("object_key"),
        col("modificationTime").alias("stored_at"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def _with_key_flag(
    objects: DataFrame, keys: DataFrame | None, flag_name: str
) -> DataFrame:
    """Add a boolean column `flag_name` indicating whether the object's key is in `keys`."""
    if keys is None:
        return objects.withColumn(flag_name, lit(False))
    flags = keys.select("object_key", lit(True).alias(flag_name))
    return objects.join(flags, "object_key", "left").fillna({flag_name: False})
