"""The root directory for job tables, exports and streaming checkpoints."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from myolake.session import get_checkpoint_dir
from myolake.sources.inbox import Inbox
from myolake.sources.table import Table, TableSpec, open_table

log = logging.getLogger(__name__)


class Warehouse:
    """Provides tables and paths under a common root.

    Jobs that reuse a root resume from the state stored there. If no root is given, a new
    directory under `spark.checkpoint.dir` is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or f"{get_checkpoint_dir(spark)}/myolake-{uuid.uuid4().hex}"
        log.info("Writing to %s", self.root)

    def table(self, spec: TableSpec) -> Table:
        """Open the table described by `spec`, as a `KeyedTable` if it has a key."""
        return open_table(self.spark, self.path(spec.name), spec)

    def path(self, name: str) -> str:
        """Return the path of `name` under the root."""
        return f"{self.root}/{name}"

    def new_path(self, name: str) -> str:
        """Return a unique, timestamped path under `name` that sorts after those of earlier runs."""
        return self.path(
            f"{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )

    def inbox(
        self, consumer: str, data_dir: str, table: str, columns=(), **options
    ) -> Inbox:
        """Return the `Inbox` that `consumer` uses to read an input table incrementally."""
        path = self.path(f"inboxes/{consumer}")
        return Inbox(self.spark, path, data_dir, table, columns, **options)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream's offsets and state."""
        return self.path(f"checkpoints/{stream_name}")
