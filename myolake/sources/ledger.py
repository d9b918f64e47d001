"""Detection of landed files that a stored table has not loaded, or that changed after loading."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from myolake.operators.skew import lookup_join
from myolake.schemas import LONG, TEXT, schema
from myolake.sources.table import Progress, Table, TableSpec

_LEDGER_SPEC = TableSpec("ledger", schema(file_name=TEXT, loaded_rows=LONG))


class FileLedger:
    """Tracks the name and row count of each file currently loaded into `table`.

    The ledger is derived from committed rows, so a failure cannot leave it inconsistent with the
    table. Syncing reads only the file names from the last load, avoiding a full table scan.
    """

    def __init__(self, table: Table):
        self._files = (
            _sync_ledger(table) if table.exists() and table.folders() else None
        )

    def new_files(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `file_name` has not been loaded yet."""
        if self._files is None:
            return df
        loaded_files = self._files.select("file_name")
        return lookup_join(df, loaded_files, ["file_name"], "anti").select(*df.columns)

    def changed_files(self, df: DataFrame) -> DataFrame | None:
        """Return loaded files whose row count differs in `df`, with the absolute `difference`.

        Returns None if no files have been loaded.
        """
        if self._files is None:
            return None
        row_counts = df.groupBy("file_name").count().join(self._files, "file_name")
        differences = row_counts.selectExpr(
            "file_name", "abs(count - loaded_rows) AS difference"
        )
        return differences.filter("difference > 0").distinct()


def _sync_ledger(table: Table) -> DataFrame:
    """Sync and return the ledger. A file is listed again whenever compaction rewrites its rows."""
    ledger = Table(table.spark, f"{table.path}/{_LEDGER_SPEC.name}", _LEDGER_SPEC)
    new_rows, commit_number = table.read_after(ledger.position("commits") or 0)
    row_counts = new_rows.groupBy("file_name").agg(count("*").alias("loaded_rows"))
    ledger.append(row_counts, Progress("commits", commit_number))
    ledger.compact()
    return ledger.read()
