"""Job entry points that run against a directory of input tables.

Every public function in this package's modules takes `(spark, data_dir)` and returns a DataFrame.
Additional options are keyword arguments:

- `output_dir`: the directory for the job's tables and checkpoints. Rerunning with the same
  directory resumes from its state. Defaults to a new directory under `spark.checkpoint.dir`.
- `as_of`: the job's logical run time. It is never read from the system clock here, so retries
  are deterministic.
- `every`: the polling interval for running a streaming job continuously until it is stopped.
  If omitted, the stream processes the available input and returns.

The `*_sql` modules define equivalent DuckDB reference queries, which the tests compare against.
"""

from datetime import UTC, datetime

# Default logical run time. The CLI passes the current time instead.
DEFAULT_AS_OF = datetime(2024, 2, 1, tzinfo=UTC)
