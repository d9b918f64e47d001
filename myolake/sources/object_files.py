"""Write individually named files from Spark tasks, which Spark's built-in writers cannot do."""

import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem

WRITTEN = "written"
EXISTS = "exists"
FAILED = "failed"

# Concurrent requests per task, to hide object store latency.
_REQUESTS_PER_TASK = 8

_REQUEST_COLUMNS = ("object_key", "body", "may_create", "may_replace")
_RESPONSE_TYPES = {
    "body": "string",
    "file_time": "int64",
    "outcome": "string",
    "error": "string",
}


def write_objects(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each `body` under its `object_key`, subject to `may_create` and `may_replace`.

    Each row is returned with its file's current `body` and `file_time`, an `outcome` and any
    `error`. A file that already has the same body is reported as written, so task retries are
    idempotent. A missing file that may not be created is also reported as written. Empty files
    are treated as missing.
    """
    store, folder = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    store.create_dir(folder)
    with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
        for batch in batches:
            arguments = (batch[name].to_pylist() for name in _REQUEST_COLUMNS)
            results = list(pool.map(partial(_store_object, store, folder), *arguments))
            output_batch = batch.drop_columns(list(_REQUEST_COLUMNS[1:]))
            for position, (name, data_type) in enumerate(_RESPONSE_TYPES.items()):
                values = pa.array([result[position] for result in results], data_type)
                output_batch = output_batch.append_column(name, values)
            yield output_batch


def _store_object(
    store: FileSystem,
    folder: str,
    key: str,
    body: str,
    may_create: bool,
    may_replace: bool,
) -> tuple[str | None, int | None, str, str | None]:
    path = f"{folder}/{key.replace('/', '%2F')}"
    try:
        file_info = store.get_file_info(path)
        if may_replace if file_info.size else may_create:
            _write_atomically(
                store, f"{folder}/.{uuid.uuid4().hex}.draft", path, body.encode()
            )
            file_info = store.get_file_info(path)
        elif not file_info.size:
            return body, None, WRITTEN, None
        with store.open_input_stream(path, compression=None) as stream:
            stored_body = stream.read().decode(errors="replace")
    except OSError as error:
        return None, None, FAILED, str(error)
    return (
        stored_body,
        file_info.mtime_ns // 1_000_000,
        WRITTEN if stored_body == body else EXISTS,
        None,
    )


def _write_atomically(
    store: FileSystem, temp_path: str, path: str, content: bytes
) -> None:
    """Write to a hidden temporary file and rename it, so readers never see a partial file."""
    try:
        with store.open_output_stream(temp_path) as stream:
            stream.write(content)
        store.move(temp_path, path)
    except OSError:
        with suppress(OSError):
            store.delete_file(temp_path)
        raise
