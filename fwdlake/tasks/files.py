"""Readers for Parquet footer metadata and line numbers, which Spark's built-in data sources do not expose."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

_BATCH_ROWS = 65_536


def resolve(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    file_system, path = resolve(uri)
    return file_system.open_input_file(path)


def read_footer_metadata(uri: str) -> dict[str, str]:
    """Return the key-value metadata of a Parquet file, or an empty dict if it has no readable footer."""
    with open_file(uri) as file:
        try:
            metadata = pq.read_metadata(file).metadata or {}
        except pa.ArrowInvalid:
            return {}
    return {
        key.decode(errors="replace"): value.decode(errors="replace")
        for key, value in metadata.items()
    }


def read_footer_values(uris: pa.Array, keys: tuple[str, ...]) -> pa.Array:
    """Return each file's footer values for `keys`, ignoring any namespace prefix added by the writer."""
    footer_values = []
    for uri in uris.to_pylist():
        entries = read_footer_metadata(uri).items()
        footer_values.append(
            [
                next(
                    (
                        value
                        for name, value in entries
                        if f".{name}".endswith(f".{key}")
                    ),
                    None,
                )
                for key in keys
            ]
        )
    return pa.array(footer_values, pa.list_(pa.string()))


def numbered_lines(files: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches of (line_no, line as bytes) for each file described by the `uri` and `gzipped` columns."""
    for batch in files:
        for file in batch.to_pylist():
            with open_file(file["uri"]) as raw:
                lines = (
                    gzip.GzipFile(fileobj=raw, mode="rb")
                    if file["gzipped"]
                    else io.BufferedReader(raw)
                )
                for chunk in batched(enumerate(lines, start=1), _BATCH_ROWS):
                    yield pa.record_batch(
                        {
                            "line_no": [line_no for line_no, _ in chunk],
                            "line": [line.removesuffix(b"\n") for _, line in chunk],
                        }
                    )
