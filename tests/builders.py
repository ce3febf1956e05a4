"""Builders for small test inputs. All addresses, names and lines are synthetic."""

from __future__ import annotations

import ipaddress
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fwdlake import schemas

START = datetime(2025, 3, 10, tzinfo=UTC)

_CAPTURE_FILE_SCHEMA = pa.schema(
    {
        "pd_id": pa.uint32(),
        "capture_second": pa.uint16(),
        "near_reply_addr": pa.binary(),
        "far_reply_addr": pa.binary(),
        "near_reply_age_s": pa.uint8(),
        "far_reply_age_s": pa.uint8(),
        "fie_transit_s": pa.uint8(),
    }
)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def packed(text: str | None) -> bytes | None:
    return text and ipaddress.ip_address(text).packed


def wide(text: str | None) -> bytes | None:
    return text and packed(text if ":" in text else f"::ffff:{text}")


def rows_of(df, *columns) -> list[tuple]:
    """Collect the rows as tuples, with timestamps in UTC."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def capture(pd_id, second, near="192.0.2.1", far=None, **overrides) -> dict:
    replies = {"near_reply_addr": packed(near), "far_reply_addr": packed(far)}
    return {
        "pd_id": pd_id,
        "capture_second": second,
        **replies,
        "near_reply_age_s": 0,
        "fie_transit_s": 1,
        **overrides,
    }


def directive(
    pd_id, agent="a", destination="203.0.113.9", ttl=5, protocol=1, word=0
) -> dict:
    values = (
        pd_id,
        agent,
        6 if ":" in destination else 4,
        protocol,
        wide(destination),
        ttl,
        word,
        0,
    )
    return dict(zip(schemas.DIRECTIVE_COLUMNS, values))


def directive_line(**overrides) -> str:
    header = {"icmp_next_header": {"first_half_word": 7, "second_half_word": 9}}
    fields = {
        "protocol": 1,
        "agent_id": "a",
        "destination_address": "203.0.113.9",
        "near_ttl": 5,
    }
    return json.dumps({**fields, "next_header": header, **overrides})


def event_line(event_type: str, seconds: float = 0, **fields) -> str:
    return json.dumps(
        {"type": event_type, "timestamp": at(seconds).isoformat(), **fields}
    )


def table(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(_to_arrow_table(name, rows))


def observations(spark, rows: list[tuple]):
    """Build an observations DataFrame from (pd_id, seconds after START, near address, far address) tuples."""
    pd_ids, seconds, near_addrs, far_addrs = zip(*rows)
    columns = {
        "pd_id": pd_ids,
        "capture_time": list(map(at, seconds)),
        "near_reply_addr": pa.array(map(packed, near_addrs), pa.binary()),
        "far_reply_addr": pa.array(map(packed, far_addrs), pa.binary()),
    }
    return spark.createDataFrame(pa.table(columns))


def number_lines(lines: list[str], **constants) -> list[dict]:
    return [
        {"line_no": line_no, "line": line, **constants}
        for line_no, line in enumerate(lines, start=1)
    ]


def write_capture_file(
    path: Path, start_s: int, rows: list[dict], length_s: int = 600, format: str = "2a"
) -> None:
    footer = {
        "format": format,
        "interval_start": at(start_s).isoformat(),
        "interval_seconds": str(length_s),
    }
    schema = _CAPTURE_FILE_SCHEMA.with_metadata(
        {f"example.fies.{key}": value for key, value in footer.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path, row_group_size=100)


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(schemas.ARCHIVE_SCHEMAS[name]))
    )


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write an archive with the given rows and return its path. Unspecified tables are written empty."""
    for name in schemas.ARCHIVE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), archive_dir / f"{name}.parquet"
        )
    return str(archive_dir)
