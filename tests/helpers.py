"""Helpers for building test tables, querying them with DuckDB and comparing results."""

import math
import re
import struct
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from modelyard.sources.schemas import SCHEMAS

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write tuples to a single Parquet file using the named table's schema."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema({column: ARROW_TYPES[data_type] for column, data_type in fields})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_folder(folder: Path, **tables) -> str:
    for table_name in SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and comparing doubles with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: "double" in str(actual[name].type)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual, sort_columns), _sorted_rows(expected, sort_columns)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{sort_columns}: {actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table, columns: list[str]) -> list[list]:
    return sorted(
        (list(row.values()) for row in table.select(columns).to_pylist()), key=repr
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return got == wanted


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df) -> None:
    """Assert that the physical plan has no cross joins, row-at-a-time Python UDFs or unpartitioned windows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC))", plan
    )


def encode_png(pixels: np.ndarray, filters=(0, 1, 2, 3, 4), depth=8) -> bytes:
    """Encode a ``[y, x, byte]`` array byte by byte as a PNG with two IDAT chunks, cycling through the row filters."""
    height, width, channels = pixels.shape
    rows = np.pad(
        pixels.astype(int).reshape(height, -1), ((1, 0), (channels, 0))
    ).tolist()
    stream = bytearray()
    for y in range(1, height + 1):
        filter_type = filters[y % len(filters)]
        stream.append(filter_type)
        for x in range(channels, len(rows[y])):
            left, up, upper_left = (
                rows[y][x - channels],
                rows[y - 1][x],
                rows[y - 1][x - channels],
            )
            paeth = min(
                (left, up, upper_left),
                key=lambda value: abs(left + up - upper_left - value),
            )
            stream.append(
                (rows[y][x] - (0, left, up, (left + up) // 2, paeth)[filter_type]) % 256
            )

    def pack_chunk(chunk_type: bytes, data: bytes) -> bytes:
        return (
            struct.pack(">I", len(data))
            + chunk_type
            + data
            + struct.pack(">I", zlib.crc32(chunk_type + data))
        )

    header = struct.pack(
        ">IIBBBBB",
        width,
        height,
        depth,
        {1: 0, 3: 2, 4: 6}[8 * channels // depth],
        0,
        0,
        0,
    )
    data = zlib.compress(stream)
    chunks = [
        pack_chunk(b"IHDR", header),
        pack_chunk(b"IDAT", data[:5]),
        pack_chunk(b"IDAT", data[5:]),
        pack_chunk(b"IEND", b""),
    ]
    return b"\x89PNG\r\n\x1a\n" + b"".join(chunks)
