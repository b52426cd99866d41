"""Compact shuffle encoding for integer rows: one packed message per sender and receiver, at a few bytes per row."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from screentally.llm.blocks import lengths_to_offsets

HEADER, HEADER_BYTES = "<BI", 5
MESSAGE_SCHEMA = "receiver bigint, packed binary"
# Fibonacci hashing: multiplying by 2^64 / golden ratio distributes even patterned keys evenly.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15).view(np.int64)


def pack_columns(*columns: np.ndarray) -> bytes:
    """Serialize integer columns into one compressed payload, split into byte planes with unused high bytes dropped."""
    widths, planes = [], []
    for values, width in map(_downcast_column, columns):
        widths.append(width)
        planes.extend(
            (values >> 8 * plane if plane else values).astype(np.uint8)
            for plane in range(width)
        )
    header = struct.pack(HEADER, len(columns), len(columns[0])) + bytes(widths)
    return header + pa.compress(np.concatenate(planes), "zstd", asbytes=True)


def unpack_columns(packed: bytes) -> np.ndarray:
    """Deserialize a :func:`pack_columns` payload into a matrix with one row per original column."""
    values = np.empty(struct.unpack_from(HEADER, packed), np.int64)
    _unpack_into(values, packed)
    return values


def encode_messages(receivers: np.ndarray, columns: Sequence[np.ndarray]) -> pa.Table:
    """Pack rows into a ``MESSAGE_SCHEMA`` table with one message per receiver.

    Row order is preserved within each message. Sorted input compresses best.
    """
    receivers = _downcast_column(receivers)[0]
    order = np.argsort(receivers, kind="stable")
    run_starts = find_run_starts(receivers.take(order))
    columns = [_downcast_column(column)[0].take(order) for column in columns]
    run_bounds = pairwise([*run_starts.tolist(), len(order)])
    packed = [
        pack_columns(*(column[start:stop] for column in columns))
        for start, stop in run_bounds
    ]
    return pa.table(
        {
            "receiver": receivers[order[run_starts]].astype(np.int64),
            "packed": pa.array(packed, pa.binary()),
        }
    )


def hash_partition(columns: Sequence[np.ndarray], num_partitions: int) -> np.ndarray:
    """Return a partition ID for each row using a multiplicative hash. Equal rows map to the same partition."""
    hashes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        hashes += column
        hashes *= HASH_MULTIPLIER
    hashes = hashes.view(np.uint64)
    hashes >>= 32
    hashes *= num_partitions
    hashes >>= 32
    return hashes


def decode_messages(messages: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    """Decode messages into columns with :func:`unpack_and_concat`. Requires at least one message."""
    return unpack_and_concat(messages["packed"].to_pylist())


def packed_row_count(packed: bytes) -> int:
    """Return the number of rows in a packed payload."""
    return struct.unpack_from(HEADER, packed)[1]


def unpack_and_concat(payloads: Sequence[bytes]) -> list[np.ndarray]:
    """Unpack and concatenate payloads, giving each column the narrowest signed dtype that fits its byte width."""
    column_counts, lengths = zip(
        *(struct.unpack_from(HEADER, payload) for payload in payloads), strict=True
    )
    widths = map(
        max,
        zip(
            *(
                payload[HEADER_BYTES : HEADER_BYTES + column_counts[0]]
                for payload in payloads
            ),
            strict=True,
        ),
    )
    columns = [
        np.empty(sum(lengths), np.min_scalar_type(-(256 ** min(width, 7))))
        for width in widths
    ]
    for payload, length, end in zip(
        payloads, lengths, accumulate(lengths), strict=True
    ):
        _unpack_into([column[end - length : end] for column in columns], payload)
    return columns


def decode_messages_sorted(messages: pa.Table, num_keys: int) -> list[np.ndarray]:
    """Decode messages like :func:`decode_messages`, then sort the rows by the first ``num_keys`` columns."""
    columns = decode_messages(messages)
    if len(columns[0]):
        order = np.argsort(
            build_sort_keys(columns[0] - columns[0].min(), *columns[1:num_keys])
        )
        for i, column in enumerate(columns):
            columns[i] = column.take(order)
    return columns


def build_sort_keys(*columns: np.ndarray) -> np.ndarray:
    """Combine non-negative columns into one integer key per row, preserving lexicographic order and equality."""
    keys = columns[0].astype(np.int64)
    for column in columns[1:]:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = dense_ranks(keys)
        keys *= radix
        keys += column
    return keys


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each non-negative key."""
    order = argsort_keys(keys)
    ranks = np.empty(len(keys), np.int64)
    increments = keys.take(order)
    increments[1:], increments[:1] = increments[1:] != increments[:-1], 0
    ranks[order] = np.cumsum(increments, out=increments)
    return ranks


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort non-negative keys.

    When a key and its index fit in 64 bits, they are packed together and sorted directly, which is faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.argsort(keys)
    indexed_keys = keys << index_bits
    indexed_keys |= np.arange(len(keys), dtype=np.uint32)
    indexed_keys.view(np.uint64).sort()
    indexed_keys &= (1 << index_bits) - 1
    return indexed_keys


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def sum_counts_by_key(
    columns: Sequence[np.ndarray], counts: np.ndarray | None = None
) -> list[np.ndarray]:
    """Group by ``columns`` and return the sorted key columns followed by the summed ``counts`` (default: row counts)."""
    keys = build_sort_keys(*columns)
    order = argsort_keys(keys)
    run_starts = find_run_starts(keys.take(order))
    cumulative_counts = np.append(run_starts, len(keys))
    if counts is not None:
        cumulative_counts = lengths_to_offsets(counts.take(order)).take(
            cumulative_counts
        )
    distinct_indices = order.take(run_starts)
    return [
        *(column.take(distinct_indices) for column in columns),
        np.diff(cumulative_counts),
    ]


def _downcast_column(column: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the column cast to the narrowest unsigned dtype that fits, and the number of bytes its values need."""
    values = np.asarray(column)
    if values.dtype.kind != "u" and values.min(initial=0) < 0:
        values = values.astype(np.uint64)
    max_value = int(values.max(initial=0))
    return values.astype(np.min_scalar_type(max_value), copy=False), max(
        1, (max_value.bit_length() + 7) // 8
    )


def _unpack_into(columns: Sequence[np.ndarray], packed: bytes) -> None:
    num_columns, num_rows = struct.unpack_from(HEADER, packed)
    widths = packed[HEADER_BYTES : HEADER_BYTES + num_columns]
    data = pa.decompress(
        packed[HEADER_BYTES + num_columns :], sum(widths) * num_rows, "zstd"
    )
    planes = np.frombuffer(data, np.uint8).reshape(sum(widths), num_rows)
    for column, width, end in zip(columns, widths, accumulate(widths), strict=True):
        values = planes[end - 1].astype(np.min_scalar_type(256**width - 1))
        for plane in planes[end - width : end - 1][::-1]:
            values <<= 8
            values |= plane
        column[:] = values
