"""Variable-length integer (varint) encoding of rows of unsigned integers as binary values.

Each integer is split into digits of one `digit_dtype` each, least significant first. A digit's top bit is the
continuation bit. Encoding is vectorised across rows, so run time depends on the values and barely on the row count.
"""

import numpy as np
import pyarrow as pa

from shelfgap.llm.arrays import Ragged


def pack(rows: Ragged, digit_dtype: type[np.unsignedinteger] = np.uint8) -> pa.Array:
    """Encode each row as one binary value. A wider `digit_dtype` is faster for large integers."""
    payload_bits = np.iinfo(digit_dtype).bits - 1
    remaining = rows.values.astype(np.uint64)
    digit_counts = np.ones(len(remaining), np.uint8)
    for shift in range(
        payload_bits, int(remaining.max(initial=0)).bit_length(), payload_bits
    ):
        digit_counts += remaining >= 1 << shift
    starts = np.append(0, np.cumsum(digit_counts, dtype=np.int64))

    data = np.empty(starts[-1], digit_dtype)
    positions = starts[:-1]
    while len(remaining):
        data[positions] = remaining.astype(digit_dtype) | digit_dtype(1 << payload_bits)
        pending = np.flatnonzero(remaining >= 1 << payload_bits)
        positions = positions[pending] + 1
        remaining = remaining[pending] >> payload_bits
    data[starts[1:] - 1] ^= digit_dtype(1 << payload_bits)
    offsets = pa.py_buffer(starts[rows.offsets] * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(rows), [None, offsets, pa.py_buffer(data)]
    ).cast(pa.binary())


def unpack(
    packed: pa.Array, digit_dtype: type[np.unsignedinteger] = np.uint8
) -> Ragged:
    """Decode rows that `pack` encoded with the same `digit_dtype`."""
    payload_bits = np.iinfo(digit_dtype).bits - 1
    raw = Ragged.of_bytes(packed)
    data = raw.values.view(digit_dtype)
    has_continuation = data >= 1 << payload_bits
    last_positions = np.flatnonzero(~has_continuation)
    values = data[last_positions].astype(np.uint64)

    # Decode backwards from each value's most significant digit. For the first value, index -1 wraps around to the
    # buffer's final digit, which has no continuation bit and so ends the scan.
    pending = np.flatnonzero(has_continuation[last_positions - 1])
    positions = last_positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << payload_bits | data[
            positions
        ] ^ digit_dtype(1 << payload_bits)
        still_pending = np.flatnonzero(has_continuation[positions - 1])
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    return Ragged(values, np.searchsorted(last_positions, raw.offsets // data.itemsize))
