"""Build Arrow arrays directly from buffers.

``pa.array``, ``pa.scalar`` and ``Array.to_numpy`` import pandas, which uses more Python worker
memory than the data in a streaming step does.
"""

import numpy as np
import pyarrow as pa


def to_numeric_array(values: np.ndarray) -> pa.Array:
    """Convert a one-dimensional numeric NumPy array to an Arrow array of the same type."""
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.from_numpy_dtype(values.dtype), len(values), [None, data]
    )


def constant_array(
    value: str | int | None, data_type: pa.DataType, length: int = 1
) -> pa.Array:
    """Return an array that repeats a string, integer, boolean or null ``length`` times."""
    if value is None:
        return pa.nulls(length, data_type)
    if isinstance(value, str):
        data = pa.py_buffer(value.encode())
        offsets = pa.py_buffer(np.array([0, data.size], np.int32))
        value_array = pa.StringArray.from_buffers(1, offsets, data)
    else:
        value_array = to_numeric_array(np.array([value], np.int64))
    return pa.repeat(value_array.cast(data_type)[0], length)
