"""Lossless dictionary encoding of arrays for shuffles and storage.

A low-cardinality column, such as a fixed-precision measurement, is stored as a dictionary of distinct values and
a small integer code per row. The result is plain data, so its pickle does not depend on any custom class.
"""

import numpy as np
import pyarrow as pa

# Below this row count, dictionary encoding saves too little to be worthwhile.
MIN_PACKED_ROWS = 512

# (dictionary, codes) for an encoded column, or (values, None) for an unencoded one.
_PackedColumn = tuple[np.ndarray, np.ndarray | None]
# (shape, columns) for a packed array, or the original array.
PackedArray = tuple[tuple[int, ...], list[_PackedColumn]] | np.ndarray


def pack(values: np.ndarray) -> PackedArray:
    """Dictionary-encode a vector or matrix, or return it unchanged if that saves less than 25% of its size."""
    if len(values) < MIN_PACKED_ROWS or values.itemsize == 1 or not values.size:
        return values
    columns = [
        _pack_column(column)
        for column in np.ascontiguousarray(values.reshape(len(values), -1).T)
    ]
    n_bytes = sum(
        part.nbytes for column in columns for part in column if part is not None
    )
    return (values.shape, columns) if n_bytes <= 0.75 * values.nbytes else values


def unpack(packed: PackedArray, order: str = "C") -> np.ndarray:
    """Decode a packed array into row-major ('C') or column-major ('F') order."""
    if isinstance(packed, np.ndarray):
        return np.asarray(packed, order=order)
    shape, columns = packed
    decoded_columns = np.empty((len(columns), shape[0]), columns[0][0].dtype)
    for decoded, (values, codes) in zip(decoded_columns, columns):
        decoded[:] = values if codes is None else values.take(codes)
    return np.asarray(decoded_columns.T.reshape(shape), order=order)


def _pack_column(column: np.ndarray) -> _PackedColumn:
    encoded = pa.array(column.view(f"u{column.itemsize}")).dictionary_encode()
    dictionary = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(dictionary) - 1))
    return (
        (dictionary.view(column.dtype), codes)
        if dictionary.nbytes + codes.nbytes < column.nbytes
        else (column, None)
    )
