"""Linear-time offsets for texts cut into many pieces.

Higher-order array functions can only build a running sum by re-copying the
accumulated array, which is quadratic in the number of pieces.  Word-level
work (dictionary terms, known-value search) cuts a long text into tens of
thousands of pieces, so its offsets come from this Arrow UDF: a vectorised
per-list prefix sum over whole record batches, O(total length).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType


def _inclusive_cumsum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    if not len(values):
        return values
    cs = np.cumsum(values, dtype=np.int64)
    starts = offsets[:-1]
    lens = np.diff(offsets)
    base = np.where(starts > 0, cs[np.maximum(starts - 1, 0)], 0)
    base = np.where(lens > 0, base, 0)
    return cs - np.repeat(base, lens)


def _list_parts(arr: pa.Array):
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    offsets = arr.offsets.to_numpy(zero_copy_only=False).astype(np.int64)
    offsets = offsets - offsets[0]
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values, offsets


@F.arrow_udf(ArrayType(IntegerType()))
def _item_starts(gap_lens: pa.Array, item_lens: pa.Array) -> pa.Array:
    g, go = _list_parts(gap_lens)
    m, mo = _list_parts(item_lens)
    gcs = _inclusive_cumsum(g, go)           # per row: sum of gaps 0..j
    mcs = _inclusive_cumsum(m, mo) - m       # per row: sum of items 0..j-1
    n_items = np.diff(mo)
    # item j of a row starts after gaps 0..j and items 0..j-1
    row_of_item = np.repeat(np.arange(len(n_items)), n_items)
    idx_in_row = np.arange(len(m)) - np.repeat(mo[:-1], n_items)
    starts = gcs[go[:-1][row_of_item] + idx_in_row] + mcs
    out_offsets = np.concatenate([[0], np.cumsum(n_items)]).astype(np.int32)
    mask = np.asarray(item_lens.is_null().to_numpy(zero_copy_only=False)) | \
        np.asarray(gap_lens.is_null().to_numpy(zero_copy_only=False))
    return pa.ListArray.from_arrays(pa.array(out_offsets), pa.array(starts.astype(np.int32)),
                                    mask=pa.array(mask))


def item_starts(gaps: Column, items: Column) -> Column:
    """Start offset (code points) of each item in ``g0 i0 g1 i1 ... gn``."""
    return _item_starts(F.transform(gaps, lambda g: F.length(g)),
                        F.transform(items, lambda m: F.length(m)))
