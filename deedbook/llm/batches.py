"""Apply NumPy and Arrow functions to a column in size-bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from deedbook.llm.ragged import sizes_to_offsets

# The batch functions need tens of bytes of working memory per byte of text.
SLICE_SIZE = 1 << 21


def sanitise_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD, as the batch functions expect."""
    return make_valid_utf8(coalesce(column, lit("")))


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of about `slice_size` bytes (strings) or elements (lists). An oversized value gets its own slice."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = sizes_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + slice_size, side="right"))
            - 1,
        )
        yield slice(start, stop)
        start = stop


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: Column,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply `func` to slices of a column in an Arrow UDF. It must return one result per input value."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_size):
                yield func(batch[batch_slice])

    # The UDF is deterministic, but marking it nondeterministic stops Spark re-evaluating it for a filter on its result.
    return arrow_udf(apply, result_type).asNondeterministic()(column)


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
