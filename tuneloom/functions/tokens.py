"""Column expressions for arrays of token ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    concat,
    flatten,
    get,
    least,
    lit,
    transform,
    when,
)

from tuneloom.defaults import IGNORED_LABEL, MAX_TOKENS
from tuneloom.functions.columns import ColumnOrName, column


def truncate(ids: ColumnOrName, max_tokens: int = MAX_TOKENS) -> Column:
    """Truncate a sequence to its first `max_tokens` ids."""
    return F.slice(column(ids), 1, max_tokens)


def build_attention_mask(ids: ColumnOrName) -> Column:
    """Build an all-ones attention mask for an unpadded sequence."""
    return array_repeat(lit(1), array_size(column(ids)))


def pad(
    values: ColumnOrName, length: ColumnOrName, pad_value: int, side: str = "right"
) -> Column:
    """Left- or right-pad an array to `length` with `pad_value`."""
    if side not in ("left", "right"):
        raise ValueError(f"side must be 'left' or 'right', not {side!r}")
    values = column(values)
    padding = array_repeat(lit(pad_value), column(length) - array_size(values))
    return concat(values, padding) if side == "right" else concat(padding, values)


def mask_labels_before(ids: ColumnOrName, start: ColumnOrName) -> Column:
    """Replace all ids before the zero-based index `start` with `IGNORED_LABEL`."""
    ids = column(ids)
    start = least(column(start), array_size(ids))
    return concat(
        _repeat_ignored_label(start), F.slice(ids, start + 1, array_size(ids))
    )


def mask_labels_outside_spans(ids: ColumnOrName, boundaries: ColumnOrName) -> Column:
    """Replace ids outside response spans with `IGNORED_LABEL`. `boundaries` holds alternating start and end indices."""
    ids = column(ids)
    segment_starts = concat(
        array(lit(0)), F.filter(column(boundaries), lambda pos: pos < array_size(ids))
    )

    def label_segment(start: Column, index: Column) -> Column:
        size = least(get(column(boundaries), index), array_size(ids)) - start
        return when(index % 2 == 1, F.slice(ids, start + 1, size)).otherwise(
            _repeat_ignored_label(size)
        )

    return flatten(transform(segment_starts, label_segment))


def _repeat_ignored_label(size: Column) -> Column:
    return array_repeat(lit(IGNORED_LABEL).cast("long"), size)
