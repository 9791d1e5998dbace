"""Fill-in-the-middle (FIM) training texts (Bavarian et al., 2022), built with Arrow compute kernels and no shuffle.

Each text is split into units, and two random split points divide those into prefix, middle and suffix. The middle
moves to the end after a sentinel, so that a left-to-right model learns to generate it from context on both sides.

All random values come from the SHA-256 of the seed and the document id, so reruns and task retries are deterministic.
Rows with the same id get the same values, and a null id is treated as empty. Null text becomes an empty string, and
invalid UTF-8 becomes U+FFFD. A Python worker needs memory for about ten times the size of a single text.
"""

from dataclasses import dataclass
from itertools import pairwise, permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from tuneloom.functions.columns import ColumnOrName, column
from tuneloom.llm.arrays import chunk_texts
from tuneloom.llm.corpus import wrap_in_struct, field, unwrap_struct
from tuneloom.llm.expressions import (
    WHITESPACE_PATTERN,
    NON_WHITESPACE_PATTERN,
    null_to_empty,
)
from tuneloom.runtime.scratch import ship_package

#: Regex over UTF-8 bytes for each unit type. Each pattern covers every text without gaps.
UNIT_PATTERNS = {
    "word": f"{WHITESPACE_PATTERN}*{NON_WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"[^\x80-\xBF][\x80-\xBF]*",
}
ROLES = ("prefix", "middle", "suffix")
#: Segment order for each form except "plain".
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

# This byte never occurs in valid UTF-8, so it is safe as a delimiter.
_UNIT_DELIMITER = b"\xff"
_CHUNK_BYTES = 1 << 20
_RESULT_TYPE = "struct<text: string, form: string, n_units: long, prefix_chars: long, middle_chars: long>"


@dataclass(frozen=True)
class InfillingSettings:
    """FIM settings. About `percent` of the texts are rearranged; `spm_percent` of those with the suffix first.

    `sentinels` mark the start of the prefix, the middle and the suffix. They must not overlap, so that a rearranged
    text can be parsed unambiguously.
    """

    percent: int = 50
    spm_percent: int = 80
    unit: str = "word"
    seed: int = 42
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in UNIT_PATTERNS:
            raise ValueError(
                f"unit must be one of {', '.join(UNIT_PATTERNS)}, not {self.unit!r}"
            )
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("percent and spm_percent must lie between 0 and 100")
        is_nested = any(
            inner in outer for inner, outer in permutations(self.sentinels, 2)
        )
        has_overlap = any(
            a.endswith(b[:n])
            for a, b in product(self.sentinels, repeat=2)
            for n in range(1, len(b))
        )
        if len(self.sentinels) != len(ROLES) or is_nested or has_overlap:
            raise ValueError(
                f"three sentinels that cannot overlap are needed, not {self.sentinels}"
            )

    def sentinel(self, role: str) -> str:
        return self.sentinels[ROLES.index(role)]


def fill_in_middle(
    docs: DataFrame,
    settings: InfillingSettings = InfillingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply FIM to the text column, and add `form`, `n_units`, `prefix_chars` and `middle_chars` to every row.

    These replace any columns of the same names. A text that is empty, contains a sentinel or is not sampled has the
    form "plain": it is left unchanged, and its two lengths, otherwise in code points, are null.
    """
    ship_package(docs.sparkSession)
    digest = sha2(
        concat(
            lit(f"{settings.seed}:"), null_to_empty(field(id_column).cast("string"))
        ),
        256,
    )
    draws = [
        conv(substring(digest, start, 8), 16, 10).cast("long")
        for start in range(1, 32, 8)
    ]

    @arrow_udf(_RESULT_TYPE)
    def transform(texts: pa.Array, batch_draws: pa.Array) -> pa.Array:
        chunks = chunk_texts(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [
                infill_batch(texts[chunk], batch_draws[chunk].flatten(), settings)
                for chunk in chunks
            ]
        )

    infilled = wrap_in_struct(docs).withColumn(
        "made",
        transform(make_valid_utf8(null_to_empty(field(text_column))), struct(*draws)),
    )
    metadata_columns = {
        name: col("made")[name]
        for name in ("form", "n_units", "prefix_chars", "middle_chars")
    }
    return unwrap_struct(
        infilled, **metadata_columns, **{text_column: col("made.text")}
    )


def restore_text(
    text: ColumnOrName,
    form: ColumnOrName = "form",
    settings: InfillingSettings = InfillingSettings(),
) -> Column:
    """Reconstruct the original text from the text and form that `fill_in_middle` produced."""
    text, restored = column(text), when(column(form) == "plain", column(text))
    for name, order in FORMS.items():
        segments = {
            role: substring_index(text, settings.sentinel(role), -1) for role in order
        }
        for role, next_role in pairwise(order):
            segments[role] = substring_index(
                segments[role], settings.sentinel(next_role), 1
            )
        restored = restored.when(
            column(form) == name, concat(*[segments[role] for role in ROLES])
        )
    return restored


def infill_batch(
    texts: pa.Array, draws: list[pa.Array], settings: InfillingSettings
) -> pa.StructArray:
    """Transform a batch of non-null texts. Of the four random `draws`, two pick the split points and two the form."""
    texts, (first_split_draw, second_split_draw, sample_draw, form_draw) = (
        texts.cast(pa.string()),
        draws,
    )
    is_plain = pc.or_(
        pc.equal(texts, ""),
        pc.greater_equal(_remainder(sample_draw, 100), settings.percent),
    )
    for sentinel in settings.sentinels:
        is_plain = pc.or_(is_plain, pc.match_substring(texts, sentinel))
    sampled_form = pc.if_else(
        pc.less(_remainder(form_draw, 100), settings.spm_percent), "spm", "psm"
    )
    form = pc.if_else(is_plain, "plain", sampled_form)

    units = _split_into_units(texts, settings.unit)
    n_boundaries = pc.list_value_length(units).cast(pa.int64())
    split_points = _remainder(first_split_draw, n_boundaries), _remainder(
        second_split_draw, n_boundaries
    )
    segments = _join_by_role(
        units, pc.min_element_wise(*split_points), pc.max_element_wise(*split_points)
    )

    for name, order in FORMS.items():
        parts = [
            part for role in order for part in (settings.sentinel(role), segments[role])
        ]
        texts = pc.if_else(
            pc.equal(form, name), pc.binary_join_element_wise(*parts, ""), texts
        )
    result = {"text": texts, "form": form, "n_units": pc.subtract(n_boundaries, 1)}
    for role in ("prefix", "middle"):
        result[f"{role}_chars"] = pc.if_else(
            is_plain, None, pc.utf8_length(segments[role]).cast(pa.int64())
        )
    return pa.StructArray.from_arrays(result.values(), list(result))


def _split_into_units(texts: pa.Array, unit: str) -> pa.ListArray:
    """Split each text into units plus a trailing empty one, giving one entry per possible split point."""
    delimited = pc.replace_substring_regex(
        texts.cast(pa.large_binary()), UNIT_PATTERNS[unit], b"\\0" + _UNIT_DELIMITER
    )
    return pc.split_pattern(delimited, _UNIT_DELIMITER)


def _join_by_role(
    units: pa.ListArray, middle_start: pa.Array, suffix_start: pa.Array
) -> dict[str, pa.Array]:
    """Concatenate each text's units into prefix, middle and suffix, given the start indices of the last two."""
    flat_units = pc.list_flatten(units)
    parent_indices = pc.list_parent_indices(units)
    positions = pc.subtract(
        pa.array(np.arange(len(flat_units))), units.offsets.take(parent_indices)
    )
    after_split = [
        pc.greater_equal(positions, start.take(parent_indices)).cast(pa.int8())
        for start in (middle_start, suffix_start)
    ]
    role_ids, segments = pc.add(*after_split), {}
    for role_id, role in enumerate(ROLES):
        role_mask = pc.equal(role_ids, pa.scalar(role_id, pa.int8()))
        cumulative_counts = pc.cumulative_sum(
            pa.concat_arrays([pa.array([False]), role_mask]).cast(pa.int32())
        )
        role_units = pa.ListArray.from_arrays(
            cumulative_counts.take(units.offsets), flat_units.filter(role_mask)
        )
        segments[role] = pc.binary_join(
            role_units, pa.scalar(b"", flat_units.type)
        ).cast(pa.string())
    return segments


def _remainder(numbers: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(numbers, pc.multiply(pc.divide(numbers, divisor), divisor))
