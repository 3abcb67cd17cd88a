"""Bit-pack small integers into a few ``bigint`` columns to shrink rows that are shuffled repeatedly.

A shuffled row uses eight bytes per column, while a clock time or delay needs about 12 bits. Bit widths are derived
from each column's range over all rows, so packing is lossless. Columns that do not fit are left unpacked.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blocktime.functions.frames import quoted

# SQL templates that encode each data type as a number and decode it again.
_CONVERSIONS = {
    "boolean": ("int({})", "boolean({})"),
    "int": ("{}", "int({})"),
    "bigint": ("{}", "{}"),
    "double": ("{}", "double({})"),
    "date": ("unix_date({})", "date_from_unix_date(int({}))"),
}
_WORD_BITS = 64
_MAX_PACKABLE_VALUE = 2**48


@dataclass(frozen=True)
class _BitField:
    """A column packed into ``bits`` bits at offset ``start``. Values are relative to ``base``, and 0 encodes null."""

    name: str
    kind: str
    base: int
    bits: int
    start: int

    def packed(self) -> Iterator[tuple[str, str]]:
        """Yield (word column, SQL expression) for the field's first word, and for the next if it spans both."""
        word_index, shift = divmod(self.start, _WORD_BITS)
        encoded = f"coalesce(bigint({_to_numeric_sql(self.name, self.kind)}) - {self.base}L, 0L)"
        yield f"_word_{word_index}", f"shiftleft({encoded}, {shift})"
        if shift + self.bits > _WORD_BITS:
            yield f"_word_{word_index + 1}", f"shiftright({encoded}, {_WORD_BITS - shift})"

    def unpacked(self) -> str:
        word_index, shift = divmod(self.start, _WORD_BITS)
        shifted = f"shiftrightunsigned(_word_{word_index}, {shift})"
        if shift + self.bits > _WORD_BITS:
            shifted += f" | shiftleft(_word_{word_index + 1}, {_WORD_BITS - shift})"
        encoded = f"(({shifted}) & {2**self.bits - 1}L)"
        return f"IF({encoded} = 0, NULL, {_CONVERSIONS[self.kind][1].format(f'{encoded} + {self.base}L')})"


@dataclass(frozen=True)
class BitPackingLayout:
    """The bit layout for packing a specific DataFrame's columns into 64-bit columns, called *words*."""

    fields: tuple[_BitField, ...]

    @staticmethod
    def ranges(df: DataFrame) -> list[Column]:
        """Return min and max aggregates per packable column. The max is infinite if any value is fractional or -0.0."""
        aggregates = []
        for name, dtype in _get_packable_columns(df):
            min_input = max_input = _to_numeric_sql(name, dtype)
            if dtype == "double":
                is_inexact = f"{min_input} <> rint({min_input}) OR {min_input} = 0 AND pow({min_input}, -1) < 0"
                max_input = f"IF({is_inexact}, double('inf'), {min_input})"
            aggregates += [f"min({min_input})", f"max({max_input})"]
        return list(map(F.expr, aggregates))

    @classmethod
    def of(cls, df: DataFrame, ranges: Sequence[float | None]) -> BitPackingLayout:
        """Build a layout of contiguous bit fields in column order from the evaluated :meth:`ranges`."""
        fields, bit_offset = [], 0
        for (name, dtype), bounds in zip(
            _get_packable_columns(df), batched(ranges, 2), strict=True
        ):
            if all(abs(bound or 0) <= _MAX_PACKABLE_VALUE for bound in bounds):
                min_value, max_value = (int(bound or 0) for bound in bounds)
                bit_width = (max_value - min_value + 1).bit_length()
                fields.append(
                    _BitField(name, dtype, min_value - 1, bit_width, bit_offset)
                )
                bit_offset += bit_width
        return cls(tuple(fields))

    def words(self) -> dict[str, Column]:
        """Return the expressions that pack the source columns, keyed by word column name."""
        exprs_by_word = defaultdict(list)
        for field in self.fields:
            for word, expr in field.packed():
                exprs_by_word[word].append(expr)
        return {
            word: F.expr(" | ".join(exprs)) for word, exprs in exprs_by_word.items()
        }

    def columns(self) -> dict[str, Column]:
        """Return the expressions that unpack the words, keyed by source column name."""
        return {field.name: F.expr(field.unpacked()) for field in self.fields}


def _get_packable_columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(name, dtype) for name, dtype in df.dtypes if dtype in _CONVERSIONS]


def _to_numeric_sql(name: str, dtype: str) -> str:
    return _CONVERSIONS[dtype][0].format(quoted(name))
