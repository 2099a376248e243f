"""Category mapping, one-hot encoding and binning with fixed edges."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditloom.functions.numbers import ColumnOrName, as_column


def map_values(value: ColumnOrName, mapping: Mapping[str, str], default: str) -> Column:
    """Map strings by exact match, returning `default` for null or unmapped values."""
    value = as_column(value)
    result = F.lit(default)
    for target in dict.fromkeys(mapping.values()):
        sources = [source for source in mapping if mapping[source] == target]
        result = F.when(value.isin(sources), target).otherwise(result)
    return result


def one_hot_encode(
    value: ColumnOrName, levels: Sequence[str], suffix: str
) -> list[Column]:
    """Return a 0/1 column `<level>_<suffix>` per level. Null and unknown values are all zeros."""
    value = as_column(value)
    return [
        value.eqNullSafe(level).cast("int").alias(f"{level.lower()}_{suffix}")
        for level in levels
    ]


def map_intervals(value: ColumnOrName, edges: Sequence, bin_values: Sequence) -> Column:
    """Map a value to one of `len(edges) + 1` outputs by right-closed interval, preserving nulls."""
    value = as_column(value)
    result = F.when(value.isNull(), None)
    for edge, bin_value in zip(edges, bin_values[:-1], strict=True):
        result = result.when(value <= edge, bin_value)
    return result.otherwise(bin_values[-1])


@dataclass(frozen=True)
class Bands:
    """Right-closed bins for a positive quantity, each with a label and a representative value.

    Null and zero indicate no activity and share a separate bin. Negative values map to null.
    """

    edges: Sequence[float]
    labels: Sequence[str]
    values: Sequence[float]

    def label(self, quantity: ColumnOrName) -> Column:
        return self._pick(quantity, ["0", *self.labels])

    def value(self, quantity: ColumnOrName) -> Column:
        return self._pick(quantity, [0.0, *map(float, self.values)])

    def _pick(self, quantity: ColumnOrName, bin_values: Sequence) -> Column:
        quantity = F.coalesce(quantity, F.lit(0))
        return F.when(
            quantity >= 0, map_intervals(quantity, [0, *self.edges], bin_values)
        )
