"""Compute a column's min, max and average, either directly or from mergeable partial aggregates."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StructField,
    StructType,
)

from slotwise.functions.fields import named


@dataclass(frozen=True)
class Measure:
    """Aggregate expressions for one column. Results are named ``min_<column>``, ``max_<column>``, ``average_<column>``.

    ``metrics`` aggregates rows directly. ``summary`` computes partial aggregates (count, sum, min and max), which
    ``merged_summary`` and ``merged_metrics`` combine without averaging averages.
    """

    column: str

    @classmethod
    def of(cls, schema: StructType, column: str) -> "Measure":
        """Create a measure for a column chosen at runtime, validating that it exists and is numeric."""
        if column not in schema.names:
            raise ValueError(
                f"unknown column {column!r}; the columns are {', '.join(schema.names)}"
            )
        if not isinstance(schema[column].dataType, NumericType):
            raise ValueError(
                f"column {column!r} is not numeric but {schema[column].dataType.simpleString()}"
            )
        return cls(column)

    def name(self, metric: str) -> str:
        """Return a metric's output column name, e.g. ``min_elevation``."""
        return f"{metric}_{self.column}"

    @property
    def metric_names(self) -> list[str]:
        """The output column names for min, max and average."""
        return [self.name(metric) for metric in ("min", "max", "average")]

    def metric_columns(self, data_type: DataType) -> StructType:
        """Return the output schema of ``metrics`` for the given input type."""
        return self._columns(min=data_type, max=data_type, average=DoubleType())

    def summary_columns(self, data_type: DataType) -> StructType:
        """Return the output schema of ``summary`` for the given input type."""
        return self._columns(
            count=LongType(), sum=DoubleType(), min=data_type, max=data_type
        )

    def metrics(self) -> list[Column]:
        """Return the min, max and average over rows, ignoring nulls."""
        value = named(self.column)
        return self._label(min=F.min(value), max=F.max(value), average=F.avg(value))

    def summary(self) -> list[Column]:
        """Return the partial aggregates: count, sum, min and max.

        As in Spark's ``avg``, the sum is a double, so it is exact up to 2**53 and avoids integer overflow.
        """
        value = named(self.column)
        return self._label(
            count=F.count(value),
            sum=F.sum(value.cast("double")),
            min=F.min(value),
            max=F.max(value),
        )

    def merged_count(self) -> Column:
        """Return the total value count across partial aggregates, without an alias."""
        return F.coalesce(F.sum(self._part("count")), F.lit(0))

    def merged_summary(self) -> list[Column]:
        """Merge partial aggregates into a single count, sum, min and max."""
        return (
            self._label(count=self.merged_count(), sum=F.sum(self._part("sum")))
            + self.merged_range()
        )

    def merged_range(self) -> list[Column]:
        """Return the min and max across partial aggregates."""
        return self._label(min=F.min(self._part("min")), max=F.max(self._part("max")))

    def merged_metrics(self) -> list[Column]:
        """Return the min, max and average across partial aggregates."""
        return self.merged_range() + self._label(average=self.merged_average())

    def merged_average(self) -> Column:
        """Return the overall average from partial sums and counts, without an alias."""
        return F.try_divide(F.sum(self._part("sum")), F.sum(self._part("count")))

    def _part(self, metric: str) -> Column:
        return named(self.name(metric))

    def _columns(self, **data_types: DataType) -> StructType:
        return StructType(
            [
                StructField(self.name(metric), data_type)
                for metric, data_type in data_types.items()
            ]
        )

    def _label(self, **aggregates: Column) -> list[Column]:
        return [
            aggregate.alias(self.name(metric))
            for metric, aggregate in aggregates.items()
        ]


ELEVATION = Measure("elevation")
