"""Fixed-size data-skipping statistics that can rule out any day and key overlap between two datasets.

Keys, such as trip IDs or minutes, are bucketed by modulo, so nearby keys never collide.
The statistics are a single aggregate, which ``DataFrame.observe`` can collect during a write.
"""

import zlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

NUM_BUCKETS = 2**17 - 1
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"
"""Placeholder for a null day, matching the value used in partition directory names."""

_BITMAP_BITS = 32_768


class Footprint(NamedTuple):
    """A dataset's distinct days, row count, min and max key, and compressed bitmap of key buckets."""

    days: list[str]
    rows: int
    least: int | None
    greatest: int | None
    buckets: str

    @staticmethod
    def measure(
        df: DataFrame, day_col: str | None, key_expr: str | None
    ) -> tuple[DataFrame, Column]:
        """Return ``df`` with the SQL expression ``key_expr`` added as ``_key``, and the aggregate for :meth:`of_row`."""
        days_expr = f"transform(collect_set(struct({day_col})), own -> coalesce(string(own.{day_col}), '{NULL_DAY_PARTITION}'))"
        bucket_expr = f"pmod(_key, {NUM_BUCKETS})"
        bitmap_exprs = ", ".join(
            f"bitmap_construct_agg(if({bucket_expr} DIV {_BITMAP_BITS} = {part}, {bucket_expr} % {_BITMAP_BITS}, NULL))"
            for part in range(NUM_BUCKETS // _BITMAP_BITS + 1)
        )
        fields = (
            days_expr if day_col else "if(count(*) > 0, array(''), array())",
            "count(*), min(_key), max(_key)",
            f"concat({bitmap_exprs})" if key_expr else "X''",
        )
        aggregate = F.expr(f"struct({', '.join(fields)}) AS footprint")
        return df.selectExpr("*", f"bigint({key_expr or 'NULL'}) AS _key"), aggregate

    @classmethod
    def of_row(cls, row: Row) -> "Footprint":
        """Build a footprint from the result of the :meth:`measure` aggregate."""
        days, *stats, bitmap = row
        return cls(sorted(days), *stats, zlib.compress(bitmap).hex())

    @classmethod
    def of(cls, df: DataFrame, day_col: str, key_expr: str) -> "Footprint":
        """Eagerly compute the footprint of ``df``."""
        keyed, aggregate = cls.measure(df, day_col, key_expr)
        return cls.of_row(keyed.agg(aggregate).collect()[0].footprint)

    def meets(self, other: "Footprint") -> bool:
        """Return whether the two footprints may share a key. Null keys never match."""
        if (
            self.least is None
            or other.least is None
            or self.greatest < other.least
            or other.greatest < self.least
        ):
            return False
        self_bitmap, other_bitmap = (
            int.from_bytes(zlib.decompress(bytes.fromhex(fp.buckets)))
            for fp in (self, other)
        )
        return self_bitmap & other_bitmap != 0
