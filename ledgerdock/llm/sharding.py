"""A reproducible shuffle into shards: a Feistel permutation of the global row numbers.

The network works on the smallest near-square grid that holds all row numbers. A number that lands
in one of the grid's spare cells is sent through again until it is back in range. This is cycle
walking (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002). Shard and slot follow
from the row number by arithmetic, and the row number from them. Only built-in functions are used.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from ledgerdock.llm.columns import bind
from ledgerdock.llm.ordering import with_row_numbers


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed one-to-one map of the numbers from 0 to ``size`` - 1 onto themselves."""

    size: int
    seed: int
    rounds: int = 6

    def forward(self, number: Column) -> Column:
        return self._walk(number, self._round, range(self.rounds))

    def inverse(self, number: Column) -> Column:
        return self._walk(number, self._undo_round, range(self.rounds)[::-1])

    @property
    def _grid(self) -> tuple[int, int]:
        height = math.isqrt(self.size) + 1
        return height, max(1, -(-self.size // height))

    def _walk(self, number: Column, step: Callable, rounds: range) -> Column:
        def network(value: Column) -> Column:
            return aggregate(lit(list(rounds)), value, step)

        def again_if_outside(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(network(value))

        # A walk meets no spare cell twice, so this many further passes always end it.
        passes = array_repeat(lit(True), math.prod(self._grid) - self.size)
        return bind(
            network(number.cast("long")),
            lambda first: when(first < self.size, first).otherwise(
                aggregate(passes, first, again_if_outside)
            ),
        )

    def _round(self, value: Column, round_no: Column) -> Column:
        height, width = self._grid
        left = _integer_divide(value, width)
        right = value % width
        return right * height + pmod(left + self._mix(right, round_no), lit(height))

    def _undo_round(self, value: Column, round_no: Column) -> Column:
        height, width = self._grid
        right = _integer_divide(value, height)
        mixed = value % height
        return pmod(mixed - self._mix(right, round_no), lit(height)) * width + right

    def _mix(self, half: Column, round_no: Column) -> Column:
        return shiftrightunsigned(
            xxhash64(lit(self.seed).cast("long"), round_no, half), 2
        )


def assign_shards(
    frame: DataFrame, shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row, replacing columns of those names.

    Shards differ by one row at most, and the slots of each run from 0 without a gap. The same rows
    and seed always give the same places. ``key`` is an integer column; null keys are numbered
    first, ties by their content, and repeated rows get a place each. No rows give no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered, total = with_row_numbers(frame, key)
    place = FeistelPermutation(total, seed).forward(col("row_number"))
    added = {
        "row_number": col("row_number"),
        "shard": (col("place") % shards).cast("int"),
        "slot": _integer_divide(col("place"), shards),
    }
    kept = {
        name: col("row")[name] for name in frame.columns if name.lower() not in added
    }
    return numbered.withColumn("place", place).select(
        [column.alias(name) for name, column in (kept | added).items()]
    )


def row_number_at(
    shard: Column, slot: Column, shards: int, rows: int, seed: int = 0
) -> Column:
    """Which row ``assign_shards`` puts into a slot, computed without reading any data."""
    return FeistelPermutation(rows, seed).inverse(slot * shards + shard)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet folder per shard, whose files in name order hold its slots in order.

    A shard is divided among as many tasks as its size needs.
    """
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
