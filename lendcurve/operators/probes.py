"""Batch lookups against a much larger stored table, at a cost proportional to the data touched.

A stored table is sorted by ``part``, a logical partition key for a payment day or a loan ID range.
A probe filters on its batch's partitions, so the scan skips all other row groups. Late payments
match few rows in old partitions, so each partition also gets a bitmap of the batch's keys to filter
stored rows before the shuffle. The total bitmap size is fixed, regardless of batch size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    log2,
    octet_length,
    pmod,
    sha2,
    shiftrightunsigned,
    signum,
    substring,
    unhex,
    unix_date,
    xxhash64,
)

from lendcurve.functions.dates import to_calendar_date
from lendcurve.schema import LEDGER_FIELDS

# Total number of 64-bit words across a probe's bitmaps. Only nonzero words are broadcast.
BITMAP_WORDS = 4_000_000
# Loan IDs are bucketed on a logarithmic scale, which needs no bounds and yields few partitions.
PARTS_PER_DOUBLING = 64

_NULL_DAY_PARTITION = -(2**31) + 1


def with_row_digest(rows: DataFrame) -> DataFrame:
    """Add the payment day as ``part`` and a ``digest`` of all ledger fields to parsed rows.

    The digest is SHA-256 truncated to 128 bits, so rows are compared by digest alone: across ten
    trillion rows, the probability of a collision is about one in ten trillion.
    """
    fields = [col(name).cast("string") for name in LEDGER_FIELDS]
    length_prefixed = (
        concat_ws(":", lit("|"), octet_length(field), field) for field in fields
    )
    digest = unhex(substring(sha2(concat(*length_prefixed), 256), 1, 32))
    return rows.withColumns({"part": _day_partition(), "digest": digest})


def _day_partition() -> Column:
    return coalesce(
        unix_date(to_calendar_date("payment_date")), lit(_NULL_DAY_PARTITION)
    )


def loan_partition() -> Column:
    """Return the ``part`` expression for tables keyed by ``asset_id``. It increases with the ID."""
    numeric_id = coalesce(col("asset_id").try_cast("double"), lit(0.0))
    return (signum(numeric_id) * PARTS_PER_DOUBLING * log2(1 + F.abs(numeric_id))).cast(
        "int"
    )


def in_digest_order(rows: DataFrame) -> DataFrame:
    """Sort `with_row_digest` output by partition and digest for writing."""
    return rows.orderBy("part", "digest")


def partition_by_day_with_digest(
    rows: DataFrame, position_column: str = "row_seq"
) -> DataFrame:
    """Range-partition and sort parsed rows by day for writing, then apply `with_row_digest`.

    Digests are added last because they do not compress, and a range shuffle would compute them an
    extra time to sample its bounds. ``position_column`` splits a skewed day across tasks.
    """
    partitioned = rows.repartitionByRange(_day_partition(), position_column)
    return with_row_digest(partitioned.sortWithinPartitions(_day_partition()))


def in_loan_order(rows: DataFrame) -> DataFrame:
    """Add `loan_partition` as ``part`` and sort by ``asset_id`` for writing."""
    return rows.withColumn("part", loan_partition()).orderBy("asset_id")


@dataclass(frozen=True)
class Probe:
    """The ``part`` and ``key`` columns of a cached or stored batch, and its distinct partitions."""

    wanted: DataFrame
    key: str
    parts: list[int]

    @classmethod
    def for_loans(cls, rows: DataFrame) -> Probe:
        """Build a probe for the loans in ``rows``."""
        batch = rows.withColumn("part", loan_partition())
        return cls(batch, "asset_id", batch.agg(collect_set("part")).first()[0])

    def candidates(self, stored: DataFrame) -> DataFrame:
        """Prefilter stored rows by the batch's keys, allowing false positives but no false negatives."""
        words_per_partition = max(BITMAP_WORDS // max(len(self.parts), 1), 1)
        key_hash = xxhash64(self.key)
        word_index = col("part").cast("long") * words_per_partition + pmod(
            key_hash, lit(words_per_partition)
        )
        bit_index = shiftrightunsigned(key_hash, 58).cast("int")
        mask = bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
        bitmaps = self.wanted.groupBy(word_index.alias("_word")).agg(
            mask.alias("_mask")
        )
        join_condition = (word_index == col("_word")) & (
            bit_get("_mask", bit_index) == 1
        )
        pruned = stored.filter(f"part IN ({', '.join(map(str, self.parts)) or 'NULL'})")
        return pruned.join(broadcast(bitmaps), join_condition, "left_semi")

    def matches(self, stored: DataFrame) -> DataFrame:
        """Return exactly the stored rows whose key is in the batch."""
        return self.candidates(stored).join(
            self.wanted.select(self.key), self.key, "left_semi"
        )
