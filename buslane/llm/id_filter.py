"""Telling rows that a join may need from those it cannot need, before any of them is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of 64 bits in the filter, so at most a million small rows are sent to the tasks.
FILTER_WORDS = 1 << 20


def mark_wanted(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows with a boolean `_wanted`: false only where `key` is none of the ids (one column).

    This is a Bloom filter with one hash. The more ids there are, the more
    other rows are marked as well; the join that follows decides.
    """

    def word(column):
        return F.pmod(F.xxhash64(column.cast("bigint")), F.lit(FILTER_WORDS))

    def bit(column):
        return F.pmod(F.shiftrightunsigned(F.xxhash64(column.cast("bigint")), 32), F.lit(64)).cast("int")

    wanted = F.col(ids.columns[0])
    one = F.lit(1).cast("bigint")
    words = ids.where(wanted.isNotNull()).groupBy(word(wanted).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", one, bit(wanted))).alias("_bits"))
    found = F.call_function("shiftrightunsigned", F.col("_bits"), bit(F.col(key))).bitwiseAND(one) == 1
    return rows.withColumn("_word", word(F.col(key))).join(F.broadcast(words), "_word", "left").withColumn(
        "_wanted", F.coalesce(found, F.lit(False))).drop("_word", "_bits")
