"""Pre-filter wide rows before joining them to an id list, so only candidate matches are shuffled.

The id list may grow with the corpus, so a fixed-size blocked Bloom filter is broadcast instead:
each id sets a few bits in one 64-bit word. There are no false negatives, and an exact join then
removes the few false positives. Overfilling the filter only raises the false positive rate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.runtime import MAX_BROADCAST_ROWS

BITS_PER_ID = 3


class IdFilter:
    """A blocked Bloom filter over an integer id column of a materialized DataFrame.

    The filter table has at most ``num_words`` rows of two longs each.
    """

    def __init__(
        self, ids_df: DataFrame, id_column: str, num_words: int = MAX_BROADCAST_ROWS
    ):
        self._column, self._words = id_column, num_words
        word_index, mask = self._place(ids_df)
        self._table = ids_df.groupBy(word_index.alias("word")).agg(
            F.bit_or(mask).alias("bits")
        )

    def maybe_listed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose id is in the list, plus any false positives, without a shuffle."""
        return self._probe(df, "semi")

    def surely_unlisted(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``maybe_listed`` excludes, without a shuffle."""
        return self._probe(df, "anti")

    def _place(self, df: DataFrame) -> tuple[Column, Column]:
        key = df[self._column].cast("long")
        one = F.lit(1).cast("long")
        bit_positions = (
            F.pmod(F.hash(key, F.lit(n)), F.lit(64)) for n in range(BITS_PER_ID)
        )
        bit_masks = (
            F.call_function("shiftleft", one, position) for position in bit_positions
        )
        mask = reduce(lambda acc, bit_mask: acc.bitwiseOR(bit_mask), bit_masks)
        return F.pmod(F.xxhash64(key), F.lit(self._words)), mask

    def _probe(self, df: DataFrame, join_type: str) -> DataFrame:
        (word_index, mask), bloom_df = self._place(df), F.broadcast(self._table)
        join_condition = (bloom_df["word"] == word_index) & (
            bloom_df["bits"].bitwiseAND(mask) == mask
        )
        return df.join(bloom_df, join_condition, join_type)
