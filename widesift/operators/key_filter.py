"""A fixed-size Bloom filter for pre-filtering wide rows when few of them need to be shuffled."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    collect_list,
    get,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from widesift.functions.columns import column, unique_column_name
from widesift.sources.workspace import checkpoint

# The filter is a table of at most this many 64-bit words, so it can always be broadcast. The false
# positive rate is about 3% at 16 million keys; adding more keys only raises that rate.
N_WORDS = 1 << 21
_BIT_FIELDS = (40, 46, 52, 58)
# An inline filter is sent to each stage as a scalar, so it is smaller: 1 MiB, or 3% at 1M keys.
_MAX_INLINE_WORDS = 1 << 17


class BloomFilter:
    """Tests key membership, including null. Allows false positives but no false negatives."""

    def __init__(self, keys_df: DataFrame, key: Column, words: int = N_WORDS):
        self._words = words
        word_index, mask = _word_index_and_mask(key, self._words)
        self._table = checkpoint(keys_df.groupBy(word_index).agg(bit_or(mask)))

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        flag_col = unique_column_name(df, "maybe")
        flagged_df = self.mark(df, key, flag_col)
        return flagged_df.filter(col(flag_col)).drop(flag_col), flagged_df.filter(
            ~col(flag_col)
        ).drop(flag_col)

    def mark(self, df: DataFrame, key: Column, flag_col: str) -> DataFrame:
        """Flag possible matches in ``flag_col``; ``key`` must have the type of the stored keys."""
        word_index, mask = _word_index_and_mask(key, self._words)
        index_col = unique_column_name(df, "word")
        bits_col = unique_column_name(df, "bits")
        words_df = broadcast(self._table.toDF(index_col, bits_col))
        is_candidate = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        joined_df = df.join(words_df, word_index == col(index_col), "left")
        return joined_df.withColumn(flag_col, is_candidate).drop(index_col, bits_col)


def might_contain(
    keys_df: DataFrame, build_key: Column, key: Column, words: int = _MAX_INLINE_WORDS
) -> Column:
    """Test whether ``key`` may be among the ``build_key`` values in ``keys_df``.

    Unlike ``BloomFilter.mark``, this returns a predicate, which avoids copying wide rows in a join.
    """
    zeros_df = keys_df.sparkSession.range(words).select(
        "id", lit(0).cast("long").alias("bits")
    )
    words_df = (
        zeros_df.union(keys_df.select(*_word_index_and_mask(build_key, words)))
        .groupBy("id")
        .agg(bit_or("bits"))
    )
    sorted_words = sort_array(collect_list(struct("id", "bits")))["bits"]
    bitset = checkpoint(
        words_df.toDF("id", "bits").agg(sorted_words.alias("words"))
    ).scalar()
    word_index, mask = _word_index_and_mask(key, words)
    return get(bitset, word_index.cast("int")).bitwiseAND(mask) == mask


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, join_key: str) -> DataFrame:
    """Anti-join on ``join_key``, shuffling only the rows that pass the Bloom filter."""
    candidates_df, unmatched_df = BloomFilter(keys_df, column(join_key)).split(
        df, column(join_key)
    )
    return unmatched_df.unionByName(candidates_df.join(keys_df, join_key, "left_anti"))


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def _word_index_and_mask(key: Column, words: int) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    masks = (
        bit_mask(shiftright(key_hash, offset).bitwiseAND(63)) for offset in _BIT_FIELDS
    )
    return pmod(key_hash, lit(words)), reduce(lambda a, b: a.bitwiseOR(b), masks)
