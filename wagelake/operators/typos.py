"""Fuzzy matching for strings that differ by a single typo."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_typo_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Explode each row with a ``typo_key`` for the string and for each single-character deletion.

    Strings that differ by one insertion, deletion, substitution or adjacent transposition share a
    blocking key, so candidate matches can be found by grouping instead of pairwise comparison.

    A key is the XOR of the hashes of all (character, position) pairs (Zobrist, 1970). Moving the
    deletion to the next character changes two of those terms, so one prefix XOR yields all keys
    of a string. This avoids quadratic cost on titles with thousands of characters.
    """
    chars, keys = F.col("_letters"), F.col("_keys")

    def hash_char(char: Column, index: Column) -> Column:
        return F.when(char.isNull(), F.lit(0).cast("long")).otherwise(
            F.xxhash64(char, index)
        )

    def compute_delta(char: Column, index: Column) -> Column:
        return hash_char(char, index).bitwiseXOR(
            hash_char(F.get(chars, index + 1), index)
        )

    def prefix_xor_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, index: value.bitwiseXOR(
                F.zeroifnull(F.get(acc, index - stride))
            ),
        )

    shifted_hashes = F.transform(
        chars, lambda _, index: hash_char(F.get(chars, index + 1), index)
    )
    first_deletion_key = F.aggregate(
        shifted_hashes, F.lit(0).cast("long"), lambda acc, value: acc.bitwiseXOR(value)
    )
    deltas = F.concat(F.array(first_deletion_key), F.transform(chars, compute_delta))
    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(keys))).cast("int"))
    chars_df = df.withColumn(
        "_letters", F.array_remove(F.split(text_col, ""), "")
    ).withColumn("_keys", deltas)
    return chars_df.withColumn(
        "typo_key", F.explode(F.aggregate(exponents, keys, prefix_xor_step))
    ).drop("_letters", "_keys")


def within_one_typo(left: Column, right: Column) -> Column:
    """Return whether the strings are within Levenshtein distance 1, or are anagrams at distance 2."""
    distance = F.levenshtein(left, right, 2)
    is_anagram = F.sort_array(F.split(left, "")) == F.sort_array(F.split(right, ""))
    return distance.isin(0, 1) | ((distance == 2) & is_anagram)
