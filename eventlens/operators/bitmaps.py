"""Distinct counts and membership tests on bitmaps stored as one row per block."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_BITS = 1 << 15
_BITS_PER_KEY = 12
_NUM_HASHES = 8


def bits_set(
    df: DataFrame, groups: Sequence[Column | str], bit_index: Column
) -> DataFrame:
    """Count the set bits in each 4 KiB bucket of a group's bitmap, returning ``*groups, piece, bits_set``.

    Buckets distribute one bitmap across the cluster; sum their counts for the group total. Supports streaming input.
    """
    # Spark's bitmap functions number their bits from 1.
    indexed = df.withColumn("_bit", bit_index + 1)
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position("_bit"))
    bucket = F.bitmap_bucket_number("_bit").alias("piece")
    return indexed.groupBy(*groups, bucket).agg(
        F.bitmap_count(bitmap).alias("bits_set")
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a blocked Bloom filter of the non-null keys, as rows of ``blocks, block, bits``.

    All bits of a key lie in one 4 KiB block, so a lookup is an ordinary join and the filter never has to
    fit on one machine. It uses 12 bits per key and has a false positive rate of about 1 in 300.
    """
    keys = df.select(key).dropna()
    n_blocks = (
        keys.agg(F.approx_count_distinct(key, 0.02)).first()[0]
        * _BITS_PER_KEY
        // _BLOCK_BITS
        + 1
    )
    # Repartition first to shuffle keys instead of partially aggregated bitmaps, which would be far larger.
    partitioned = (
        keys.distinct()
        .withColumn("block", _block_index(key, n_blocks))
        .repartition("block")
    )
    bits = partitioned.select("block", F.explode(_bit_positions(key)).alias("bit"))
    bitmaps = bits.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    return bitmaps.select(
        F.lit(n_blocks).cast("bigint").alias("blocks"), "block", "bits"
    )


def filter_definitely_absent(df: DataFrame, key: str, bloom: DataFrame) -> DataFrame:
    """Return the rows whose key is definitely not in ``bloom``.

    The filter must come from ``build_bloom_filter`` on keys of the same type.
    """

    def is_bit_unset(bit: Column) -> Column:
        byte = F.conv(
            F.hex(F.substring("bits", F.shiftright(bit, 3) + 1, 1)), 16, 10
        ).cast("int")
        return F.getbit(byte, bit % 8) == 0

    metadata = bloom.select("blocks").first()
    if metadata is None:
        return df
    joined = df.withColumn("block", _block_index(key, metadata.blocks)).join(
        bloom, "block", "left"
    )
    return joined.filter(
        F.col("bits").isNull() | F.exists(_bit_positions(key), is_bit_unset)
    ).select(*df.columns)


def _block_index(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_positions(key: str) -> Column:
    return F.array(
        *(
            F.pmod(F.xxhash64(key, F.lit(n)), F.lit(_BLOCK_BITS)).cast("int")
            for n in range(_NUM_HASHES)
        )
    )
