"""Size-bounded sharding using extendible hashing (Fagin et al., 1979).

A shard holds the rows whose key hashes start with its prefix. All rows start in one bucket, and only oversized
buckets are split on the next bit. A shard that stays within the limit keeps its id and rows as the corpus grows.

The directory is a tree of 8-bit pages, stored as one table per level. Pages are only created under buckets that
are still oversized, so the directory size is proportional to the number of shards regardless of their depth.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickweir.session import materialize

HASH_BITS = 56
PAGE_BITS = 8
SHARD_BYTES = 64 << 20


@dataclass(frozen=True)
class Directory:
    """Maps the hash of ``key`` to a shard.

    Each level has the columns ``slot`` (a hash prefix) and ``shard`` (null if the lookup continues on the next level).
    """

    key: str
    levels: list[DataFrame]

    @classmethod
    def build(
        cls, df: DataFrame, key: str, row_size: Column, max_bytes: int = SHARD_BYTES
    ) -> "Directory":
        """Split buckets until the total ``row_size`` of every shard is at most ``max_bytes``.

        ``key`` should be unique. Rows with equal keys, including null, cannot be split: a key that exceeds
        the limit on its own gets a dedicated shard flagged as ``oversized``. A null size counts as zero.
        Shards are never empty, so an empty input produces no shards.
        """
        if max_bytes < 1:
            raise ValueError("a shard must have room for at least one byte")
        sizes_df = df.select(
            _hash_key(key).alias("hash"),
            F.coalesce(row_size.cast("bigint"), F.lit(0)).alias("n_bytes"),
        )
        pending_df, levels = materialize(sizes_df), []
        for depth in range(PAGE_BITS, HASH_BITS + 1, PAGE_BITS):
            pending_df = pending_df.withColumn("slot", _hash_prefix(depth))
            levels.append(materialize(_split_buckets(pending_df, depth, max_bytes)))
            unresolved_df = levels[-1].filter(F.col("shard").isNull())
            if unresolved_df.isEmpty():
                break
            pending_df = pending_df.join(unresolved_df, "slot", "left_semi")
        return cls(key, levels)

    def shards(self) -> DataFrame:
        """Return each shard's ``shard_id``, ``prefix`` (a bit string), ``shard_rows``, ``shard_bytes`` and ``oversized``."""
        return (
            reduce(DataFrame.union, self.levels)
            .filter(F.col("shard").isNotNull())
            .select("shard.*")
            .distinct()
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add or replace the ``shard_id`` column. ``df`` must hold the rows the directory was built from."""
        payload_df = df.drop("shard_id")
        row_struct = F.struct(
            *(F.col(f"`{name.replace('`', '``')}`") for name in payload_df.columns)
        )
        assigned_df = df.select(
            row_struct.alias("row"),
            _hash_key(self.key).alias("hash"),
            F.lit(None).alias("shard_id"),
        )
        for level_number, level_df in enumerate(self.levels, 1):
            resolved_df = level_df.filter(F.col("shard").isNotNull()).select(
                "slot", F.col("shard.shard_id").alias("found")
            )
            assigned_df = assigned_df.join(
                resolved_df,
                _hash_prefix(level_number * PAGE_BITS) == F.col("slot"),
                "left",
            )
            assigned_df = assigned_df.select(
                "row", "hash", F.coalesce("shard_id", "found").alias("shard_id")
            )
        return assigned_df.select("row.*", "shard_id")


def write_shards(
    docs_df: DataFrame,
    path: str,
    max_bytes: int = SHARD_BYTES,
    key: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Write ``docs_df`` to the new folder ``path`` in shards of at most ``max_bytes`` of text and return the manifest.

    Each shard is one Parquet file under ``shard_id=<n>``, sorted by key hash for a deterministic shuffle. All
    rows are written, including duplicates; see ``Directory.build`` for how nulls and oversized texts are
    handled. The manifest is written last, under ``_manifest``.
    """
    directory = Directory.build(docs_df, key, F.octet_length(text_col), max_bytes)
    sharded_df = (
        directory.assign(docs_df)
        .repartition("shard_id")
        .sortWithinPartitions("shard_id", _hash_key(key))
    )
    sharded_df.write.partitionBy("shard_id").parquet(path)
    directory.shards().write.parquet(f"{path}/_manifest")
    return directory.shards()


def _hash_key(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)


def _hash_prefix(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth)


def _split_buckets(pending_df: DataFrame, depth: int, max_bytes: int) -> DataFrame:
    """Map each ``slot`` of ``depth`` bits to the ``shard`` of its shortest prefix that needs no further splitting."""
    aggregations = {
        "shard_rows": F.sum,
        "shard_bytes": F.sum,
        "lowest": F.min,
        "highest": F.max,
    }
    slots_df = pending_df.groupBy("slot").agg(
        F.count("*"), F.sum("n_bytes"), F.min("hash"), F.max("hash")
    )
    # A leading 1 bit encodes the prefix length in the id, so the children of shard n are 2n and 2n + 1.
    ancestors = F.array(
        *(
            F.shiftright(F.col("slot") + (1 << depth), bits)
            for bits in range(PAGE_BITS + 1)
        )
    )
    buckets_df = slots_df.toDF("slot", *aggregations).withColumn(
        "shard_id", F.explode(ancestors)
    )
    bucket_window = Window.partitionBy("shard_id")
    buckets_df = buckets_df.withColumns(
        {
            name: agg_fn(name).over(bucket_window)
            for name, agg_fn in aggregations.items()
        }
    )
    is_oversized = F.col("shard_bytes") > max_bytes
    prefix = F.substring(F.bin("shard_id"), 2, HASH_BITS).alias("prefix")
    shard = F.struct(
        "shard_id", prefix, "shard_rows", "shard_bytes", is_oversized.alias("oversized")
    )
    is_resolved = ~is_oversized | (F.col("lowest") == F.col("highest"))
    return buckets_df.groupBy("slot").agg(
        F.min(F.when(is_resolved, shard)).alias("shard")
    )
