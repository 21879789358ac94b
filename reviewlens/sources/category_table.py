"""The product category table, maintained by merging newly loaded category blocks.

Without a transactional table format, the table is a series of snapshots
``<table>/v=<n>/`` holding the merged blocks (keyed by source_file, line_no)
and the per-product rows. A merge:

1. replaces stored blocks that share a key with a new block and adds the rest;
2. recomputes only the products that the new blocks touch, keeping every
   other product row as it was;
3. writes both as the next snapshot; readers take the newest one.

Loading the same lines again, or in another order, yields the same table,
because blocks are keyed by their position in the dump and product rows are
derived from all stored blocks of the product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.sources.category_dump import LINE_KEY, product_categories
from reviewlens.sources.workspace import hadoop_path


def snapshot_versions(spark: SparkSession, table_dir: str, complete: bool = True) -> list[int]:
    """Snapshot numbers present under ``table_dir``; with ``complete``, only those of finished merges."""
    root, fs = hadoop_path(spark, table_dir)
    if not fs.exists(root):
        return []
    versions = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and (not complete or fs.exists(status.getPath().suffix("/products/_SUCCESS"))):
            versions.append(int(name[2:]))
    return sorted(versions)


def read_product_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest snapshot of the product table."""
    versions = snapshot_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no product table under {table_dir}")
    return spark.read.parquet(f"{table_dir.rstrip('/')}/v={versions[-1]}/products")


def merge_blocks(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored blocks with every key present in ``incoming`` replaced by the incoming block."""
    incoming = incoming.dropDuplicates(LINE_KEY)
    return stored.join(incoming.select(*LINE_KEY), LINE_KEY, "left_anti").unionByName(incoming)


def upsert_product_table(spark: SparkSession, blocks: DataFrame, table_dir: str) -> DataFrame:
    """Merge ``blocks`` into the table at ``table_dir`` and return the new product rows."""
    root = table_dir.rstrip("/")
    versions = snapshot_versions(spark, root)
    blocks = blocks.select("source_file", "line_no", "product_id", "categories")
    if versions:
        previous = f"{root}/v={versions[-1]}"
        stored_blocks = spark.read.parquet(f"{previous}/blocks")
        stored_products = spark.read.parquet(f"{previous}/products")
        all_blocks = merge_blocks(stored_blocks, blocks)
        replaced = stored_blocks.join(blocks.select(*LINE_KEY), LINE_KEY, "left_semi")
        touched = (
            blocks.select("product_id").unionByName(replaced.select("product_id"))
            .where(F.col("product_id").isNotNull())
            .distinct()
        )
        recomputed = product_categories(all_blocks.join(touched, "product_id", "left_semi"))
        products = stored_products.join(touched, "product_id", "left_anti").unionByName(recomputed)
    else:
        all_blocks = blocks.dropDuplicates(LINE_KEY)
        products = product_categories(all_blocks)
    # A merge that stopped half way leaves its number unused.
    target = f"{root}/v={max(snapshot_versions(spark, root, complete=False), default=0) + 1}"
    all_blocks.write.parquet(f"{target}/blocks")
    products.write.parquet(f"{target}/products")
    return spark.read.parquet(f"{target}/products")
