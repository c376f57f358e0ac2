"""Find item pairs that co-occur in multiple baskets without enumerating every pair in each basket."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.operators.joins import lookup_join, salted_join
from clickweir.session import materialize, spread


def find_cooccurring_pairs(basket_items: DataFrame) -> DataFrame:
    """Return item pairs (``item_a`` < ``item_b``) that share at least two baskets, with the count in ``together``.

    ``basket_items`` holds distinct ``basket`` and ``item`` rows. Two items in two baskets form a 4-cycle in
    this bipartite graph, and each cycle is enumerated only from its highest-degree vertex (Chiba and Nishizeki,
    "Arboricity and subgraph listing algorithms", 1985). An item is therefore only joined to baskets whose
    size does not exceed the item's frequency, and a basket only through its lower-degree items. The cost of
    a single very large basket or very frequent item is linear in its degree, and the result is exact.
    """
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    item_counts = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("sales"))
        .filter(F.col("sales") > 1)
    )
    edges = materialize(
        lookup_join(
            lookup_join(basket_items, basket_sizes, ["basket"]), item_counts, ["item"]
        )
    )
    return (
        _item_anchored_cycles(edges)
        .unionByName(_basket_anchored_cycles(edges))
        .groupBy(
            F.least("item", "other").alias("item_a"),
            F.greatest("item", "other").alias("item_b"),
        )
        .agg(F.count_distinct("basket").alias("together"))
        .filter(F.col("together") > 1)
    )


def _item_anchored_cycles(edges: DataFrame) -> DataFrame:
    """Return the ``basket``, ``item``, ``other`` triples in which ``item`` has the highest degree."""
    other_items = edges.select("basket", F.struct("sales", "item").alias("rarer"))
    return (
        salted_join(
            edges.filter(F.col("sales") >= F.col("size")), other_items, ["basket"]
        )
        .filter(F.col("rarer") < F.struct("sales", "item"))
        .select("basket", "item", F.col("rarer.item").alias("other"))
    )


def _basket_anchored_cycles(edges: DataFrame) -> DataFrame:
    """Return the ``basket``, ``item``, ``other`` triples of cycles whose highest-degree vertex is a basket.

    Every pair of items shared by two baskets appears in the final result, so the length of each collected
    item list is bounded by roughly the square root of the result size.
    """
    other_baskets = edges.select("item", F.struct("size", "basket").alias("smaller"))
    shared_items = (
        salted_join(
            edges.filter(F.col("size") > F.col("sales")), other_baskets, ["item"]
        )
        .filter(F.col("smaller") < F.struct("size", "basket"))
        .groupBy("basket", F.col("smaller.basket").alias("other_basket"))
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .filter(F.size("items") > 1)
    )
    return (
        shared_items.select(
            F.explode(F.array("basket", "other_basket")).alias("basket"), "items"
        )
        .distinct()
        .select("basket", "items", F.posexplode("items").alias("earlier", "item"))
        .select("basket", "item", F.slice("items", 1, F.col("earlier")).alias("others"))
        .transform(spread, "basket", "item")
        .select("basket", "item", F.explode("others").alias("other"))
    )
