"""Connected components of a graph, and of brand spellings and brand codes.

The nodes of the brand graph are folded brand texts (trimmed, Unicode full case
folding) and brand codes; a listing links its text to its code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carflow.operators.quality import brand_norms
from carflow.session import new_work_dir


def _written(df: DataFrame) -> DataFrame:
    """``df``, computed once, from the shared work folder."""
    path = new_work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of the undirected graph ``src`` - ``dst``; a component is its smallest node.

    Nodes may be of any type that has an order.  Each round ties the
    neighbours of every node to the smallest among them, first those larger
    than the node and then the smaller ones.  Both keep components whole, and
    the rounds needed grow with the logarithm of the longest path, not with
    its length.  A null end makes no edge.  The rounds end when no edge changes, with each node tied to
    its component's smallest.  Each round's edges are written to the shared
    folder, which keeps lineage short.
    """
    pairs = edges.select("src", "dst").dropna().select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b"))
    pairs = pairs.filter("a != b").distinct()
    pairs = _written(pairs)
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        larger = (both.join(least, "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a")
        pairs = _written(smaller.filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                         .union(least.select("a", "m")).distinct())
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    ties = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (nodes.select("node", F.col("node").alias("component")).union(ties)
            .groupBy("node").agg(F.min("component").alias("component")))


def brand_identity_components(listings: DataFrame) -> DataFrame:
    """Per raw brand text: its component (smallest brandId), brandIds in it, and its rows."""
    norms = brand_norms(listings)
    per_pair = listings.groupBy("brand", "brandId").agg(F.count(F.lit(1)).alias("_n"))
    named = per_pair.join(norms, on="brand")
    # A code's node sorts by the code and a name's after every code, so a component is its smallest code.
    name = F.struct(F.lit(2**62).alias("rank"), F.col("norm").alias("name"))
    code = F.struct(F.col("brandId").cast("bigint").alias("rank"), F.lit("").alias("name"))
    labels = connected_components(named.select(name.alias("src"), code.alias("dst")).distinct()).select(
        "node.rank", "node.name", F.col("component.rank").cast("int").alias("component"))
    name_label = labels.filter(F.col("rank") == 2**62).select(F.col("name").alias("norm"), "component")
    code_label = labels.filter(F.col("rank") < 2**62).groupBy("component").agg(F.count(F.lit(1)).alias("n_brand_ids"))
    per_brand = per_pair.groupBy("brand").agg(F.sum("_n").cast("bigint").alias("n_listings"))
    return (per_brand.join(norms, on="brand").join(name_label, on="norm")
            .join(code_label, on="component")
            .select("brand", "component", "n_brand_ids", "n_listings"))
