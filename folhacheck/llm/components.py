"""Connected components of a table of links, by repeated regrouping around the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folhacheck.llm.shared import saved


def _round(links: DataFrame) -> DataFrame:
    """One large-star and one small-star step over links (u, v) with u > v."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    links = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        least.select("u", F.col("m").alias("v"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach: rows (node, component).

    ``links`` holds undirected links (u, v); a node linked to nobody else is
    not returned, and null ends are ignored. Every round writes its links to
    the shared folder, and the rounds end when the links stay the same; their
    number grows with the logarithm of the longest chain.
    """
    links = saved(links.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    mark = [F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))]
    before, now = None, links.agg(*mark).first()
    while now != before:
        links = saved(_round(links), "links")
        before, now = now, links.agg(*mark).first()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
