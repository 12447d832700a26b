"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.workspace import Workspace


def components(links: DataFrame, space: Workspace) -> DataFrame:
    """(id, component) for every id in the links (a, b); the component is its smallest id.

    Each round moves every vertex to the one of its neighbours and itself that comes first in a random
    order, and goes on with the links between what remains. Their number falls by a constant factor, for
    chains too, until none are left. The result is a table of the workspace.
    """
    links = space.write(links.select("a", "b").where("a <> b").distinct())
    found, number = None, 0
    while not links.isEmpty():
        number += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = F.min(F.struct(F.xxhash64("b", F.lit(number)), "b"))
        own = F.struct(F.xxhash64("a", F.lit(number)), F.col("a").alias("b"))
        step = both.groupBy("a").agg(near.alias("near")).select(F.col("a").alias("id"), F.least("near", own)["b"].alias("to"))
        step, last = space.write(step), found
        if found is None:
            found = step.select("id", F.col("to").alias("label"))
        else:
            found = found.join(step.select(F.col("id").alias("label"), "to"), "label", "left").select("id", F.coalesce("to", "label").alias("label"))
        found = space.write(found)
        ends = [step.select(F.col("id").alias(k), F.col("to").alias(f"{k}_to")) for k in ("a", "b")]
        moved = links.join(ends[0], "a").join(ends[1], "b").where("a_to <> b_to")
        left = space.write(moved.select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct())
        space.drop(links, step, *([] if last is None else [last]))
        links = left
    if found is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    named = space.write(found.join(found.groupBy("label").agg(F.min("id").alias("component")), "label").select("id", "component"))
    space.drop(found, links)
    return named
