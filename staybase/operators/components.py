"""Connected components of the guest-listing booking graph.

Nodes are guests and listings (separate kinds even when their ids are equal);
every booking with a guest is an edge. A component is labelled with the
smallest listing id in it; every component holds a listing, since nodes only
come from edges.

Each listing starts as its own label. In a round, a listing finds the smallest
label among the listings it shares a guest with. It takes that label, and so does
the listing that its old label names, which merges whole groups at once. Then
every label is replaced by the label of the listing it names, which halves long
paths. So the number of rounds grows with the logarithm of a chain's length.

Labels only decrease and always name a listing of the same component, so the
rounds stop, when no label changes, at the smallest listing. Each round is
checkpointed to the session's checkpoint folder: the plan never grows with the
number of rounds, and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staybase.functions.joins import spread_join
from staybase.sources.tables import Tables, work_root


def booking_edges(t: Tables) -> DataFrame:
    """Distinct (guest_id, listing_id) edges of bookings with a guest."""
    return t["booking"].where(F.col("guest_id").isNotNull()).select("guest_id", "listing_id").distinct()


def guest_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """For each guest, the smallest label among the listings it booked."""
    return edges.join(labels, "listing_id").groupBy("guest_id").agg(F.min("label").alias("label"))


def next_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """The labels (listing_id, label) of all listings after one more round."""
    guests = guest_labels(edges, labels).checkpoint()
    near = edges.join(guests, "guest_id").groupBy("listing_id").agg(F.min("label").alias("near"))
    offers = F.array(
        F.struct("listing_id", F.least("label", "near").alias("label")),
        F.struct(F.col("label").alias("listing_id"), F.col("near").alias("label")),
    )
    merged = (
        labels.join(near, "listing_id")
        .select(F.inline(offers))
        .groupBy("listing_id")
        .agg(F.min("label").alias("label"))
        .checkpoint()
    )
    # few labels are left after some rounds, and most of the listings may share one of them
    named = merged.select("label").distinct()
    target = merged.select(F.col("listing_id").alias("label"), F.col("label").alias("further"))
    moved = target.where(F.col("label") != F.col("further")).join(named, "label", "left_semi")
    return (
        spread_join(merged, moved, ["label"], ["listing_id"], "left")
        .select("listing_id", F.coalesce("further", "label").alias("label"))
        .checkpoint()
    )


def guest_listing_components(t: Tables) -> DataFrame:
    """(node_kind, node_id, component_id) for every guest and listing in the booking graph."""
    work_root(t["booking"].sparkSession)  # checkpoints go to the shared folder
    edges = booking_edges(t).checkpoint()
    labels = edges.select("listing_id").distinct().withColumn("label", F.col("listing_id"))
    changed = True
    while changed:
        old, labels = labels.withColumnRenamed("label", "old"), next_labels(edges, labels)
        changed = not labels.join(old, "listing_id").where(F.col("label") != F.col("old")).isEmpty()
    listings = labels.select(F.lit("listing").alias("node_kind"), F.col("listing_id").alias("node_id"), "label")
    guests = guest_labels(edges, labels).select(F.lit("guest"), "guest_id", "label")
    return listings.union(guests).withColumnRenamed("label", "component_id")
