"""Graph algorithms on the bipartite card-merchant transaction graph."""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import rules
from tillstream.functions.money import positive_usd, total
from tillstream.functions.text import all_non_empty
from tillstream.operators.payments import with_typed_columns
from tillstream.operators.skew import Lookup, find_hot_keys, salted_join
from tillstream.schema import CARD_KEY
from tillstream.sources.scratch import materialize

_ROUND_TRIPS_PER_PLAN = 3
# At Spark's default Arrow batch size, a task holds one million edges in memory at a time.
_BATCHES_PER_CHUNK = 100


def _build_card_merchant_edges(txns: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one edge per card-merchant pair, with its transaction count (`records`) and fraud count (`frauds`)."""
    pairs = txns.filter(all_non_empty(*CARD_KEY, "merchant_name")).groupBy(
        *CARD_KEY, "merchant_name"
    )
    return materialize(
        pairs.agg(
            F.count("*").alias("records"),
            F.count_if(rules.is_fraud()).alias("frauds"),
            *extra_aggs,
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (a, b) with its `component`, identified by a representative node.

    Each iteration contracts every node into its lowest-hash neighbour and drops the resulting self-loops.
    Reseeding the hash each time shrinks any graph by a constant factor on average, so even a long chain converges
    in O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges, components = materialize(edges), None
    for iteration in count():
        ranked = {
            endpoint: F.struct(
                F.xxhash64(F.lit(iteration), endpoint).alias("rank"),
                F.col(endpoint).alias("name"),
            )
            for endpoint in "ab"
        }
        star_edges = _contract_local_components(
            edges.withColumns(
                {f"rank_{endpoint}": ranked[endpoint]["rank"] for endpoint in "ab"}
            )
        )
        neighbours = star_edges.withColumn(
            "node", F.explode(F.array("a", "b"))
        ).groupBy("node")
        node_mapping = Lookup(
            neighbours.agg(F.min(F.least(*ranked.values()))["name"].alias("merged")),
            ["node"],
        )

        if components is None:
            components = node_mapping.table.toDF("member", "component")
        else:
            components = materialize(
                _relabel_nodes(components, "component", node_mapping)
            )
        cross_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", node_mapping), "b", node_mapping
        ).filter(F.col("a") != F.col("b"))
        edges = materialize(
            cross_edges.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            return components.select(F.col("member").alias("node"), "component")


def _relabel_nodes(df: DataFrame, column: str, node_mapping: Lookup) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmapped nodes unchanged."""
    joined = node_mapping.attach(df.withColumnRenamed(column, "node"), "left")
    return joined.withColumn(column, F.coalesce("merged", "node")).drop(
        "node", "merged"
    )


def _contract_local_components(edges: DataFrame) -> DataFrame:
    """Link each node directly to the lowest-ranked node of its component within each chunk of a partition.

    This acts as a map-side combine for each iteration: local paths collapse in one step, so fewer edges are
    shuffled.
    """

    def build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in map(pa.Table.from_batches, batched(batches, _BATCHES_PER_CHUNK)):
            endpoints = pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
            nodes = endpoints.take(
                np.concatenate([chunk["rank_a"], chunk["rank_b"]]).argsort()
            ).unique()
            a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            yield pa.record_batch({"a": nodes.take(root), "b": nodes})

    return edges.mapInArrow(build_star_edges, edges.select("a", "b").schema)


def fraud_rings(txns: DataFrame, suspect_percent: int = 5) -> DataFrame:
    """Return each card defrauded at a suspect merchant, with its ring: the connected component of such frauds.

    A merchant is suspect if at least `suspect_percent` percent of its transactions are fraudulent.
    """
    edges = _build_card_merchant_edges(
        with_typed_columns(txns, "amount_usd"),
        F.sum(F.when(rules.is_fraud(), positive_usd())).alias("fraud_usd"),
    )
    is_suspect = F.sum("frauds") * 100 >= F.sum("records") * suspect_percent
    suspect_merchants = (
        edges.groupBy("merchant_name")
        .agg(is_suspect.alias("suspect"))
        .filter("suspect")
    )
    fraud_edges = Lookup(suspect_merchants, ["merchant_name"]).attach(
        edges.filter(F.col("frauds") > 0)
    )

    # Link each card's merchants to the first one by name. This preserves connectivity without generating all pairs.
    cards = Lookup(
        fraud_edges.groupBy(CARD_KEY).agg(
            F.min("merchant_name").alias("node"), total("fraud_usd").alias("usd")
        ),
        CARD_KEY,
    )
    merchant_edges = (
        cards.attach(fraud_edges)
        .select(F.col("node").alias("a"), F.col("merchant_name").alias("b"))
        .distinct()
    )
    merchant_components = Lookup(
        connected_components(merchant_edges), ["node"], stored=True
    )

    card_components = merchant_components.attach(cards.table)
    rings = (
        card_components.drop("node")
        .unionByName(merchant_components.table, allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("node").alias("ring_id"),
            F.count("card").alias("ring_cards"),
            F.count("node").alias("ring_merchants"),
            total("usd").alias("ring_usd"),
        )
    )
    return (
        Lookup(rings, ["component"])
        .attach(card_components)
        .select(*CARD_KEY, *rings.drop("component").columns)
    )


def propagate_risk(
    txns: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score merchants with a fixed number of personalised PageRank steps, seeded from the defrauded cards.

    The graph is bipartite and merchants start with zero mass. Their final mass therefore depends on only one
    side of the graph at each step, so the other side is never computed.
    """
    if steps < 2 or steps % 2:
        raise ValueError("steps must be even and at least 2")
    edge_counts = _build_card_merchant_edges(txns)
    cards = _index_nodes(
        edge_counts,
        CARD_KEY,
        "card_no",
        "card_records",
        (F.sum("frauds") > 0).alias("defrauded"),
    )
    merchants = _index_nodes(edge_counts, ["merchant_name"], "merchant_no", "txn_count")
    edges = materialize(
        merchants.attach(cards.attach(edge_counts)).select(
            "card_no",
            "merchant_no",
            (F.col("records") / F.col("card_records")).alias("share_of_card"),
            (F.col("records") / F.col("txn_count")).alias("share_of_merchant"),
        )
    )
    send_to_merchants = _make_mass_sender(
        edges, "card_no", "merchant_no", F.col("share_of_card") * damping, cards.small
    )
    send_to_cards = _make_mass_sender(
        edges,
        "merchant_no",
        "card_no",
        F.col("share_of_merchant") * damping,
        merchants.small,
    )

    seeds = cards.table.filter("defrauded")
    restart = seeds.select(
        "card_no", F.lit((1 - damping) / max(seeds.count(), 1)).alias("mass")
    )
    risk = _aggregate_mass(send_to_merchants(restart))
    for round_trip in range(1, steps // 2):
        risk = _aggregate_mass(
            send_to_merchants(_aggregate_mass(send_to_cards(risk).union(restart)))
        )
        if round_trip % _ROUND_TRIPS_PER_PLAN == 0:
            risk = materialize(risk)

    mass = F.coalesce("mass", F.lit(0.0))
    return merchants.table.join(risk, "merchant_no", "left").select(
        "merchant_name",
        "txn_count",
        mass.alias("risk"),
        (mass / F.col("txn_count")).alias("risk_per_txn"),
    )


def _index_nodes(
    edges: DataFrame, keys: list[str], id_col: str, count_col: str, *extra_aggs: Column
) -> Lookup:
    """Build a lookup of one side's nodes with their record counts and numeric IDs, which avoid shuffling strings."""
    nodes = edges.groupBy(keys).agg(F.sum("records").alias(count_col), *extra_aggs)
    return Lookup(nodes.withColumn(id_col, F.monotonically_increasing_id()), keys)


def _make_mass_sender(
    edges: DataFrame,
    source_col: str,
    target_col: str,
    weight: Column,
    can_broadcast: bool,
):
    """Return a function that sends mass along the edges, broadcasting it only if all source nodes are known to fit."""
    hot_keys = None if can_broadcast else find_hot_keys(edges.select(source_col))

    def send_mass(mass: DataFrame) -> DataFrame:
        joined = (
            edges.join(F.broadcast(mass), source_col)
            if can_broadcast
            else salted_join(edges, mass, [source_col], hot_keys)
        )
        return joined.select(target_col, (F.col("mass") * weight).alias("mass"))

    return send_mass


def _aggregate_mass(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(contributions.drop("mass").columns).agg(
        F.sum("mass").alias("mass")
    )
