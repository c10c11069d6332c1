"""Graph analytics with zones as nodes and trip routes as directed edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rainfare.operators import graph
from rainfare.operators.routes import count_trips_by_route, build_route_edges
from rainfare.sources.scratch import materialize


def compute_zone_pagerank(
    trips: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's departures, arrivals and PageRank, weighting routes by trip count."""
    scores = graph.pagerank(
        count_trips_by_route(trips).toDF("source", "target", "weight"),
        iterations,
        damping,
    )
    return scores.toDF("location_id", "departures", "arrivals", "score")


def compute_zone_travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest travel times between connected zones over `build_route_edges`, plus the direct time if any."""
    edges = materialize(
        build_route_edges(trips, min_trips).toDF("source", "target", "cost")
    )
    direct_times = edges.withColumnRenamed("cost", "direct_seconds")
    shortest_paths = graph.shortest_paths(edges).join(
        direct_times, ["source", "target"], "left"
    )
    return shortest_paths.toDF(
        "from_zone", "to_zone", "best_seconds", "legs", "direct_seconds"
    )


def find_zone_catchments(trips: DataFrame) -> DataFrame:
    """Group zones into catchments, the connected components formed by linking each zone to its top destination."""
    routes = count_trips_by_route(trips).filter("pu_location_id != do_location_id")
    # Add a zero-weight self-loop to each destination, selected only if the zone has no other outgoing edges.
    candidate_edges = routes.selectExpr(
        """stack(2, pu_location_id, do_location_id, nb_trips, do_location_id, do_location_id, 0L)
           AS (node, successor, trips)"""
    )
    successors = candidate_edges.groupBy("node").agg(
        expr("min_by(successor, struct(-trips, successor)) AS successor")
    )
    members = graph.label_successor_components(successors)
    catchments = members.groupBy("component").agg(
        F.min("node").alias("catchment_id"), count("*").alias("catchment_size")
    )
    return members.join(catchments, "component").selectExpr(
        "node AS location_id",
        "nullif(successor, node) AS main_destination",
        "catchment_id",
        "catchment_size",
    )
