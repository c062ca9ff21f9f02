"""Transitive clustering of observations, used to validate first-match identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from lendlake.functions.sql import exprs
from lendlake.operators.components import connected_components
from lendlake.operators.joins import lookup_join
from lendlake.plans.identity.keys import match_keys, normalize
from lendlake.sources.folders import materialize
from lendlake.sources.lake import Lake


def identity_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group observations into connected components by match key to find missed and false matches.

    A component with multiple national IDs links different people. Each key is represented by its
    anchor, the lowest observation ID with that key, so a key shared by millions adds no edges:
    the graph only links anchors that co-occur in an observation.
    """
    observations = normalize(Lake(spark, input_dir).table("identity_observations"))
    keys = materialize(
        observations.filter("has_identifier").selectExpr(
            "observation_id", "emirates_id", f"explode_outer({match_keys()}) AS key"
        )
    )
    anchors = keys.groupBy("key").agg(expr("min(observation_id) AS anchor"))
    observation_anchors = materialize(
        lookup_join(keys, anchors, ["key"])
        .groupBy("observation_id", "emirates_id")
        .agg(
            *exprs(
                "min(coalesce(anchor, observation_id)) AS node",
                "collect_set(anchor) AS anchors",
            )
        )
    )
    components = connected_components(
        observation_anchors.selectExpr("node AS a", "explode(anchors) AS b")
    )
    members = materialize(
        lookup_join(observation_anchors, components, ["node"]).selectExpr(
            "observation_id", "emirates_id", "coalesce(component, node) AS component_id"
        )
    )
    component_stats = members.groupBy("component_id").agg(
        *exprs(
            "count(*) AS component_size", "count(DISTINCT emirates_id) AS national_ids"
        )
    )
    return lookup_join(members, component_stats, ["component_id"]).selectExpr(
        "observation_id", "component_id", "component_size", "national_ids"
    )
