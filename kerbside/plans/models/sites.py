"""Select vehicle deployment sites with k-means clustering."""

from pyspark.sql import DataFrame

from kerbside.operators.clustering import k_means
from kerbside.operators.frames import create_local_dataframe
from kerbside.plans.exploration.ride_statistics import filter_plausible_distance
from kerbside.sources.scratch import materialise

_SITE_SCHEMA = (
    "site_no int, site_lat double, site_lng double, n_rides bigint, cost double"
)


def choose_sites(rides: DataFrame, n_sites: int) -> DataFrame:
    """Cluster the start locations of plausible rides and return each centroid with its ride count and `cost`.

    Cost is the sum of squared distances in degrees. Sites are numbered from south to north.
    """
    start_points = filter_plausible_distance(rides).selectExpr(
        "double(start_lat) AS x", "double(start_lng) AS y"
    )
    clusters = k_means(materialise(start_points), n_sites)
    sites = [
        {
            "site_no": site_no,
            "site_lat": site.x,
            "site_lng": site.y,
            "n_rides": site.size,
            "cost": site.cost,
        }
        for site_no, site in enumerate(clusters, start=1)
    ]
    return create_local_dataframe(rides.sparkSession, sites, _SITE_SCHEMA)
