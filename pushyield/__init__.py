"""pushyield: push-ad yield analysis and traffic allocation on Apache Spark.

From daily revenue reported by paying networks and hourly delivery counts,
the library computes revenue per thousand deliveries (RPM) per market,
advertiser, user-age bucket and platform over a trailing window, fits each
advertiser's daily RPM trend, and recommends how to split traffic between
advertisers in every segment.  Everything is expressed as DataFrame
transformations so that Catalyst plans the work and executors run it.
"""

from pushyield.config import RunConfig

__all__ = ["RunConfig"]
