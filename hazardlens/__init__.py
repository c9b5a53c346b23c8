"""hazardlens: Spark jobs for a regional disaster-monitoring dashboard.

The library turns a raw incident log, monthly weather-station readings and region
boundary features into the tables a disaster dashboard shows: cleaned event tables,
month and region cubes, roll-ups and rankings, choropleth totals, descriptive
statistics, correlation, ridge regression and exponential-smoothing forecasts with
risk tiers. Every operator takes and returns a Spark DataFrame, so the same code
runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
