"""pitchlake: a Bronze/Silver/Gold football data lake on Apache Spark.

The library lands match-database tables, nested match and event JSON and a
press CSV as Parquet, cleans and flattens them, computes league, team and
player statistics, links players to press mentions, counts press words and
clusters teams and players with MLlib. Every step is a DataFrame function, so
Catalyst plans and Spark executes the whole job on the cluster.
"""

__version__ = "0.1.0"
