"""fieldlens: Spark-native cleaning, modelling and dashboard tables.

The package turns raw flight CSV records, hourly page-view logs, a
country-by-day indicator export, map features, county census shares and
a waiting-time sample into the tables behind models, reports and maps.
Every function takes and returns DataFrames (or takes a SparkSession and
a folder of tables) and leaves the physical plan to Catalyst.
"""

__version__ = "0.1.0"
