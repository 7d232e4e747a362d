"""matchlab: football analytics on Spark.

From a results-and-odds export, an on-pitch event feed and a fantasy-game API,
matchlab lands clean tables, builds shot-level and pre-match features, matches
player identities across providers, profiles and ranks the data, clusters
players into roles, and trains and evaluates expected-goals and match-outcome
models with time-ordered validation against the betting market.

Every step is a DataFrame transformation or a ``pyspark.ml`` fit, so the same
code serves one season on a laptop and many leagues on a cluster.
"""

__version__ = "0.1.0"
