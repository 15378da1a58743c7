"""benchlab: classification experiments on network-connection records, on Spark.

The library loads and cleans labelled connection captures, encodes them,
trains logistic regression and decision tree models over repeated keyed
splits, evaluates them, and turns the resulting long metrics table into
summaries, z-scores, distribution profiles and paired significance tests.
Text reports of earlier runs can be parsed back into the same metrics table.

Every step is a Spark DataFrame or Spark ML job; only model parameters and
small aggregates reach the Spark driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
