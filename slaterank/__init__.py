"""slaterank: counterfactual learning to rank from search logs, on Spark.

From an impression log (one row per listing shown on a results page) it
estimates position bias on randomized traffic, reweights clicks by inverse
propensity, builds leakage-safe item, user and price features, trains a
boosted-tree click model and compares orderings by NDCG and MRR. It also
builds candidate sets, relevance grades and top-k pages from one's own
searches and catalog. Everything is DataFrame, SQL and MLlib work.
"""

from . import operators
from .operators import *
from .operators import __all__ as _ops

__version__ = "0.1.0"
__all__ = list(_ops)
