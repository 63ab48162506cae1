"""lodestar: seeded k-means (Euclidean or Manhattan) over large vector tables on Spark.

The library reads points from tables or text files, assigns them to the
nearest centroid, updates centroids, runs fixed-length k-means with the full
per-iteration history, saves runs as text and resumes them.
"""

from .operators.model import Centroids, EUCLIDEAN, MANHATTAN, normalize_metric
from .operators.assign import assign, centroids_of, cost_of, distances, split_assignable
from .operators.aggregate import cost, lloyd_step, step, update_centroids
from .plans.fit import Run, compare_runs, fit, fit_many, resume
from .sinks.text import write_centroids, write_cost, write_run
from .sources.seeds import read_centroids
from .sources.text import read_points

__all__ = ["Centroids", "EUCLIDEAN", "MANHATTAN", "normalize_metric", "read_points", "read_centroids",
           "distances", "assign", "split_assignable", "centroids_of", "cost_of", "update_centroids", "cost",
           "lloyd_step", "step", "fit", "fit_many", "Run", "resume", "compare_runs", "write_centroids",
           "write_cost", "write_run"]
