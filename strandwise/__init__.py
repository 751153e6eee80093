"""Cluster large sequence datasets by shingle content with Spark."""

import sys

from pyspark import cloudpickle
from strandwise.operators.assign import assign_clusters
from strandwise.operators.kmeans import kmeans
from strandwise.operators.vectorize import Vectorizer, featurize
from strandwise.plans.grids import FeatureSetting, TrialGrid, feature_grid
from strandwise.session import build_session
from strandwise.sources.exports import read_sequences
from strandwise.sources.saved_models import models_table

__version__ = "0.1.0"
__all__ = [
    "FeatureSetting",
    "TrialGrid",
    "Vectorizer",
    "assign_clusters",
    "build_session",
    "feature_grid",
    "featurize",
    "kmeans",
    "models_table",
    "read_sequences",
]

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
