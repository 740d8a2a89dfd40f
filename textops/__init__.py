"""textops: Spark jobs for a text-classification and speech-transcript platform.

The package covers the data work around a call-centre scoring service:
validated raw, clean and train-ready text layers; reproducible splits;
TF-IDF features with model training, selection and evaluation; batch and
streaming scoring with keyword tagging; speech-corpus preparation and
word-error-rate analysis; and latency, drift and quality monitoring with
alerts.

Every operator is a function from DataFrames (or Columns) to DataFrames,
built on Spark SQL expressions, MLlib and Structured Streaming.
"""

__version__ = "0.1.0"

# Python functions that run on executors (mapInPandas, applyInPandasWithState)
# are shipped by value, so executors need no copy of this package on their
# Python path.
from pyspark import cloudpickle as _cloudpickle
import sys as _sys

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
