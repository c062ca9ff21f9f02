"""Credit-decision data jobs on Spark: feeds, identity, policy, evidence, quality and provisions.

Every job is a function ``job(spark, input_dir, ...)`` that returns a DataFrame;
:mod:`lendlake.jobs` lists them all.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that run inside tasks by value, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
