"""General-purpose DataFrame operators that handle skewed keys."""

from pyspark import cloudpickle

from pressbox.operators import numeric_tasks

cloudpickle.register_pickle_by_value(numeric_tasks)
