"""Feature encoders, classifiers and hyperparameter tuning, built on MLlib."""

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this library installed.
for _module in ():
    cloudpickle.register_pickle_by_value(_module)
