"""Order-fulfilment analytics on Spark.

Turns order exports into picking lists, packing slips and page plans, reads
order numbers off picking-list documents, keeps a first-seen order registry,
and resolves barcode-scanner input into lookups and shipping requests. Every
operator is a function from DataFrames to a DataFrame; the jobs in
``packline.plans`` and ``packline.streaming`` wire them over tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

# Python tasks (pandas UDFs, grouped-map functions) carry this package's code
# with them, so executors need not have it installed.
try:
    from pyspark import cloudpickle as _cloudpickle
    import sys as _sys

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
