"""itemweave: frequent-itemset (market-basket) analysis as Spark DataFrame jobs.

Every operator is a function from DataFrames to DataFrames.  Baskets, item
occurrences, vertical indexes and itemsets are ordinary Spark tables, so the
whole pipeline runs inside Catalyst and Tungsten and scales with the cluster.

Table shapes used throughout (``T`` is the item type):

* baskets      ``tid long, items array<T>``
* occurrences  ``tid long, item T``
* candidates   ``items array<T>``
* itemsets     ``items array<T>, freq long``
* vertical     ``items array<T>, tids array<long>, freq long``
* mixed        vertical plus ``kind string`` (``tidset`` or ``diffset``)
* weighted     ``ranks array<int>, weight long``
"""

from itemweave.functions.threshold import Threshold, min_count_for

__all__ = ["Threshold", "min_count_for"]
