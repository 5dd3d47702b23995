"""Text formats for reporting itemsets and tid lists.

Itemset styles, shown for {a, c} with support 3:

* ``bracket``  ``[a,c], 3``
* ``list``     ``['a', 'c'] : 3``
* ``labelled`` ``item: ac count: 3``
* ``dotted``   ``(a.c:3)``

Tid-list styles, shown for {a, c} in transactions 1, 2 and 5:

* ``set``      ``ac:{1, 2, 5}``
* ``index``    ``a [1, 2, 5]``
* ``paren``    ``(ac:List(1, 2, 5))``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ITEMSET_STYLES = ("bracket", "list", "labelled", "dotted")
TIDSET_STYLES = ("set", "index", "paren")


def _as_text(items: Column) -> Column:
    return F.transform(items, lambda x: x.cast("string"))


def itemset_line(items: Column, freq: Column, style: str = "bracket", sep: str | None = None) -> Column:
    """One report line for an itemset and its support."""
    txt = _as_text(items)
    count = freq.cast("string")
    if style == "bracket":
        return F.concat(F.lit("["), F.array_join(txt, "," if sep is None else sep), F.lit("], "), count)
    if style == "list":
        quoted = F.transform(txt, lambda x: F.concat(F.lit("'"), x, F.lit("'")))
        return F.concat(F.lit("["), F.array_join(quoted, ", " if sep is None else sep), F.lit("] : "), count)
    if style == "labelled":
        return F.concat(F.lit("item: "), F.array_join(txt, "" if sep is None else sep), F.lit(" count: "), count)
    if style == "dotted":
        return F.concat(F.lit("("), F.array_join(txt, "." if sep is None else sep), F.lit(":"), count, F.lit(")"))
    raise ValueError(f"unknown itemset style {style!r}; use one of {ITEMSET_STYLES}")


def tidset_line(items: Column, tids: Column, style: str = "set", sep: str | None = None) -> Column:
    """One report line for an itemset and its sorted transaction ids."""
    txt = _as_text(items)
    ids = F.array_join(F.transform(F.array_sort(tids), lambda t: t.cast("string")), ", ")
    if style == "set":
        return F.concat(F.array_join(txt, "" if sep is None else sep), F.lit(":{"), ids, F.lit("}"))
    if style == "index":
        return F.concat(F.array_join(txt, "" if sep is None else sep), F.lit(" ["), ids, F.lit("]"))
    if style == "paren":
        return F.concat(F.lit("("), F.array_join(txt, "" if sep is None else sep), F.lit(":List("), ids, F.lit("))"))
    raise ValueError(f"unknown tidset style {style!r}; use one of {TIDSET_STYLES}")
