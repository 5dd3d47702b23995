"""Independent SQL statements of what the reports return, for checking them.

Each constant is DuckDB SQL over the stored tables registered as views under
their table names.  The itemset statements share no logic with the Spark
miners: they extend each transaction's frequent k-itemsets by one of its
later frequent items and count, level by level (see :func:`levelwise_sql`).
"""

from __future__ import annotations

# White space is space, tab, LF, CR, VT and FF; items are the runs of anything else.
TOKENS = r"regexp_extract_all({col}, '[^ \t\n\r\v\f]+')"
# A valid tid: optional sign and ASCII digits, within signed 64 bits.
VALID_TID = r"(len({t}) > 0 AND regexp_full_match({t}[1], '[+-]?[0-9]+') AND TRY_CAST({t}[1] AS BIGINT) IS NOT NULL)"


def _tokens(col: str) -> str:
    return TOKENS.format(col=col)


BARE_BASKETS = f"""bare AS (
  SELECT line_id AS tid, list_sort(list_distinct({_tokens('value')})) AS items FROM basket_text)"""

NUMBERED_BARE_BASKETS = f"""bare AS (
  SELECT row_number() OVER (ORDER BY line_id) AS tid,
         list_sort(list_distinct({_tokens('value')})) AS items FROM basket_text)"""

TID_BASKETS = f"""tl AS (SELECT line_id, value, {_tokens('value')} AS t FROM tid_lines),
valid AS (SELECT line_id, value, TRY_CAST(t[1] AS BIGINT) AS tid, t[2:] AS rest FROM tl
          WHERE {VALID_TID.format(t='t')}),
tidb AS (SELECT tid, list_sort(list_distinct(flatten(list(rest)))) AS items FROM valid GROUP BY tid)"""

PURCHASE_BASKETS = """purch AS (
  SELECT tid, coalesce(list_sort(list_distinct(list(item))), []) AS items FROM basket_items GROUP BY tid)"""

ARRAY_BASKETS = """arr AS (
  SELECT tid, list_sort(list_distinct(flatten(list(coalesce(items, []))))) AS items
  FROM basket_arrays GROUP BY tid)"""

MATRIX_BASKETS = f"""mt AS (SELECT line_id, {_tokens('value')} AS t FROM matrix_rows),
mat AS (SELECT row_number() OVER (ORDER BY line_id) AS tid,
        CAST(list_filter(range(1, least(len(t), 64) + 1),
             lambda i: regexp_full_match(t[i], '[+-]?0*[1-9][0-9]*')) AS INTEGER[]) AS items FROM mt)"""


def _order_baskets(column: str) -> str:
    return f"""ob AS (
  SELECT l_orderkey AS tid, coalesce(list_sort(list_distinct(list(p.{column}))), []) AS items
  FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey GROUP BY l_orderkey)"""


def levelwise_sql(baskets_cte: str, source: str, threshold: str, max_k: int = 12, with_tids: bool = False) -> str:
    """All frequent itemsets (items, freq) of ``source``, up to ``max_k`` items.

    ``threshold`` is the SQL of the absolute count over ``n`` (the number of
    transactions).  Level k+1 extends each transaction's frequent k-itemsets
    by a later frequent item of the same transaction.  ``with_tids`` adds
    each itemset's sorted tids.
    """
    tids = ", list_sort(list(tid)) AS tids" if with_tids else ""
    parts = [
        f"WITH {baskets_cte},",
        f"n AS (SELECT count(*) AS n FROM {source}),",
        f"th AS (SELECT greatest(1, CAST({threshold} AS BIGINT)) AS m FROM n),",
        f"occ AS (SELECT tid, unnest(items) AS item FROM {source}),",
        f"f1 AS (SELECT item, count(*) AS freq{tids} FROM occ GROUP BY item HAVING count(*) >= (SELECT m FROM th)),",
        "focc AS (SELECT tid, item FROM occ SEMI JOIN f1 USING (item)),",
        "o1 AS (SELECT tid, [item] AS items FROM focc),",
        f"l1 AS (SELECT [item] AS items, freq{', tids' if with_tids else ''} FROM f1)",
    ]
    for k in range(2, max_k + 1):
        parts[-1] += ","
        parts.append(
            f"c{k} AS (SELECT o.tid, list_append(o.items, f.item) AS items FROM o{k-1} o "
            f"JOIN focc f ON f.tid = o.tid AND f.item > o.items[-1]),"
        )
        parts.append(
            f"l{k} AS (SELECT items, count(*) AS freq{tids} FROM c{k} GROUP BY items HAVING count(*) >= (SELECT m FROM th)),"
        )
        parts.append(f"o{k} AS (SELECT tid, items FROM c{k} SEMI JOIN l{k} USING (items))")
    cols = "items, freq, tids" if with_tids else "items, freq"
    union = " UNION ALL ".join(f"SELECT {cols} FROM l{k}" for k in range(1, max_k + 1))
    out = "items, CAST(freq AS BIGINT) AS freq" + (", tids" if with_tids else "")
    return "\n".join(parts) + f"\nSELECT {out} FROM ({union})"


def sweep_sql(baskets_cte: str, source: str, supports: list[str]) -> str:
    """Per support level: the share, N, the absolute count, the number of itemsets and the longest."""
    parts = []
    for share in supports:
        mined = levelwise_sql(baskets_cte, source, f"ceil(n * {share})", max_k=16)
        parts.append(
            f"SELECT {share} AS share, count(*) AS n_itemsets, "
            f"CAST(coalesce(max(len(items)), 0) AS INTEGER) AS max_length FROM ({mined})"
        )
    sizes = " UNION ALL ".join(parts)
    return f"""WITH {baskets_cte}, per AS ({sizes})
SELECT CAST(share AS DOUBLE) AS min_support, (SELECT count(*) FROM {source}) AS n_transactions,
       greatest(1, CAST(ceil((SELECT count(*) FROM {source}) * share) AS BIGINT)) AS min_count,
       n_itemsets, max_length FROM per"""


def grouped_levelwise_sql(baskets_cte: str, source: str, share: str, max_k: int = 12) -> str:
    """As :func:`levelwise_sql`, per group ``grp`` of ``source`` with threshold ``ceil(share * N_g)``."""
    parts = [
        f"WITH {baskets_cte},",
        f"th AS (SELECT grp, greatest(1, CAST(ceil(count(*) * {share}) AS BIGINT)) AS m FROM {source} GROUP BY grp),",
        f"occ AS (SELECT grp, tid, unnest(items) AS item FROM {source}),",
        "f1 AS (SELECT grp, item, count(*) AS freq FROM occ JOIN th USING (grp) GROUP BY grp, item, m HAVING count(*) >= m),",
        "focc AS (SELECT grp, tid, item FROM occ SEMI JOIN f1 USING (grp, item)),",
        "o1 AS (SELECT grp, tid, [item] AS items FROM focc),",
        "l1 AS (SELECT grp, [item] AS items, freq FROM f1)",
    ]
    for k in range(2, max_k + 1):
        parts[-1] += ","
        parts.append(
            f"c{k} AS (SELECT o.grp, o.tid, list_append(o.items, f.item) AS items FROM o{k-1} o "
            f"JOIN focc f ON f.tid = o.tid AND f.grp = o.grp AND f.item > o.items[-1]),"
        )
        parts.append(
            f"l{k} AS (SELECT grp, items, count(*) AS freq FROM c{k} JOIN th USING (grp) "
            f"GROUP BY grp, items, m HAVING count(*) >= m),"
        )
        parts.append(f"o{k} AS (SELECT grp, tid, items FROM c{k} SEMI JOIN l{k} USING (grp, items))")
    union = " UNION ALL ".join(f"SELECT grp, items, freq FROM l{k}" for k in range(1, max_k + 1))
    return "\n".join(parts) + f"\nSELECT grp, items, CAST(freq AS BIGINT) AS freq FROM ({union})"


# ---------------------------------------------------------------- cleaning and readers

NORMALIZED_ARRAY_BASKETS_SQL = f"WITH {ARRAY_BASKETS} SELECT tid, items FROM arr"

PURCHASE_BASKETS_SQL = f"WITH {PURCHASE_BASKETS} SELECT tid, items FROM purch"

REPEATED_ARRAY_ITEMS_SQL = """
WITH rows AS (SELECT tid, list_filter(items, lambda x: x IS NOT NULL) AS items, row_number() OVER () AS r
              FROM basket_arrays),
per AS (SELECT tid, r, unnest(items) AS item FROM rows),
cnt AS (SELECT tid, r, item, count(*) AS n FROM per GROUP BY tid, r, item)
SELECT tid, item, CAST(max(n) AS BIGINT) AS n FROM cnt WHERE n > 1 GROUP BY tid, item"""

ARRAY_OCCURRENCES_SQL = """
SELECT DISTINCT tid, item FROM (SELECT tid, unnest(items) AS item FROM basket_arrays) WHERE item IS NOT NULL"""

PURCHASE_QUALITY_SQL = r"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE item IS NULL) AS n_null_item,
       count(*) FILTER (WHERE event_time IS NULL) AS n_null_time,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT tid, item, event_time FROM basket_items)) AS n_repeat_rows,
       count(DISTINCT tid) AS n_tids,
       count(DISTINCT item) AS n_items,
       count(*) FILTER (WHERE regexp_matches(item, '^[ \t\n\r\v\f]|[ \t\n\r\v\f]$')) AS n_padded,
       count(*) FILTER (WHERE starts_with(item, 'sku-')) AS n_lower,
       (SELECT count(*) FROM (SELECT tid FROM basket_items GROUP BY tid HAVING count(DISTINCT event_time) >= 2))
         AS n_time_conflicts
FROM basket_items"""

PURCHASE_SIZE_HISTOGRAM_SQL = f"""WITH {PURCHASE_BASKETS}
SELECT CAST(len(items) AS INTEGER) AS size, count(*) AS n_transactions FROM purch GROUP BY 1"""

TID_LINE_ITEMS_SQL = f"WITH {TID_BASKETS} SELECT DISTINCT unnest(items) AS item FROM tidb"

BARE_BASKET_ITEMS_SQL = f"WITH {BARE_BASKETS} SELECT items FROM bare"

NUMBERED_BARE_BASKETS_SQL = f"WITH {NUMBERED_BARE_BASKETS} SELECT tid, items FROM bare"

TID_BASKETS_SQL = f"WITH {TID_BASKETS} SELECT tid, items FROM tidb"

BAD_TID_LINES_SQL = f"""WITH tl AS (SELECT line_id, value, {_tokens('value')} AS t FROM tid_lines)
SELECT line_id, value, CASE WHEN len(t) = 0 THEN 'blank' ELSE 'bad_tid' END AS reason
FROM tl WHERE NOT {VALID_TID.format(t='t')}"""

MATRIX_BASKETS_SQL = f"WITH {MATRIX_BASKETS} SELECT tid, items FROM mat"

PADDED_MATRIX_LINES_SQL = f"""WITH {MATRIX_BASKETS}
SELECT tid, array_to_string(list_concat(CAST(items AS VARCHAR[]),
       CAST(list_transform(range(64 - len(items)), lambda x: 0) AS VARCHAR[])), ' ') AS value FROM mat"""

TID_LINES_QUALITY_SQL = f"""WITH tl AS (SELECT line_id, value, {_tokens('value')} AS t FROM tid_lines),
marked AS (SELECT value, t, len(t) = 0 AS blank, {VALID_TID.format(t='t')} AS ok FROM tl),
valid AS (SELECT value, TRY_CAST(t[1] AS BIGINT) AS tid, t[2:] AS rest FROM marked WHERE ok),
per_tid AS (SELECT tid, count(*) AS lines, max(len(rest)) AS most FROM valid GROUP BY tid)
SELECT (SELECT count(*) FROM marked) AS n_lines,
       (SELECT count(*) FROM marked WHERE blank) AS n_blank,
       (SELECT count(*) FROM marked WHERE NOT blank AND NOT ok) AS n_bad_tid,
       (SELECT count(*) FROM valid) AS n_valid,
       (SELECT count(*) FROM per_tid) AS n_tids,
       (SELECT count(*) FROM per_tid WHERE lines >= 2) AS n_split_tids,
       (SELECT count(*) FROM valid) - (SELECT count(DISTINCT value) FROM valid) AS n_repeated_lines,
       (SELECT count(*) FROM valid WHERE len(rest) != len(list_distinct(rest))) AS n_repeated_item_lines,
       (SELECT count(*) FROM per_tid WHERE most = 0) AS n_empty"""

# ---------------------------------------------------------------- support

FREQUENT_PURCHASE_ITEMS_SQL = f"""WITH {PURCHASE_BASKETS},
n AS (SELECT count(*) AS n FROM purch),
occ AS (SELECT unnest(items) AS item FROM purch)
SELECT item, count(*) AS freq FROM occ GROUP BY item
HAVING count(*) >= (SELECT greatest(1, CAST(ceil(n * 0.01) AS BIGINT)) FROM n)"""

_BARE_RANKS = f"""WITH {BARE_BASKETS},
n AS (SELECT count(*) AS n FROM bare),
occ AS (SELECT tid, unnest(items) AS item FROM bare),
f1 AS (SELECT item, count(*) AS freq FROM occ GROUP BY item
       HAVING count(*) >= (SELECT greatest(1, CAST(ceil(n * 0.01) AS BIGINT)) FROM n)),
ranked AS (SELECT item, freq, CAST(row_number() OVER (ORDER BY freq DESC, item) - 1 AS INTEGER) AS rank FROM f1)"""

RANKED_BARE_ITEMS_SQL = _BARE_RANKS + "\nSELECT item, freq, rank FROM ranked"

RANK_ENCODED_BARE_BASKETS_SQL = (
    _BARE_RANKS.replace(BARE_BASKETS, NUMBERED_BARE_BASKETS)
    + """,
enc AS (SELECT o.tid, list_sort(list(r.rank)) AS ranks FROM occ o JOIN ranked r USING (item) GROUP BY o.tid)
SELECT b.tid, coalesce(e.ranks, CAST([] AS INTEGER[])) AS ranks FROM bare b LEFT JOIN enc e USING (tid)"""
)

_WEIGHTED = (
    _BARE_RANKS
    + """,
enc AS (SELECT o.tid, list_sort(list(r.rank)) AS ranks FROM occ o JOIN ranked r USING (item) GROUP BY o.tid),
all_enc AS (SELECT coalesce(e.ranks, CAST([] AS INTEGER[])) AS ranks FROM bare b LEFT JOIN enc e USING (tid)),
weighted AS (SELECT ranks, count(*) AS weight FROM all_enc GROUP BY ranks)"""
)

WEIGHTED_BARE_BASKETS_SQL = _WEIGHTED + "\nSELECT ranks, weight FROM weighted"

BARE_PATTERN_BASE_SQL = (
    _WEIGHTED
    + """,
per AS (SELECT ranks, weight, unnest(range(1, len(ranks) + 1)) AS p FROM weighted)
SELECT ranks[p] AS suffix, ranks[1:p-1] AS prefix, CAST(sum(weight) AS BIGINT) AS weight
FROM per GROUP BY 1, 2"""
)


def _pairs(cte: str, source: str, threshold: str) -> str:
    return f"""WITH {cte},
n AS (SELECT count(*) AS n FROM {source}),
th AS (SELECT greatest(1, CAST({threshold} AS BIGINT)) AS m FROM n),
occ AS (SELECT tid, unnest(items) AS item FROM {source}),
pairs AS (SELECT [a.item, b.item] AS items, count(*) AS freq FROM occ a JOIN occ b ON a.tid = b.tid AND a.item < b.item
          GROUP BY 1 HAVING count(*) >= (SELECT m FROM th))"""


_BARE_PAIRS = _pairs(BARE_BASKETS, "bare", "ceil(n * 0.01)")

FREQUENT_BARE_PAIRS_SQL = _BARE_PAIRS + "\nSELECT items, freq FROM pairs"

_CANDIDATES = """,
cands AS (SELECT [a.items[1], a.items[2], b.items[2]] AS items FROM pairs a JOIN pairs b
          ON a.items[1] = b.items[1] AND a.items[2] < b.items[2])"""

BARE_TRIPLE_CANDIDATES_SQL = _BARE_PAIRS + _CANDIDATES + "\nSELECT items FROM cands"

PRUNED_BARE_TRIPLES_SQL = (
    _BARE_PAIRS + _CANDIDATES + "\nSELECT items FROM cands WHERE [items[2], items[3]] IN (SELECT items FROM pairs)"
)

PURCHASE_TRIPLE_SUPPORT_SQL = (
    _pairs(PURCHASE_BASKETS, "purch", "ceil(n * 0.01)")
    + _CANDIDATES
    + """,
pruned AS (SELECT items FROM cands WHERE [items[2], items[3]] IN (SELECT items FROM pairs))
SELECT c.items, (SELECT count(*) FROM purch p WHERE list_has_all(p.items, c.items)) AS freq FROM pruned c"""
)

STRICT_BARE_SINGLES_SQL = f"""WITH {BARE_BASKETS},
n AS (SELECT count(*) AS n FROM bare),
occ AS (SELECT unnest(items) AS item FROM bare)
SELECT [item] AS items, count(*) AS freq FROM occ GROUP BY item HAVING count(*) > (SELECT n * 0.01 FROM n)"""

TID_PAIR_CLASSES_SQL = (
    _pairs(TID_BASKETS, "tidb", "ceil(n * 0.002)")
    + "\nSELECT [items[1]] AS prefix, count(*) AS n_members FROM pairs GROUP BY 1"
)

PART_PAIRS_SQL = """
WITH ti AS (SELECT DISTINCT l_orderkey AS tid, l_partkey AS item FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS freq FROM ti a JOIN ti b ON a.tid = b.tid AND a.item < b.item
GROUP BY 1, 2 HAVING count(*) >= 3"""

# ---------------------------------------------------------------- whole itemset results

BARE_ITEMSETS_SQL = levelwise_sql(BARE_BASKETS, "bare", "ceil(n * 0.01)")
BARE_ITEMSETS_LOW_SQL = levelwise_sql(BARE_BASKETS, "bare", "ceil(n * 0.005)")
TID_ITEMSETS_SQL = levelwise_sql(TID_BASKETS, "tidb", "ceil(n * 0.002)")
TID_ITEMSETS_MID_SQL = levelwise_sql(TID_BASKETS, "tidb", "ceil(n * 0.005)")
PURCHASE_ITEMSETS_SQL = levelwise_sql(PURCHASE_BASKETS, "purch", "ceil(n * 0.01)")
MATRIX_ITEMSETS_SQL = levelwise_sql(MATRIX_BASKETS, "mat", "ceil(n * 0.6)")
BRAND_ITEMSETS_SQL = levelwise_sql(_order_baskets("p_brand"), "ob", "ceil(n * 0.004)")
TYPE_ITEMSETS_SQL = levelwise_sql(_order_baskets("p_type"), "ob", "ceil(n * 0.02)")

PURCHASE_ITEMSETS_IN_ORDER_SQL = f"""SELECT items, freq, row_number() OVER (ORDER BY len(items), items) AS pos
FROM ({PURCHASE_ITEMSETS_SQL})"""

BARE_ITEMSETS_IN_ORDER_SQL = f"""SELECT items, freq, CAST(len(items) AS INTEGER) AS k,
row_number() OVER (ORDER BY len(items), items) AS pos FROM ({BARE_ITEMSETS_SQL})"""

MATRIX_CLASS_ITEMSETS_SQL = f"SELECT items, freq FROM ({MATRIX_ITEMSETS_SQL}) WHERE len(items) >= 3"

LONGEST_TID_ITEMSETS_SQL = f"""WITH r AS ({TID_ITEMSETS_SQL})
SELECT items, freq FROM r WHERE len(items) = (SELECT max(len(items)) FROM r)"""

MAXIMAL_TID_ITEMSETS_SQL = f"""WITH r AS ({TID_ITEMSETS_SQL})
SELECT a.items, a.freq FROM r a WHERE NOT EXISTS (
  SELECT 1 FROM r b WHERE len(b.items) = len(a.items) + 1 AND list_has_all(b.items, a.items))"""

CLOSED_TID_ITEMSETS_SQL = f"""WITH r AS ({TID_ITEMSETS_SQL})
SELECT a.items, a.freq FROM r a WHERE NOT EXISTS (
  SELECT 1 FROM r b WHERE len(b.items) = len(a.items) + 1 AND b.freq = a.freq AND list_has_all(b.items, a.items))"""

BARE_MINING_SUMMARY_SQL = f"""WITH r AS ({BARE_ITEMSETS_SQL}),
{BARE_BASKETS}
SELECT (SELECT count(*) FROM bare) AS n_transactions,
       (SELECT greatest(1, CAST(ceil(count(*) * 0.01) AS BIGINT)) FROM bare) AS min_count,
       (SELECT count(*) FROM r WHERE len(items) = 1) AS n_frequent_items,
       (SELECT count(*) FROM r) AS n_itemsets"""

BRACKET_BARE_ITEMSET_LINES_SQL = f"""SELECT '[' || array_to_string(items, ',') || '], ' || CAST(freq AS VARCHAR) AS value
FROM ({BARE_ITEMSETS_SQL})"""

PURCHASE_RULES_SQL = f"""WITH r AS ({PURCHASE_ITEMSETS_SQL}),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT tid FROM basket_items)),
z AS (SELECT items, freq, unnest(items) AS y FROM r WHERE len(items) >= 2)
SELECT list_filter(z.items, lambda v: v <> z.y) AS antecedent, z.y AS consequent,
       z.freq / (SELECT n FROM n) AS support,
       z.freq / x.freq AS confidence,
       (z.freq / x.freq) * (SELECT n FROM n) / s.freq AS lift
FROM z JOIN r x ON x.items = list_filter(z.items, lambda v: v <> z.y)
       JOIN r s ON s.items = [z.y]
WHERE z.freq * 2 >= x.freq"""

RECOMMENDED_ITEMS_SQL = f"""WITH rules AS ({PURCHASE_RULES_SQL}), {ARRAY_BASKETS}
SELECT tid, consequent AS item, max(confidence) AS confidence
FROM arr JOIN rules ON list_has_all(items, antecedent) AND NOT list_contains(items, consequent)
GROUP BY tid, consequent"""

_TIMED_PURCHASES = """timed AS (
  SELECT tid, coalesce(list_sort(list_distinct(list(item))), []) AS items, min(event_time) AS time
  FROM basket_items GROUP BY tid HAVING min(event_time) IS NOT NULL),
earlier AS (SELECT tid, items FROM timed WHERE time < TIMESTAMPTZ '2026-03-01 00:00:00+00'),
later AS (SELECT tid, items FROM timed WHERE time >= TIMESTAMPTZ '2026-03-01 00:00:00+00')"""

HELD_OUT_RULES_SQL = f"""WITH r AS ({levelwise_sql(_TIMED_PURCHASES, 'earlier', 'ceil(n * 0.01)')}), {_TIMED_PURCHASES},
z AS (SELECT items, freq, unnest(items) AS y FROM r WHERE len(items) >= 2),
rules AS (SELECT x.items AS antecedent, y AS consequent, z.freq / x.freq AS confidence
          FROM z JOIN r x ON x.items = list_filter(z.items, lambda v: v <> z.y) WHERE z.freq * 2 >= x.freq),
tested AS (SELECT antecedent, consequent, confidence, count(tid) AS later_n,
                  count(tid) FILTER (WHERE list_contains(items, consequent)) AS later_hits
           FROM rules LEFT JOIN later ON list_has_all(items, antecedent) GROUP BY ALL)
SELECT *, later_hits / nullif(later_n, 0) AS later_confidence FROM tested"""

# The hundredth support lies well above the share that is mined here.
TOP_PURCHASE_ITEMSETS_SQL = f"""SELECT items, freq, rank() OVER (ORDER BY freq DESC) AS rank
FROM ({levelwise_sql(PURCHASE_BASKETS, 'purch', 'ceil(n * 0.005)')}) WHERE len(items) >= 2 QUALIFY rank <= 100"""

ORDER_LINE_VALUE_ITEMSETS_SQL = levelwise_sql("""lines AS (
  SELECT row_number() OVER () AS tid, list_sort(list_filter([
    'l_returnflag=' || l_returnflag, 'l_linestatus=' || l_linestatus, 'o_orderstatus=' || o_orderstatus,
    'o_orderpriority=' || o_orderpriority, 'c_mktsegment=' || c_mktsegment, 'p_brand=' || p_brand, 'p_type=' || p_type
  ], lambda x: x IS NOT NULL)) AS items
  FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey LEFT JOIN customer ON o_custkey = c_custkey
  LEFT JOIN part ON l_partkey = p_partkey)""", "lines", "ceil(n * 0.01)", max_k=8)

UNIFIED_BASKETS_SQL = r"""WITH raw AS (
  SELECT 'basket_items' AS source, tid, item FROM basket_items
  UNION ALL SELECT 'basket_arrays', tid, unnest(CASE WHEN len(items) > 0 THEN items ELSE [NULL] END) FROM basket_arrays),
clean AS (SELECT source, tid, nfc_normalize(lower(trim(regexp_replace(item, '[ \t\n\r\v\f]+', ' ', 'g'), ' '))) AS item FROM raw)
SELECT source, tid, coalesce(list_sort(list_distinct(list(item) FILTER (WHERE item <> ''))), []) AS items
FROM clean GROUP BY source, tid"""

# ---------------------------------------------------------------- vertical

FREQUENT_TID_ITEM_INDEX_SQL = f"""WITH {TID_BASKETS},
n AS (SELECT count(*) AS n FROM tidb),
occ AS (SELECT tid, unnest(items) AS item FROM tidb)
SELECT [item] AS items, list_sort(list(tid)) AS tids, count(*) AS freq FROM occ GROUP BY item
HAVING count(*) >= (SELECT greatest(1, CAST(ceil(n * 0.002) AS BIGINT)) FROM n)"""

PURCHASE_ITEM_INDEX_SQL = """
WITH occ AS (SELECT DISTINCT tid, item FROM basket_items WHERE item IS NOT NULL)
SELECT [item] AS items, list_sort(list(tid)) AS tids, count(*) AS freq FROM occ GROUP BY item"""

_TID_PAIRS = _pairs(TID_BASKETS, "tidb", "ceil(n * 0.002)")

TID_TRIPLE_TIDS_SQL = (
    _TID_PAIRS
    + _CANDIDATES
    + """
SELECT c.items, coalesce(list_sort(list(t.tid) FILTER (WHERE t.tid IS NOT NULL)), CAST([] AS BIGINT[])) AS tids,
       count(t.tid) AS freq
FROM cands c LEFT JOIN tidb t ON list_has_all(t.items, c.items) GROUP BY c.items"""
)

FREQUENT_TID_TRIPLES_SQL = (
    _TID_PAIRS
    + _CANDIDATES
    + """,
sup AS (SELECT c.items, list_sort(list(t.tid)) AS tids, count(*) AS freq
        FROM cands c JOIN tidb t ON list_has_all(t.items, c.items) GROUP BY c.items)
SELECT items, tids, freq FROM sup WHERE freq >= (SELECT m FROM th)"""
)

_MATRIX_HALF = f"""WITH {MATRIX_BASKETS},
n AS (SELECT count(*) AS n FROM mat),
occ AS (SELECT tid, unnest(items) AS item FROM mat),
f1 AS (SELECT item, count(*) AS freq FROM occ GROUP BY item
       HAVING count(*) >= (SELECT greatest(1, CAST(ceil(n * 0.5) AS BIGINT)) FROM n))"""

MATRIX_DIFFSETS_SQL = (
    _MATRIX_HALF
    + """
SELECT [f.item] AS items,
       coalesce((SELECT list_sort(list(m.tid)) FROM mat m WHERE NOT list_contains(m.items, f.item)), CAST([] AS BIGINT[])) AS tids,
       f.freq, 'diffset' AS kind
FROM f1 f"""
)

MATRIX_MIXSETS_SQL = (
    _MATRIX_HALF
    + """
SELECT [f.item] AS items,
       coalesce((SELECT list_sort(list(m.tid)) FROM mat m
                 WHERE list_contains(m.items, f.item) = (2 * f.freq < (SELECT n FROM n))), CAST([] AS BIGINT[])) AS tids,
       f.freq, CASE WHEN 2 * f.freq < (SELECT n FROM n) THEN 'tidset' ELSE 'diffset' END AS kind
FROM f1 f"""
)

MATRIX_PAIR_MIXSETS_SQL = (
    _MATRIX_HALF
    + """,
pairs AS (SELECT a.item AS x, b.item AS y, count(*) AS freq FROM occ a JOIN occ b ON a.tid = b.tid AND a.item < b.item
          GROUP BY 1, 2 HAVING count(*) >= (SELECT greatest(1, CAST(ceil(n * 0.5) AS BIGINT)) FROM n)),
marked AS (SELECT p.x, p.y, p.freq, CASE WHEN 2 * p.freq < f.freq THEN 'tidset' ELSE 'diffset' END AS kind
           FROM pairs p JOIN f1 f ON f.item = p.x)
SELECT [x, y] AS items,
       coalesce((SELECT list_sort(list(m.tid)) FROM mat m WHERE list_contains(m.items, x)
                 AND list_contains(m.items, y) = (kind = 'tidset')), CAST([] AS BIGINT[])) AS tids,
       freq, kind
FROM marked"""
)

# ---------------------------------------------------------------- streams (final results)

PURCHASE_ITEM_SUPPORT_SQL = """
SELECT item, count(DISTINCT tid) AS freq FROM basket_items WHERE item IS NOT NULL GROUP BY item"""

ASSEMBLED_PURCHASE_BASKETS_SQL = """
SELECT tid, coalesce(list_sort(list_distinct(list(item))), []) AS items, min(event_time) AS event_time
FROM basket_items GROUP BY tid"""

DAILY_FREQUENT_ITEMS_SQL = """
WITH r AS (SELECT tid, item, CAST(timezone('UTC', event_time) AS DATE) AS day FROM basket_items
           WHERE event_time IS NOT NULL),
n AS (SELECT day, count(DISTINCT tid) AS n_transactions FROM r GROUP BY day),
f AS (SELECT day, item, count(DISTINCT tid) AS freq FROM r WHERE item IS NOT NULL GROUP BY day, item)
SELECT f.day, f.item, f.freq, n.n_transactions FROM f JOIN n USING (day)
WHERE f.freq >= greatest(1, CAST(ceil(n.n_transactions * 0.05) AS BIGINT))"""

PURCHASE_PAIRS_SQL = _pairs(PURCHASE_BASKETS, "purch", "ceil(n * 0.01)") + "\nSELECT items, freq FROM pairs"


WEEKLY_BASKETS = """wk AS (
  SELECT tid, coalesce(list_sort(list_distinct(list(item))), []) AS items,
         CAST(date_trunc('week', timezone('UTC', min(event_time))) AS DATE) AS grp
  FROM basket_items GROUP BY tid HAVING min(event_time) IS NOT NULL)"""

WEEKLY_ITEMSETS_SQL = (
    "SELECT grp AS week_start, items, freq FROM ("
    + grouped_levelwise_sql(WEEKLY_BASKETS, "wk", "0.02")
    + ")"
)

BARE_ITEMSET_TIDS_SQL = levelwise_sql(NUMBERED_BARE_BASKETS, "bare", "ceil(n * 0.01)", with_tids=True)

BARE_TIDSET_LINES_SQL = f"""SELECT array_to_string(items, '') || ':{{' || array_to_string(tids, ', ') || '}}' AS value
FROM ({BARE_ITEMSET_TIDS_SQL})"""

TID_SUPPORT_SWEEP_SQL = sweep_sql(TID_BASKETS, "tidb", ["0.005", "0.002", "0.001", "0.0009"])

MATRIX_SUPPORT_SWEEP_SQL = sweep_sql(MATRIX_BASKETS, "mat", ["0.60", "0.55", "0.50", "0.45", "0.40", "0.35"])

LATE_ROWS_BY_DAY_SQL = """
WITH r AS (SELECT event_time, file_row_number AS pos FROM read_parquet('{path}', file_row_number = true)),
seen AS (SELECT event_time, max(event_time) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
         FROM r WHERE event_time IS NOT NULL)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE event_time < mx - INTERVAL {delay} SECOND) AS n_late
FROM seen GROUP BY 1"""
