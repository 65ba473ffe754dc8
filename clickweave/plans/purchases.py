"""What leads visitors to the cart and to buying, over the stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickweave.operators import buyers, products, purchases
from clickweave.runtime import configure
from clickweave.sources import tables


def purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many visitors went on from viewing to cart, order and payment."""
    configure(spark)
    return purchases.purchase_funnel(tables.read_event_log(spark, root))


def search_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per keyword, how often a search led to a cart addition."""
    configure(spark)
    return purchases.search_outcomes(tables.read_event_log(spark, root))


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Per outside site or campaign, the visits, orders and payments it brought."""
    configure(spark)
    return purchases.channel_attribution(tables.read_event_log(spark, root))


def goods_carted_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products that share sessions' carts, and how far beyond chance."""
    configure(spark)
    return products.goods_carted_together(tables.read_event_log(spark, root),
                                          products.read_goods(tables.read_goods_table(spark, root)))


def goods_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Per visitor, the five products most often carted together with their own."""
    goods, events = tables.read_goods_table(spark, root), tables.read_event_log(spark, root)
    return products.goods_suggestions(events, goods, goods_carted_together(spark, root))


def likely_buyers(spark: SparkSession, root: str, cutoff: int = 1_761_436_800_000) -> DataFrame:
    """Per visitor, the chance of an order in the week from ``cutoff`` (epoch
    ms; by default 2025-10-26)."""
    configure(spark)
    return buyers.likely_buyers(tables.read_event_log(spark, root), cutoff)


# DuckDB statements of what these queries return, over the tables registered as
# views under their names.

EVENTS_CTE = r"""
WITH ev AS (SELECT *, TRY_CAST(access_time AS BIGINT) AS t FROM event_log)
"""

PURCHASE_FUNNEL_SQL = EVENTS_CTE + r""",
d AS (SELECT *, DATE '1970-01-01' + CAST(t // 86400000 AS INTEGER) AS day FROM ev),
v AS (SELECT day, uid, min(t) AS t FROM d WHERE en = 'e_pv' GROUP BY ALL),
c AS (SELECT d.day, d.uid, min(d.t) AS t FROM d JOIN v USING (day, uid) WHERE en = 'e_ad' AND d.t >= v.t GROUP BY ALL),
o AS (SELECT d.day, d.uid, min(d.t) AS t FROM d JOIN c USING (day, uid) WHERE en = 'e_ord' AND d.t >= c.t GROUP BY ALL),
p AS (SELECT DISTINCT d.day, d.uid FROM d JOIN o USING (day, uid) WHERE en = 'e_pay' AND d.t >= o.t)
SELECT day, count(*)::BIGINT AS viewed,
       (SELECT count(*) FROM c WHERE c.day = v.day)::BIGINT AS carted,
       (SELECT count(*) FROM o WHERE o.day = v.day)::BIGINT AS ordered,
       (SELECT count(*) FROM p WHERE p.day = v.day)::BIGINT AS paid
FROM v GROUP BY day
"""

SEARCH_OUTCOMES_SQL = EVENTS_CTE + r""",
k AS (
    SELECT *, lower(regexp_replace(coalesce(kw, gid), '\A[\x00-\x20]+|[\x00-\x20]+\z', '', 'g')) AS keyword
    FROM ev WHERE en = 'e_s'
),
s AS (SELECT * FROM k WHERE keyword <> ''),
c AS (
    SELECT a.row_key AS cart, arg_max(s.keyword, (s.t, s.row_key)) AS keyword,
           arg_max(s.row_key, (s.t, s.row_key)) AS search
    FROM ev a JOIN s ON a.sid = s.sid AND s.t <= a.t
    WHERE a.en = 'e_ad' AND regexp_matches(a.gid, '\S')
    GROUP BY a.row_key
)
SELECT keyword, count(*)::BIGINT AS searches, count(DISTINCT uid)::BIGINT AS visitors,
       (SELECT count(DISTINCT search) FROM c WHERE c.keyword = s.keyword)::BIGINT AS searches_with_cart,
       (SELECT count(*) FROM c WHERE c.keyword = s.keyword)::BIGINT AS carts
FROM s GROUP BY keyword
"""

CHANNEL_ATTRIBUTION_SQL = EVENTS_CTE + r""",
pv AS (
    SELECT uid, t, row_key,
           regexp_extract(regexp_extract(url, '\A[^?]*\?([^#]*)', 1),
                          '(?:\A|&)utm_source(?:=([^&]*))?(?:&|\z)', 1) AS campaign,
           translate(regexp_extract(url, '://([^/?#:]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           translate(regexp_extract(ref, '://([^/?#:]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS referrer
    FROM ev WHERE en = 'e_pv'
),
v AS (
    SELECT uid, t, row_key,
           CASE WHEN campaign <> '' THEN translate(campaign, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                   'abcdefghijklmnopqrstuvwxyz')
                WHEN referrer <> '' AND referrer NOT IN (SELECT host FROM pv WHERE host IS NOT NULL)
                THEN referrer END AS source
    FROM pv
),
w AS (SELECT * FROM v WHERE source IS NOT NULL),
b AS (
    SELECT o.row_key, o.en, coalesce(arg_max(w.source, (w.t, w.row_key)), '') AS source
    FROM ev o LEFT JOIN w ON o.uid = w.uid AND w.t <= o.t
    WHERE o.en IN ('e_ord', 'e_pay') GROUP BY o.row_key, o.en
),
r AS (
    SELECT source, uid, 1 AS visit, 0 AS ordered, 0 AS paid FROM w
    UNION ALL
    SELECT source, NULL, 0, (en = 'e_ord')::INTEGER, (en = 'e_pay')::INTEGER FROM b
)
SELECT source, sum(visit)::BIGINT AS visits, count(DISTINCT uid)::BIGINT AS visitors,
       sum(ordered)::BIGINT AS orders, sum(paid)::BIGINT AS payments
FROM r GROUP BY source
"""

GOODS_CARTED_TOGETHER_SQL = EVENTS_CTE + r""",
i AS (
    SELECT DISTINCT sid, CAST(g.goods_id AS BIGINT) AS goods_id
    FROM ev JOIN goods g ON ev.gid = CAST(g.goods_id AS VARCHAR)
    WHERE en = 'e_ad' AND sid IS NOT NULL AND g.goods_id > 0 AND g.goods_id < 2147483647
),
n AS (SELECT goods_id, count(*) AS sessions FROM i GROUP BY goods_id),
p AS (
    SELECT a.goods_id AS goods_id_a, b.goods_id AS goods_id_b, count(*) AS sessions_both
    FROM i a JOIN i b ON a.sid = b.sid AND a.goods_id < b.goods_id GROUP BY ALL
)
SELECT goods_id_a, goods_id_b, a.sessions AS sessions_a, b.sessions AS sessions_b, sessions_both,
       sessions_both * (SELECT count(DISTINCT sid) FROM i) / (a.sessions * b.sessions) AS lift
FROM p JOIN n a ON a.goods_id = goods_id_a JOIN n b ON b.goods_id = goods_id_b
"""

GOODS_SUGGESTIONS_SQL = EVENTS_CTE + r""",
c AS (
    SELECT DISTINCT uid, sid, CAST(g.goods_id AS BIGINT) AS goods_id
    FROM ev JOIN goods g ON ev.gid = CAST(g.goods_id AS VARCHAR)
    WHERE en = 'e_ad' AND g.goods_id > 0 AND g.goods_id < 2147483647
),
i AS (SELECT DISTINCT sid, goods_id FROM c WHERE sid IS NOT NULL),
p AS (
    SELECT a.goods_id AS own, b.goods_id, count(*) AS n
    FROM i a JOIN i b ON a.sid = b.sid AND a.goods_id <> b.goods_id GROUP BY ALL
),
s AS (
    SELECT v.uid, p.goods_id, sum(n)::BIGINT AS score
    FROM (SELECT DISTINCT uid, goods_id FROM c) v JOIN p ON v.goods_id = own
    WHERE p.goods_id IN (SELECT goods_id FROM goods WHERE is_on_sale AND NOT is_delete)
      AND (v.uid, p.goods_id) NOT IN (SELECT (uid, goods_id) FROM c)
    GROUP BY ALL
)
SELECT uid, row_number() OVER (PARTITION BY uid ORDER BY score DESC, goods_id) AS rank, goods_id, score
FROM s QUALIFY rank <= 5
"""
