"""Purchase messages from a topic: ``user<TAB>item<TAB>yyyy-MM-dd HH:mm:ss<TAB><LF>``.

``msg_id`` stands for the topic partition and offset (arrival order) and
``received_at`` for the arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.purchases import FALLBACK_TIME, PURCHASE_TIME_FORMAT, purchase_fields
from kestrel.session import prepare
from kestrel.sources.tables import read_table


def decode_purchases(messages: DataFrame, value: str = "message") -> DataFrame:
    """Add the decoded purchase struct ``p`` to each message."""
    return messages.withColumn("p", purchase_fields(F.col(value)))


def clean_purchases(messages: DataFrame) -> DataFrame:
    """Accepted messages as warehouse rows ``(msg_id, userid, items, create_date, date_fallback)``."""
    decoded = decode_purchases(messages)
    return decoded.where(F.col("p.accepted")).select(
        "msg_id", "p.userid", "p.items", "p.create_date", "p.date_fallback")


def quarantine(messages: DataFrame) -> DataFrame:
    """Rejected messages, unchanged: null, fewer than three fields or a bad user id."""
    return decode_purchases(messages).where(~F.col("p.accepted")).drop("p")


def topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """The topic's messages from the earliest one: (msg_id, message, received_at), nothing parsed."""
    prepare(spark)
    return read_table(spark, root, "purchase_messages", ["msg_id", "message", "received_at"])


TOPIC_MESSAGES_SQL = "SELECT msg_id, message, received_at FROM purchase_messages"


def purchase_etl(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned purchase rows (msg_id, userid, items, create_date) ready for the warehouse."""
    return clean_purchases(topic_messages(spark, root)).select("msg_id", "userid", "items", "create_date")


PURCHASE_ETL_SQL = r"""
WITH s AS (SELECT msg_id, string_split(message, chr(9)) AS f FROM purchase_messages WHERE message IS NOT NULL),
t AS (SELECT msg_id, len(f) AS nf,
             regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
             regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS items,
             regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d FROM s)
SELECT msg_id, CAST(u AS INTEGER) AS userid, items,
       CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             AND strftime(TRY_STRPTIME(d, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = d
            THEN d ELSE '1970-01-01 00:00:00' END AS create_date
FROM t WHERE nf >= 3 AND regexp_full_match(u, '-?[0-9]+') AND TRY_CAST(u AS INTEGER) IS NOT NULL
"""


def distinct_purchases(messages: DataFrame) -> DataFrame:
    """Accepted purchases with messages of identical text, sent again, taken once."""
    return clean_purchases(messages.groupBy("message").agg(F.min("msg_id").alias("msg_id")))


DISTINCT_PURCHASES_SQL = f"""
SELECT * FROM ({PURCHASE_ETL_SQL}) WHERE msg_id IN (SELECT min(msg_id) FROM purchase_messages GROUP BY message)
"""


def purchase_report(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and distinct buyers per item and hour, per item (null hour), and overall (null item and hour).

    Purchases are added up per item, hour and buyer first, so a popular item is
    small before its rows meet.  No purchases give no rows.
    """
    bought = distinct_purchases(topic_messages(spark, root)).groupBy("items", F.substring("create_date", 1, 13).alias("hour"), "userid").agg(
        F.count(F.lit(1)).alias("n"))
    # ``bought`` holds a buyer once per item and hour, so only the other levels need their buyers told apart.
    buyers = F.when(F.grouping("userid") == 1, F.count(F.lit(1))).otherwise(1)
    levels = bought.groupingSets([["items", "hour"], ["items", "userid"], ["userid"]], "items", "hour", "userid").agg(
        F.grouping_id().alias("level"), F.sum("n").alias("purchases"), buyers.alias("buyers"))
    return levels.groupBy("level", "items", "hour").agg(F.sum("purchases").alias("purchases"), F.sum("buyers").alias("buyers")).drop("level")


PURCHASE_REPORT_SQL = f"""
SELECT items, substr(create_date, 1, 13) AS hour, count(*) AS purchases, count(DISTINCT userid) AS buyers
FROM ({DISTINCT_PURCHASES_SQL}) GROUP BY ROLLUP (items, hour)
"""


def hot_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten most bought items of every hour that ends on a multiple of five minutes; equal counts share a rank.

    Purchases are counted per item and five minutes before each count is given to
    the twelve hours it lies in.
    """
    sold = distinct_purchases(topic_messages(spark, root)).where(F.col("create_date") != FALLBACK_TIME)
    slot = F.unix_seconds(F.to_timestamp("create_date", PURCHASE_TIME_FORMAT))
    counts = sold.groupBy("items", (slot - F.pmod(slot, F.lit(300))).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    windows = counts.withColumn("window_start", F.explode(F.sequence(F.col("slot") - 3300, F.col("slot"), F.lit(300).cast("bigint"))))
    totals = windows.groupBy("window_start", "items").agg(F.sum("n").alias("purchases"))
    ranked = totals.withColumn("rank", F.rank().over(Window.partitionBy("window_start").orderBy(F.desc("purchases"))))
    return ranked.where("rank <= 10").select("window_start", "items", "purchases", "rank")


HOT_ITEMS_SQL = f"""
WITH p AS (SELECT items, CAST(epoch(strptime(create_date, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS t FROM ({DISTINCT_PURCHASES_SQL})
           WHERE create_date <> '1970-01-01 00:00:00'),
w AS (SELECT items, unnest(generate_series(t - t % 300 - 3300, t - t % 300, 300)) AS window_start FROM p),
c AS (SELECT window_start, items, count(*) AS purchases FROM w GROUP BY ALL)
SELECT * FROM (SELECT *, rank() OVER (PARTITION BY window_start ORDER BY purchases DESC) AS rank FROM c) WHERE rank <= 10
"""


def item_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Items that the same people buy: buyers of each, of both, and how much more often than by chance (lift)."""
    bought = clean_purchases(topic_messages(spark, root)).select("userid", "items").distinct()
    buyers = bought.groupBy("items").agg(F.count(F.lit(1)).alias("buyers"))
    both = (bought.withColumnRenamed("items", "item_a").join(bought.withColumnRenamed("items", "item_b"), "userid")
            .where("item_a < item_b").groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("buyers_both")))
    side = lambda x: buyers.select(F.col("items").alias(f"item_{x}"), F.col("buyers").alias(f"buyers_{x}"))
    people = bought.select(F.count_distinct("userid")).scalar()
    lift = F.col("buyers_both") * people.cast("double") / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return both.join(side("a"), "item_a").join(side("b"), "item_b").select(
        "item_a", "item_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift"))


ITEM_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT userid, items FROM ({PURCHASE_ETL_SQL})),
c AS (SELECT items, count(*) AS n FROM b GROUP BY items),
p AS (SELECT x.items AS item_a, y.items AS item_b, count(*) AS buyers_both
      FROM b x JOIN b y ON x.userid = y.userid AND x.items < y.items GROUP BY ALL)
SELECT item_a, item_b, ca.n AS buyers_a, cb.n AS buyers_b, buyers_both,
       buyers_both * CAST((SELECT count(DISTINCT userid) FROM b) AS DOUBLE) / (CAST(ca.n AS DOUBLE) * cb.n) AS lift
FROM p JOIN c ca ON ca.items = item_a JOIN c cb ON cb.items = item_b
"""
