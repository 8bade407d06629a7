"""What a delivery of reviews adds, removes and changes against the one before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.plans.activity import REVIEW_CONTENT
from hourglass.sources.tables import read_table

# A delivery holds the reviews that arrived in its year and in so many years before.
EARLIER_YEARS = 1


def record_differences(copies: DataFrame, record: str, names: list[str]) -> DataFrame:
    """One row for each delivery and record whose number of copies differs from before.

    ``copies`` has ``delivery``, ``record`` (a value that equal records share), ``names``,
    ``row_id``, ``n_before`` and ``n_after``; several rows of a record add up.  ``change``
    is ``changed`` where another record with the same ``names``, none of them null, moves
    the other way, else ``added`` or ``removed``.
    """
    counted = (
        copies.groupBy("delivery", record, *names)
        .agg(F.min("row_id").alias("row_id"), F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))
        .where("n_before != n_after")
        .withColumn("more", F.col("n_after") > F.col("n_before"))
    )
    # A record moves one way only, so a name that moves both ways has two records at least.
    both_ways = (
        counted.dropna(subset=names)
        .groupBy("delivery", *names)
        .agg((F.bool_or("more") & ~F.bool_and("more")).alias("both_ways"))
        .where("both_ways")
    )
    change = F.when(F.col("both_ways"), "changed").when(F.col("more"), "added").otherwise("removed")
    return counted.join(both_ways, ["delivery", *names], "left").withColumn("change", change)


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the yearly deliveries of reviews, each against the one before.

    Applying the rows of a delivery to the one before (``n_after`` copies of each listed
    record instead of ``n_before``) gives the new delivery.  Only a digest of each record
    is shuffled, not its text.
    """
    reviews = read_table(spark, data_dir, "reviews")
    # The number added to hours makes -0.0 equal 0.0; to_json writes NaN and leaves out nulls.
    content = [F.col(c) + F.lit(0.0) if c == "hours" else F.col(c) for c in REVIEW_CONTENT]
    record = F.sha2(F.to_json(F.struct(*[c.alias(n) for c, n in zip(content, REVIEW_CONTENT)])), 256)
    year = F.year("arrived_at")
    arrived = (
        reviews.select(record.alias("record"), "username", "product_id", "row_id", year.alias("year"))
        .groupBy("record", "username", "product_id", "year")
        .agg(F.count("*").alias("n"), F.min("row_id").alias("row_id"))
    )
    last = reviews.agg(F.max(year)).first()[0]
    # An arrival shows in the deliveries of its year and the next ones, and is missed once after.
    delivery = F.explode(F.sequence(F.col("year"), F.col("year") + EARLIER_YEARS + 1))
    copies = (
        arrived.withColumn("delivery", delivery)
        .where(F.col("delivery") <= F.lit(last))
        .withColumn("n_before", F.when(F.col("delivery") > F.col("year"), F.col("n")).otherwise(0))
        .withColumn("n_after", F.when(F.col("delivery") <= F.col("year") + EARLIER_YEARS, F.col("n")).otherwise(0))
    )
    return record_differences(copies, "record", ["username", "product_id"]).select(
        "delivery", "row_id", "username", "product_id", "n_before", "n_after", "change"
    )


DELIVERY_CHANGES_SQL = """
WITH records AS (
  SELECT dense_rank() OVER (ORDER BY username, hours, products, product_id, page_order, date, text,
                            early_access, page) AS record,
         row_id, username, product_id, year(arrived_at) AS year FROM reviews),
years AS (SELECT unnest(range(min(year), max(year) + 1)) AS delivery FROM records),
counted AS (
  SELECT y.delivery, record, min(row_id) AS row_id, username, product_id,
         count(*) FILTER (WHERE year < y.delivery) AS n_before,
         count(*) FILTER (WHERE year >= y.delivery - 1) AS n_after
  FROM records r JOIN years y ON r.year BETWEEN y.delivery - 2 AND y.delivery
  GROUP BY y.delivery, record, username, product_id),
differing AS (SELECT * FROM counted WHERE n_before <> n_after)
SELECT CAST(delivery AS INTEGER) AS delivery, row_id, username, product_id, n_before, n_after,
       CASE WHEN EXISTS (SELECT 1 FROM differing o
                         WHERE o.delivery = d.delivery AND o.username = d.username
                           AND o.product_id = d.product_id AND o.record <> d.record
                           AND (o.n_after > o.n_before) <> (d.n_after > d.n_before)) THEN 'changed'
            WHEN n_after > n_before THEN 'added' ELSE 'removed' END AS change
FROM differing d
"""
