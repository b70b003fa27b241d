"""Sales net of the units that customers sent back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplytics.operators.ranking import running_total
from shoplytics.plans.cleaning import CLEAN_TABLES_SQL
from shoplytics.sources.storage import cut_lineage
from shoplytics.sources.tables import write_parquet

_DAY = ["customer_id", "product_id", "purchase_date"]


def _cancelled_by_day(lines: DataFrame) -> DataFrame:
    """Units sold and later sent back, and units sent back that cancel a sale, per customer, product and day.

    Returns always take the oldest units left, so those cancelled are the first ones
    sold. Where more had come back by some day than was sold, the excess found no sale,
    and the largest excess so far is what stays unmatched.
    """
    sold = F.sum(F.when(~F.col("_return"), F.col("_units")).otherwise(0)).alias("_sold")
    back = F.sum(F.when(F.col("_return"), F.col("_units")).otherwise(0)).alias("_back")
    days = lines.dropna(subset=_DAY).groupBy(*_DAY).agg(sold, back)
    pair = Window.partitionBy("customer_id", "product_id")
    so_far = pair.orderBy("purchase_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excess = F.greatest(F.lit(0), F.max("_over").over(so_far))
    found = (
        days.withColumn("_sold_so_far", F.sum("_sold").over(so_far))
        .withColumn("_over", F.sum("_back").over(so_far) - F.col("_sold_so_far"))
        .withColumn("_excess", excess)
        .withColumn("_new_excess", F.col("_excess") - F.lag("_excess", 1, 0).over(pair.orderBy("purchase_date")))
        .withColumn("_cancelled", F.sum("_back").over(pair) - F.max("_excess").over(pair))
    )
    from_sales = F.least("_sold", F.col("_cancelled") - F.col("_sold_so_far") + F.col("_sold"))
    from_returns = F.col("_back") - F.col("_new_excess")

    def side(is_return: bool, share: Column, units: str) -> Column:
        return F.struct(F.lit(is_return).alias("_return"), share.alias("_share"), F.col(units).alias("_all"))

    sides = F.array(side(False, from_sales, "_sold"), side(True, from_returns, "_back"))
    return found.select(*_DAY, F.inline(sides)).filter("_share > 0")


def sales_net_of_returns(purchases: DataFrame, unmatched_path: str) -> DataFrame:
    """Every sold line of the cleaned `purchases` with the units sent back and those kept.

    A return cancels units of the same customer and product sold on or before its day,
    the oldest first; on one day the smaller purchase_id comes first, NULL last, then the
    smaller quantity. Lines without customer, product or date take no part. Returns with
    units that find no sale are written to `unmatched_path` with their `unmatched_units`.

    Days are settled first, one row for each customer, product and day. Only lines of a
    day that is cancelled in part are then put in order.
    """
    units = F.abs(F.col("quantity").cast("long"))
    lines = purchases.filter("quantity <> 0").withColumn("_return", F.col("quantity") < 0).withColumn("_units", units)
    shared = cut_lineage(lines.join(_cancelled_by_day(lines), [*_DAY, "_return"], "left"), "returned-lines")
    order = [F.col("purchase_id").asc_nulls_last(), F.col("quantity").asc()]
    partly = running_total(shared.filter("_share < _all"), [*_DAY, "_return"], order, "_units", "_so_far")
    matched = F.greatest(F.lit(0), F.least("_units", F.col("_share") - F.col("_so_far") + F.col("_units")))
    whole = shared.filter("_share is null or _share = _all")
    settled = partly.withColumn("_matched", matched).drop("_so_far").unionByName(
        whole.withColumn("_matched", F.when(F.col("_share").isNull(), 0).otherwise(F.col("_units")))
    )
    left = F.col("_units") - F.col("_matched")
    unmatched = settled.filter("_return").select(*purchases.columns, left.alias("unmatched_units"))
    write_parquet(unmatched.filter("unmatched_units > 0"), unmatched_path)
    return settled.filter("not _return").select(
        *purchases.columns, F.col("_matched").alias("returned_units"), left.alias("kept_units")
    )


# DuckDB SQL over purchases.
SALES_NET_OF_RETURNS_SQL = f"""WITH {CLEAN_TABLES_SQL},
lines AS (
  SELECT *, sum(greatest(quantity, 0)) OVER w AS sold, sum(quantity) OVER w AS balance
  FROM clean_purchases
  WHERE quantity <> 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND purchase_date IS NOT NULL
  WINDOW w AS (PARTITION BY customer_id, product_id
               ORDER BY purchase_date, quantity < 0, purchase_id NULLS LAST, quantity ROWS UNBOUNDED PRECEDING)
),
pairs AS (
  SELECT customer_id, product_id, sum(greatest(-quantity, 0)) + least(0, min(balance)) AS cancelled
  FROM lines GROUP BY ALL
),
matched AS (
  SELECT purchase_id, customer_id, product_id, purchase_date, quantity,
         CAST(greatest(0, least(quantity, cancelled - sold + quantity)) AS BIGINT) AS returned_units
  FROM lines JOIN pairs USING (customer_id, product_id) WHERE quantity > 0
  UNION ALL
  SELECT *, 0 FROM clean_purchases
  WHERE quantity > 0 AND (customer_id IS NULL OR product_id IS NULL OR purchase_date IS NULL)
)
SELECT *, quantity - returned_units AS kept_units FROM matched"""
