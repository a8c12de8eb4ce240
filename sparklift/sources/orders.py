"""Shop order pages to purchase events, incrementally behind a per-shop cursor.

Pages are fetched ``{"orders": [...]}`` bodies. Orders are flattened with one JSON parse per page,
filtered against each shop's saved cursor (a small table, broadcast after counting it), and an
order seen on several pages is taken once, from the latest fetch. The new cursor is the greatest
kept order id per shop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import broadcast_if_small, cut_lineage
from ..functions.columns import decimal_text_to_double, parse_event_time, parse_json, utc_date
from ..tables import CANONICAL_COLUMNS

_NUMERIC_VARIANT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def flatten_orders(pages: DataFrame) -> DataFrame:
    """One row per (page, order): shop, page id, fetch time and the order as a VARIANT."""
    orders = F.try_variant_get(parse_json(F.col("body")), "$.orders", "array<variant>")
    return pages.select(
        "shop_domain", "page_id", "fetched_at", F.explode_outer(orders).alias("order")
    ).where(F.col("order").isNotNull())


def orders_after_cursor(orders: DataFrame, cursors: DataFrame) -> DataFrame:
    """Orders whose id exceeds the shop's saved cursor; all orders of a shop with no cursor."""
    saved = cursors.select("shop_domain", F.col("since_id").alias("_cursor"))
    with_id = orders.withColumn("order_id", F.try_variant_get("order", "$.id", "bigint"))
    joined = with_id.join(broadcast_if_small(saved), "shop_domain", "left")
    return joined.where(F.col("_cursor").isNull() | (F.col("order_id") > F.col("_cursor"))).drop("_cursor")


def latest_copy(orders: DataFrame) -> DataFrame:
    """One row per (shop, order id), from the page with the latest fetch, then the largest page
    id; ``max_by`` is combined map-side."""
    return orders.groupBy("shop_domain", "order_id").agg(
        F.max_by("order", F.struct("fetched_at", "page_id")).alias("order")
    )


def orders_to_events(orders: DataFrame, *keep: str) -> DataFrame:
    """Purchase events from orders: ids as text, the creation time with its offset applied,
    revenue from the total price (0.0 when absent or null) and ``{"raw": <order>}`` properties."""
    o = F.col("order")
    price = F.try_variant_get(o, "$.total_price", "variant")
    price_type = F.schema_of_variant(price)
    price_null = price.isNull() | F.coalesce(F.is_variant_null(price), F.lit(True))
    revenue = (
        F.when(price_null, F.lit(0.0))
        .when(price_type == "STRING", decimal_text_to_double(F.try_variant_get(price, "$", "string")))
        .when(price_type.isin(*_NUMERIC_VARIANT_TYPES) | F.startswith(price_type, F.lit("DECIMAL")),
              F.try_variant_get(price, "$", "double"))
    )
    return orders.select(
        F.col("order_id").cast("string").alias("event_id"),
        F.lit(None).cast("string").alias("user_anonymous_id"),
        F.try_variant_get(o, "$.customer.id", "string").alias("user_id"),
        parse_event_time(F.try_variant_get(o, "$.created_at", "string")).alias("timestamp"),
        F.lit("purchase").alias("event_type"),
        F.lit("shopify").alias("source_platform"),
        F.lit(None).cast("string").alias("marketing_channel"),
        F.lit(None).cast("string").alias("campaign_id"),
        revenue.alias("revenue_usd"),
        F.to_json(F.struct(o.alias("raw"))).alias("properties"),
        "shop_domain",
        *keep,
    )


def advanced_cursors(cursors: DataFrame, kept: DataFrame) -> DataFrame:
    """Each shop's new cursor: the greatest kept order id, else its saved cursor."""
    newest = kept.groupBy("shop_domain").agg(F.max("order_id").alias("_newest"))
    shops = cursors.select("shop_domain", "connector", "since_id").join(newest, "shop_domain", "full_outer")
    return shops.select(
        "shop_domain",
        F.coalesce(F.col("connector"), F.lit("shopify")).alias("connector"),
        F.coalesce(F.col("_newest"), F.col("since_id")).alias("since_id"),
    )


def sync_orders(pages: DataFrame, cursors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Purchase events for the orders after each shop's cursor, and the advanced cursors."""
    kept = latest_copy(orders_after_cursor(flatten_orders(pages), cursors))
    events = orders_to_events(kept).select(*CANONICAL_COLUMNS, "shop_domain")
    return events, advanced_cursors(cursors, kept)


def sync_daily_runs(pages: DataFrame, cursors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What one run for each UTC date of the pages does, each starting at the cursor that the one before it saved.

    Returns the purchase events with their ``run_date``, and the runs: pages, new orders, revenue and cursors per shop. A
    cursor only moves forward, so a run starts at the greatest order id of all earlier dates, or at the saved cursor if
    that is greater, and all runs that are due are planned as one.
    """
    run = ["shop_domain", "run_date"]
    dates = pages.select("shop_domain", "page_id", utc_date("fetched_at").alias("run_date"))
    orders = flatten_orders(pages).withColumns({"order_id": F.try_variant_get("order", "$.id", "bigint"), "run_date": utc_date("fetched_at")})
    newest = orders.groupBy(*run).agg(F.max("order_id").alias("newest"))
    earlier = Window.partitionBy("shop_domain").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    runs = dates.groupBy(*run).agg(F.count("*").alias("pages")).join(newest, run, "left").join(cursors.select("shop_domain", "since_id"), "shop_domain", "left")
    runs = runs.withColumn("cursor_before", F.greatest("since_id", F.max("newest").over(earlier)))
    runs = broadcast_if_small(runs.select(*run, "pages", "cursor_before", F.greatest("cursor_before", "newest").alias("cursor_after")))
    kept = orders.join(runs.select(*run, "cursor_before"), run).where("cursor_before IS NULL OR order_id > cursor_before")
    kept = kept.groupBy(*run, "order_id").agg(F.max_by("order", F.struct("fetched_at", "page_id")).alias("order"))
    events = cut_lineage(orders_to_events(kept, "run_date"))
    added = events.groupBy(*run).agg(F.count("*").alias("new_orders"), F.sum("revenue_usd").alias("revenue"))
    runs = runs.join(added, run, "left").fillna(0, ["new_orders", "revenue"])
    return events, runs.select(*run, "pages", "new_orders", "revenue", "cursor_before", "cursor_after")
