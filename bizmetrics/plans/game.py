"""Online game item shop: who pays, who buys, what sells, what looks wrong.

A valid purchase has an amount that is not NULL and above 0.  Purchases
are joined to players (``gamers``) and the catalogue (``game_items``)
after they are aggregated per player or per item wherever possible, so a
join never sees more rows than it must.  One item makes most purchases,
so nothing here groups rows of one item into a single task: per-item
quantiles use the range-ranked exact operator and the catalogue join is a
lookup that Spark broadcasts after measuring it.

Functions named like the reports take ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..functions import dates
from ..functions.stats import ratio
from ..operators import baskets, charts, enrich, quantiles, shifts
from ..sources import read_table


def _valid(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("amount").isNotNull() & (F.col("amount") > 0))


def _purchases(spark, root):
    return read_table(spark, root, "item_purchases")


def _gamers(spark, root):
    return read_table(spark, root, "gamers")


def per_player(valid: DataFrame) -> DataFrame:
    """Valid purchases aggregated per player (map-side combined before the shuffle)."""
    return valid.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("amount")
    )


# ---------------------------------------------------------------- load


def load_purchases(purchases: DataFrame, gamers: DataFrame, items: DataFrame):
    """Parse dates and times and check references; return (clean, quarantine)."""
    parsed = purchases.withColumn("purchased_on", dates.parse_game_date("purchase_date"))
    known_players = gamers.select("player_id", F.lit(True).alias("known_player"))
    known_items = items.select("item_code", F.lit(True).alias("known_item"))
    good = (
        parsed.where(F.col("purchased_on").isNotNull())
        .join(known_players, "player_id", "left")
        .join(known_items, "item_code", "left")
        .select(
            "transaction_id", "player_id", "item_code", "purchased_on",
            dates.at_time(F.col("purchased_on"), "purchase_time").alias("purchased_at"),
            "amount",
            F.col("seller_id").isNotNull().alias("from_player"),
            F.coalesce("known_player", F.lit(False)).alias("known_player"),
            F.coalesce("known_item", F.lit(False)).alias("known_item"),
        )
    )
    bad = parsed.where(F.col("purchased_on").isNull()).drop("purchased_on").withColumn(
        "reject_reason", F.lit("bad_date")
    )
    return good, bad


def game_db_load(spark: SparkSession, root: str) -> DataFrame:
    """Load players, items and purchases; write clean tables and the quarantine."""
    gamers, items = _gamers(spark, root), read_table(spark, root, "game_items")
    good, bad = load_purchases(_purchases(spark, root), gamers, items)
    out = session.fresh_dir(spark, "game_db_load")
    gamers.write.mode("overwrite").parquet(f"{out}/players")
    items.write.mode("overwrite").parquet(f"{out}/items")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    good.write.mode("overwrite").partitionBy("purchased_on").parquet(f"{out}/purchases")
    return spark.read.parquet(f"{out}/purchases").select(
        "transaction_id", "player_id", "item_code", "purchased_on", "purchased_at", "amount",
        "from_player", "known_player", "known_item",
    )


# ---------------------------------------------------------------- payers and buyers


def payer_share(spark: SparkSession, root: str) -> DataFrame:
    g = _gamers(spark, root)
    return g.rollup("race", "server").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("payer") == 1).alias("payers"),
    ).select("level", "race", "server", "players", "payers",
             ratio("payers", "players").alias("payer_share"))


def buyer_profile(spark: SparkSession, root: str) -> DataFrame:
    spend = per_player(_valid(_purchases(spark, root)))
    df = _gamers(spark, root).select("player_id", "race", "payer").join(spend, "player_id", "left")
    g = df.groupBy("race", "payer").agg(
        F.count(F.lit(1)).alias("players"),
        F.count("purchases").alias("buyers"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
    )
    return g.select(
        "race", "payer", "players", "buyers", "purchases", "amount",
        ratio("purchases", "buyers").alias("purchases_per_buyer"),
        ratio("amount", "buyers").alias("amount_per_buyer"),
        ratio("amount", "players").alias("amount_per_player"),
    )


def top_buyer_groups(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    spend = per_player(_valid(_purchases(spark, root)))
    df = _gamers(spark, root).select("player_id", "race", "char_class").join(
        spend, "player_id", "left"
    )
    g = df.groupBy("race", "char_class").agg(
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("long").alias("purchases")
    )
    # windows over the small table of groups
    everything = Window.partitionBy(F.lit(1))
    ranked = g.select(
        "race", "char_class", "purchases",
        ratio(F.col("purchases"), F.sum("purchases").over(everything)).alias("share"),
        F.rank().over(Window.orderBy(F.desc("purchases"))).cast("int").alias("rank"),
    )
    return ranked.where(F.col("rank") <= k)


def game_monetisation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per race: payers, buyers and spending; also written as a report table."""
    report = monetisation_by_race(_gamers(spark, root), _purchases(spark, root))
    out = session.fresh_dir(spark, "game_monetisation_report")
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def monetisation_by_race(gamers: DataFrame, purchases: DataFrame) -> DataFrame:
    spend = per_player(_valid(purchases))
    df = gamers.select("player_id", "race", "payer").join(spend, "player_id", "left")
    g = df.groupBy("race").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("payer") == 1).alias("payers"),
        F.count("purchases").alias("buyers"),
        F.count_if(F.col("purchases").isNotNull() & (F.col("payer") == 1)).alias("_paying_buyers"),
        F.coalesce(F.sum("purchases"), F.lit(0)).cast("long").alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
    )
    return g.select(
        "race", "players", "payers", ratio("payers", "players").alias("payer_share"),
        "buyers", ratio("buyers", "players").alias("buyer_share"),
        ratio("_paying_buyers", "buyers").alias("paying_buyer_share"),
        "purchases", "amount",
        ratio("purchases", "buyers").alias("purchases_per_buyer"),
        ratio("amount", "buyers").alias("amount_per_buyer"),
    )


def player_spend_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per buyer per payer value, from a histogram of per-buyer counts.

    Buyers are first reduced to a histogram (payer, purchases per buyer,
    buyers with that count).  Quantiles and the top-decile share are read
    from the histogram, so no window ever holds all buyers of a group.
    """
    spend = per_player(_valid(_purchases(spark, root)))
    buyers = _gamers(spark, root).select("player_id", "payer").join(spend, "player_id")
    hist = buyers.groupBy("payer", F.col("purchases").alias("c")).agg(F.count(F.lit(1)).alias("m"))
    w_desc = Window.partitionBy("payer").orderBy(F.desc("c")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = hist.groupBy("payer").agg(
        F.sum("m").alias("buyers"),
        F.sum(F.col("c") * F.col("m")).alias("all_purchases"),
        F.max("c").alias("max_purchases"),
        F.percentile("c", F.lit(0.5), F.col("m")).alias("median_purchases"),
        F.percentile("c", F.lit(0.9), F.col("m")).alias("p90_purchases"),
    )
    top = hist.join(totals.select("payer", "buyers"), "payer").withColumn(
        "_above", F.coalesce(F.sum("m").over(w_desc), F.lit(0))
    ).withColumn(
        "_take",
        F.greatest(F.lit(0), F.least(F.col("m"), F.ceil(F.col("buyers") * 0.1) - F.col("_above"))),
    )
    top = top.groupBy("payer").agg(F.sum(F.col("_take") * F.col("c")).alias("_top"))
    out = totals.join(top, "payer")
    return out.select(
        "payer", F.col("buyers").cast("long").alias("buyers"),
        ratio("all_purchases", "buyers").alias("mean_purchases"),
        F.col("median_purchases").cast("double").alias("median_purchases"),
        F.col("p90_purchases").cast("double").alias("p90_purchases"),
        F.col("max_purchases").cast("long").alias("max_purchases"),
        ratio("_top", "all_purchases").alias("top_decile_share"),
    )


# ---------------------------------------------------------------- items


def item_sales_structure(spark: SparkSession, root: str) -> DataFrame:
    valid = _valid(_purchases(spark, root))
    per_item = valid.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("amount").alias("amount"),
        F.count_distinct("player_id").alias("buyers"),
    )
    totals = valid.agg(
        F.count(F.lit(1)).alias("_sales"),
        F.sum("amount").alias("_amount"),
        F.count_distinct("player_id").alias("_buyers"),
    )
    items = read_table(spark, root, "game_items").select("item_code", "item_name")
    df = items.join(per_item, "item_code", "full").crossJoin(F.broadcast(totals))  # one row
    return df.select(
        "item_code", "item_name",
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        ratio(F.coalesce("sales", F.lit(0)), F.col("_sales")).alias("sales_share"),
        ratio(F.coalesce("amount", F.lit(0.0)), F.col("_amount")).alias("amount_share"),
        ratio(F.coalesce("buyers", F.lit(0)), F.col("_buyers")).alias("buyer_share"),
    )


def item_category_structure(spark: SparkSession, root: str) -> DataFrame:
    valid = _valid(_purchases(spark, root))
    items = read_table(spark, root, "game_items").select("item_code", "category")
    df = (
        valid.join(_gamers(spark, root).select("player_id", "payer"), "player_id")
        .join(items, "item_code", "left")
        .withColumn("category", F.coalesce("category", F.lit("unknown")))
    )
    g = df.groupBy("payer", "category").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("amount"),
        F.count_distinct("player_id").alias("buyers"),
    )
    return g.withColumn(
        "purchase_share", ratio(F.col("purchases"), F.sum("purchases").over(Window.partitionBy("payer")))
    )


def purchase_item_lookup(spark: SparkSession, root: str) -> DataFrame:
    items = read_table(spark, root, "game_items")
    df = enrich.attach_dimension(
        _purchases(spark, root).select("transaction_id", "item_code"),
        items, "item_code", ["item_name", "category"],
    )
    return df.select("transaction_id", "item_code", "item_name", "category", "matched")


def approx_item_reach(spark: SparkSession, root: str) -> DataFrame:
    return _valid(_purchases(spark, root)).groupBy("item_code").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("player_id", 0.01).alias("approx_buyers"),
    )


def purchase_anomalies(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    purchases = _purchases(spark, root)
    q = quantiles.ranked_exact(_valid(purchases), "amount", ["item_code"], {"q1": 0.25, "q3": 0.75})
    fences = q.select(
        "item_code",
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    df = purchases.select("transaction_id", "item_code", "amount").join(fences, "item_code", "left")
    amt = F.col("amount")
    reason = (
        F.when(amt.isNull(), "missing")
        .when(amt <= 0, "non_positive")
        .when(amt < F.col("_lo"), "low")
        .when(amt > F.col("_hi"), "high")
    )
    invalid = amt.isNull() | (amt <= 0)
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "transaction_id", "item_code", "amount", "reason",
        F.when(~invalid, F.col("_lo")).alias("fence_low"),
        F.when(~invalid, F.col("_hi")).alias("fence_high"),
    )


def game_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    valid = _valid(_purchases(spark, root)).withColumn(
        "day", dates.parse_game_date("purchase_date")
    ).where(F.col("day").isNotNull())
    daily = valid.groupBy("day").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("player_id").alias("buyers"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("seller_id").isNotNull()).alias("_traded"),
    )
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    grid = charts.day_grid(bounds.where(F.col("lo").isNotNull()), "lo", "hi")
    df = grid.join(daily, "day", "left")
    return df.select(
        "day",
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
        F.coalesce("amount", F.lit(0.0)).alias("amount"),
        ratio("_traded", "purchases").alias("player_trade_share"),
    )


def item_repeat_purchase(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Per item, the share of buyers who buy it again within ``days`` of their first purchase."""
    valid = _valid(_purchases(spark, root)).select(
        "item_code", "player_id", "transaction_id", dates.parse_game_date("purchase_date").alias("day")
    ).where(F.col("day").isNotNull())
    end = valid.agg(F.max("day").alias("as_of"))
    # the first two purchases of a buyer settle whether they came back in time
    order = Window.partitionBy("item_code", "player_id").orderBy("day", "transaction_id")
    buyers = valid.withColumn("nth", F.row_number().over(order)).where("nth <= 2").groupBy("item_code", "player_id").agg(
        F.min("day").alias("first"), F.max("day").alias("next"), F.count(F.lit(1)).alias("purchases")
    ).crossJoin(F.broadcast(end))  # one row
    observed = F.col("first") <= F.date_sub("as_of", days)
    again = observed & (F.col("purchases") == 2) & (F.col("next") <= F.date_add("first", days))
    per_item = buyers.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(observed).alias("observed"), F.count_if(again).alias("repeat_buyers")
    )
    names = read_table(spark, root, "game_items").select("item_code", "item_name")
    return per_item.join(names, "item_code", "left").select(
        "item_code", "item_name", "buyers", "observed", "repeat_buyers", ratio("repeat_buyers", "observed").alias("repeat_share")
    )


def item_companions(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per item, the ``k`` items whose buyers overlap most with its own (Jaccard similarity)."""
    owners, pairs = baskets.common_owners(_valid(_purchases(spark, root)), "player_id", "item_code")
    of = lambda name: owners.select(F.col("thing").alias(name), F.col("owners").alias(f"{name}_owners"))
    either = F.col("a_owners") + F.col("b_owners") - F.col("common")
    pairs = pairs.join(of("a"), "a").join(of("b"), "b").withColumn("similarity", F.col("common") / either)
    # each pair recommends both of its items
    sides = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    both = pairs.select(sides.alias("s"), "common", "similarity").select("s.*", "common", "similarity")
    rank = F.row_number().over(Window.partitionBy("x").orderBy(F.desc("similarity"), "y"))
    return both.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("x").cast("int").alias("item_code"), "rank", F.col("y").cast("int").alias("companion_code"),
        F.col("common").alias("common_buyers"), "similarity",
    )


def seller_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per item, typical prices between players and in the shop, and how far they lie apart."""
    traded, amount = F.col("seller_id").isNotNull(), F.col("amount")
    valid = _valid(_purchases(spark, root)).select(
        "item_code", F.when(traded, amount).alias("player_amount"), F.when(~traded, amount).alias("shop_amount")
    )
    prices = quantiles.summarise(
        valid, ["item_code"],
        player_sales=F.count("player_amount"),
        shop_sales=F.count("shop_amount"),
        player_price=("player_amount", 0.5),
        shop_price=("shop_amount", 0.5),
    )
    dearer = valid.join(prices.select("item_code", "shop_price"), "item_code").where(
        F.col("player_amount") > F.col("shop_price")
    ).groupBy("item_code").agg(F.count("*").alias("dearer"))
    names = read_table(spark, root, "game_items").select("item_code", "item_name")
    both = F.col("player_price").isNotNull() & F.col("shop_price").isNotNull()
    return prices.join(dearer, "item_code", "left").join(names, "item_code", "left").select(
        "item_code", "item_name", "player_sales", "shop_sales", "player_price", "shop_price",
        (F.col("player_price") / F.col("shop_price") - 1).alias("spread"),
        F.when(both, F.coalesce("dearer", F.lit(0)) / F.col("player_sales")).alias("dearer_share"),
    )


def item_sales_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Per item, the periods in which it sold steadily, to see when sales moved to a new level."""
    sold = _valid(_purchases(spark, root)).withColumn("day", dates.parse_game_date("purchase_date")).where("day is not null")
    daily = session.written(sold.groupBy("item_code", "day").agg(F.count("*").alias("n")), "item_days")
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))  # one row
    # an item has one entry for each day with sales, and gets zeros for the others
    items = daily.groupBy("item_code").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("sales")).crossJoin(F.broadcast(span))
    series = F.transform(F.sequence("first", "last"), lambda day: F.coalesce(F.try_element_at("sales", day), F.lit(0)))
    items = items.select("item_code", F.col("first").alias("start"), series.alias("series"))
    found = items.select("item_code", "start", "series", F.posexplode(shifts.periods(F.col("series"))).alias("at", "p"))
    days = F.col("p.last") - F.col("p.first") + 1
    bought = F.aggregate(F.slice("series", F.col("p.first") + 1, days), F.lit(0).cast("long"), lambda total, n: total + n)
    found = found.select(
        "item_code", (F.col("at") + 1).alias("period"),
        F.date_add("start", F.col("p.first")).alias("first_day"), F.date_add("start", F.col("p.last")).alias("last_day"),
        bought.alias("purchases"), (bought / days).alias("per_day"),
    )
    before = F.lag("per_day").over(Window.partitionBy("item_code").orderBy("period"))
    return found.withColumn("change", ratio(F.col("per_day"), before) - 1)


QUERIES = [
    "item_companions", "seller_price_spread", "item_sales_shifts",
    "game_db_load", "payer_share", "buyer_profile", "top_buyer_groups",
    "game_monetisation_report", "player_spend_distribution", "item_sales_structure",
    "item_category_structure", "purchase_item_lookup", "approx_item_reach",
    "purchase_anomalies", "game_daily_sales",
    "item_repeat_purchase",
]
