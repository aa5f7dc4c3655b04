"""Property market: flat adverts of a city and its suburbs.

Every analysis starts from the clean listings produced by
:func:`ingest_listings`: rows are validated, ceiling-height typos are
corrected, locality spellings are normalised and each flat gets a type and
a price per square metre.  The reports then answer what a flat is worth
(market value per type, per locality, per distance from the centre), what
a typical flat looks like, and compute the data behind histograms, box
plots, scatter plots and the dashboard cube.

Functions named like the reports take ``(spark, root)``, where ``root`` is
the folder holding ``flat_listings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..functions import dates, text
from ..functions.stats import ratio
from ..operators import charts, clean, enrich, quantiles, tables
from ..sources import read_table

# Distance band edges from the city centre, in metres.
DISTANCE_EDGES = [3000.0, 10000.0, 20000.0]

CLEAN_COLUMNS = [
    "listing_id", "published_on", "last_price", "total_area", "price_per_m2", "rooms",
    "flat_type", "ceiling_height", "floor", "floors_total", "locality",
    "city_centers_nearest", "days_exposition",
]


# Raw measurements carried along for reports and models that need them.
EXTRA_COLUMNS = [
    "living_area", "kitchen_area", "total_images", "balcony", "is_apartment", "studio",
    "open_plan", "airports_nearest", "parks_around3000", "parks_nearest",
    "ponds_around3000", "ponds_nearest",
]


def _flat_type() -> F.Column:
    rooms = F.col("rooms")
    return (
        F.when(F.col("studio") | (rooms == 0), "studio")
        .when(rooms == 1, "1")
        .when(rooms == 2, "2")
        .when(rooms == 3, "3")
        .otherwise("4+")
    )


def validate_listings(raw: DataFrame) -> DataFrame:
    """Raw adverts with ``published_on`` and ``reject_reason`` (NULL for valid rows)."""
    published = dates.parse_iso_date(F.substring("first_day_exposition", 1, 10))
    df = raw.withColumn("published_on", published)
    reason = (
        F.when(F.col("last_price").isNull() | (F.col("last_price") <= 0), "bad_price")
        .when(F.col("total_area").isNull() | (F.col("total_area") <= 0), "bad_area")
        .when(F.col("floor").isNull() | (F.col("floor") < 1), "bad_floor")
        .when(F.col("published_on").isNull(), "bad_date")
    )
    return df.withColumn("reject_reason", reason)


def correct_listings(valid: DataFrame) -> DataFrame:
    """Apply corrections and derived columns to validated adverts."""
    ch = F.col("ceiling_height")
    ch = F.when(ch.between(20, 45), ch / 10.0).otherwise(ch)
    ch = F.when(ch.between(2, 6), ch)
    return valid.select(
        "listing_id", "published_on", "last_price", "total_area",
        ratio("last_price", "total_area").alias("price_per_m2"),
        "rooms", _flat_type().alias("flat_type"), ch.alias("ceiling_height"),
        "floor", "floors_total", text.locality("locality_name").alias("locality"),
        "city_centers_nearest", "days_exposition", *EXTRA_COLUMNS,
    )


def ingest_listings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw adverts into (clean listings, quarantined rows with their reason)."""
    checked = validate_listings(raw)
    good = correct_listings(checked.where(F.col("reject_reason").isNull()))
    bad = checked.where(F.col("reject_reason").isNotNull()).drop("published_on")
    return good, bad


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    """The clean listings every property report reads."""
    return ingest_listings(read_table(spark, root, "flat_listings"))[0]


# ---------------------------------------------------------------- jobs that write


def write_clean_listings(spark: SparkSession, root: str, out: str) -> dict[str, str]:
    """Read raw adverts, write the clean listings table and the quarantine table."""
    good, bad = ingest_listings(read_table(spark, root, "flat_listings"))
    paths = {"listings": f"{out}/listings", "quarantine": f"{out}/quarantine"}
    tables.write_version(good, paths["listings"], ["listing_id"])
    bad.write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def listings_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate and correct raw adverts; write clean listings and quarantine."""
    out = session.fresh_dir(spark, "listings_ingest")
    paths = write_clean_listings(spark, root, out)
    return tables.read_latest(spark, paths["listings"]).select(*CLEAN_COLUMNS)


def merge_listings(spark: SparkSession, table: str, batch_raw: DataFrame) -> int:
    """Merge a delivered batch of raw adverts into the listings table by listing_id.

    Rejected batch rows leave the table unchanged; nothing is deleted.
    The merge writes a new committed version, so a failed run leaves the
    previous version readable, and re-running the batch changes nothing.
    """
    good, _ = ingest_listings(batch_raw)
    return tables.upsert(spark, table, good, ["listing_id"])


def listings_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Load adverts published before 2018, then merge the full delivery into them."""
    raw = read_table(spark, root, "flat_listings")
    table = f"{session.fresh_dir(spark, 'listings_upsert')}/listings"
    first, _ = ingest_listings(raw.where(F.col("first_day_exposition") < "2018-01-01"))
    tables.write_version(first, table, ["listing_id"])
    merge_listings(spark, table, raw)
    return tables.read_latest(spark, table).select(*CLEAN_COLUMNS)


def property_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard table of market value per locality and flat type, written as Parquet."""
    good, bad = ingest_listings(read_table(spark, root, "flat_listings"))
    out = session.fresh_dir(spark, "property_dashboard")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    dash = dashboard_by_locality_type(good)
    dash.write.mode("overwrite").parquet(f"{out}/dashboard")
    return spark.read.parquet(f"{out}/dashboard")


def dashboard_by_locality_type(listings: DataFrame) -> DataFrame:
    g = quantiles.summarise(
        listings, ["locality", "flat_type"],
        listings=F.count(F.lit(1)),
        median_price=("last_price", 0.5),
        median_price_per_m2=("price_per_m2", 0.5),
        median_area=("total_area", 0.5),
        mean_days_exposition=F.avg("days_exposition"),
    )
    w = Window.partitionBy("locality")
    return g.withColumn("share_of_locality", F.col("listings") / F.sum("listings").over(w))


# ---------------------------------------------------------------- row-level reports


def price_per_m2(spark: SparkSession, root: str) -> DataFrame:
    return clean_listings(spark, root).select(
        "listing_id", "price_per_m2",
        ratio("living_area", "total_area").alias("living_share"),
        ratio("kitchen_area", "total_area").alias("kitchen_share"),
    )


def listing_calendar(spark: SparkSession, root: str) -> DataFrame:
    df = enrich.add_calendar(clean_listings(spark, root), "published_on")
    return df.select("listing_id", "published_on", "year", "quarter", "month", "week_start",
                     "iso_weekday")


def distance_bands(spark: SparkSession, root: str) -> DataFrame:
    df = enrich.add_bands(clean_listings(spark, root), "city_centers_nearest", DISTANCE_EDGES)
    return df.select("listing_id", "city_centers_nearest", "band", "band_low", "band_high")


def fill_missing_params(spark: SparkSession, root: str) -> DataFrame:
    df = clean_listings(spark, root).select("listing_id", "locality", "ceiling_height")
    out = clean.fill_missing(df, "ceiling_height", ["locality"])
    return out.select("listing_id", "ceiling_height", "filled")


def trim_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    df = clean_listings(spark, root).select("listing_id", "locality", "price_per_m2")
    return clean.trim_outliers(df, "price_per_m2", ["locality"], 0.01, 0.99)


# ---------------------------------------------------------------- market value


def market_value_by_type(spark: SparkSession, root: str) -> DataFrame:
    df = clean_listings(spark, root)
    return quantiles.summarise(
        df, ["flat_type"],
        listings=F.count(F.lit(1)),
        mean_price=F.avg("last_price"),
        q1_price=("last_price", 0.25),
        median_price=("last_price", 0.5),
        q3_price=("last_price", 0.75),
        market_value=("price_per_m2", 0.5),
    )


def typical_flat(spark: SparkSession, root: str) -> DataFrame:
    df = clean_listings(spark, root)
    return quantiles.summarise(
        df, ["locality"],
        listings=F.count(F.lit(1)),
        median_area=("total_area", 0.5),
        median_ceiling=("ceiling_height", 0.5),
        median_price=("last_price", 0.5),
        median_centre_distance=("city_centers_nearest", 0.5),
        mode_rooms=F.mode("rooms", True).cast("int"),
        mode_floors_total=F.mode("floors_total", True).cast("int"),
    )


def distance_profile(spark: SparkSession, root: str) -> DataFrame:
    df = clean_listings(spark, root).withColumn(
        "band", enrich.band_of("city_centers_nearest", DISTANCE_EDGES)
    )
    g = quantiles.summarise(
        df, ["band"],
        listings=F.count(F.lit(1)),
        median_price=("last_price", 0.5),
        median_price_per_m2=("price_per_m2", 0.5),
        median_area=("total_area", 0.5),
    )
    # innermost populated band: a window over the handful of band rows
    inner = F.first("median_price_per_m2", ignorenulls=False).over(
        Window.orderBy(F.col("band").asc_nulls_last()).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    return g.withColumn(
        "relative_price",
        F.when(F.col("band").isNotNull(), ratio(F.col("median_price_per_m2"), inner)),
    )


def price_histogram(spark: SparkSession, root: str) -> DataFrame:
    return charts.histogram(clean_listings(spark, root), "price_per_m2", 20)


def price_boxplot(spark: SparkSession, root: str) -> DataFrame:
    return charts.boxplot(clean_listings(spark, root), "price_per_m2", ["flat_type"])


def area_price_scatter(spark: SparkSession, root: str) -> DataFrame:
    df = clean_listings(spark, root).select("listing_id", "total_area", "last_price")
    sample = charts.hash_sample(df, "listing_id", 500)
    fit = charts.linear_fit(df, "total_area", "last_price")
    return sample.crossJoin(F.broadcast(fit))


def property_cube(spark: SparkSession, root: str) -> DataFrame:
    df = clean_listings(spark, root).withColumn(
        "band", enrich.band_of("city_centers_nearest", DISTANCE_EDGES)
    )
    # each advert counts once at every level; a set bit of the level leaves out a dimension
    dims = ["locality", "flat_type", "band"]
    level = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("level")
    rows = df.select(*dims, "price_per_m2", "last_price", level)
    rows = rows.withColumns({
        d: F.when(F.col("level").bitwiseAND(bit) == 0, F.col(d)) for d, bit in zip(dims, (4, 2, 1))
    })
    return quantiles.summarise(
        rows, ["level", "locality", "flat_type", "band"],
        listings=F.count(F.lit(1)),
        median_price_per_m2=("price_per_m2", 0.5),
        median_price=("last_price", 0.5),
    )


def exposure_time(spark: SparkSession, root: str) -> DataFrame:
    df = clean_listings(spark, root).select(
        F.year("published_on").alias("year"), "days_exposition"
    )
    days = F.col("days_exposition")
    fences = df.agg(
        quantiles.exact(days, 0.25).alias("_q1"), quantiles.exact(days, 0.75).alias("_q3")
    ).select(
        (F.col("_q1") - 1.5 * (F.col("_q3") - F.col("_q1"))).alias("_lo"),
        (F.col("_q3") + 1.5 * (F.col("_q3") - F.col("_q1"))).alias("_hi"),
    )
    df = df.crossJoin(F.broadcast(fences))  # one row of overall fences
    return quantiles.summarise(
        df, ["year"],
        closed_listings=F.count(days),
        open_listings=F.count_if(days.isNull()),
        mean_days=F.avg(days),
        median_days=(days, 0.5),
        q1_days=(days, 0.25),
        q3_days=(days, 0.75),
        quick=F.count_if(days < F.col("_lo")),
        slow=F.count_if(days > F.col("_hi")),
    )


PRICE_FACTORS = ["total_area", "living_area", "kitchen_area", "rooms", "city_centers_nearest"]


def price_drivers(spark: SparkSession, root: str) -> DataFrame:
    df = clean_listings(spark, root)
    pieces = ", ".join(f"'{f}', cast({f} as double)" for f in PRICE_FACTORS)
    long = df.select(
        F.col("last_price").cast("double").alias("y"),
        F.expr(f"stack({len(PRICE_FACTORS)}, {pieces}) as (factor, x)"),
    )
    # a factor without any value keeps its row, with no pairs
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    long = long.select("factor", F.when(both, F.col("x")).alias("x"), F.when(both, F.col("y")).alias("y"))
    s = long.groupBy("factor").agg(
        F.count("x").alias("pairs"),
        F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"),
        F.covar_samp("x", "y").alias("cxy"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return s.select(
        "factor", "pairs",
        F.when(ok, F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation"),
    )


def floor_position_prices(spark: SparkSession, root: str) -> DataFrame:
    df = clean_listings(spark, root)
    pos = (
        F.when(F.col("floor") == 1, "first")
        .when(F.col("floor") == F.col("floors_total"), "last")
        .when(F.col("floors_total").isNotNull(), "other")
        .otherwise("unknown")
    )
    df = df.withColumn("position", pos)
    return quantiles.summarise(
        df, ["position"],
        listings=F.count(F.lit(1)),
        mean_price_per_m2=F.avg("price_per_m2"),
        median_price_per_m2=("price_per_m2", 0.5),
    )


def locality_price_ranking(spark: SparkSession, root: str) -> DataFrame:
    df = clean_listings(spark, root).where(F.col("locality").isNotNull())
    g = quantiles.summarise(
        df, ["locality"],
        listings=F.count(F.lit(1)),
        mean_price_per_m2=F.avg("price_per_m2"),
        median_price_per_m2=("price_per_m2", 0.5),
    )
    top = g.withColumn(
        "size_rank",
        F.row_number().over(Window.orderBy(F.desc("listings"), F.asc("locality"))).cast("int"),
    ).where(F.col("size_rank") <= 10)
    return top.withColumn(
        "price_rank",
        F.row_number().over(Window.orderBy(F.desc("mean_price_per_m2"), F.asc("size_rank"))).cast("int"),
    ).select("locality", "size_rank", "listings", "mean_price_per_m2", "median_price_per_m2",
             "price_rank")


def main_locality(listings: DataFrame) -> DataFrame:
    """One row: the locality with most listings, ties to the smaller name."""
    counts = listings.where(F.col("locality").isNotNull()).groupBy("locality").count()
    return counts.orderBy(F.desc("count"), F.asc("locality")).limit(1).select("locality")


def center_price_by_km(spark: SparkSession, root: str) -> DataFrame:
    df = clean_listings(spark, root)
    city = main_locality(df)
    rows = df.join(F.broadcast(city), "locality", "left_semi").where(
        F.col("city_centers_nearest").isNotNull()
    )
    rows = rows.withColumn("km", F.floor(F.col("city_centers_nearest") / 1000).cast("int"))
    return quantiles.summarise(
        rows, ["km"],
        listings=F.count(F.lit(1)),
        mean_price_per_m2=F.avg("price_per_m2"),
        median_price=("last_price", 0.5),
    )


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return clean.profile_columns(read_table(spark, root, "flat_listings"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    g = clean_listings(spark, root).groupBy("flat_type").agg(
        F.count(F.lit(1)).alias("listings"),
        quantiles.approx("price_per_m2", probs, 10000).alias("_vals"),
    )
    qs = F.array(*[F.lit(p) for p in probs])
    return g.select(
        "flat_type",
        F.explode(F.arrays_zip(qs.alias("q"), F.col("_vals").alias("value"))).alias("z"),
        "listings",
    ).select("flat_type", F.col("z.q").alias("q"), F.col("z.value").alias("value"), "listings")


def listing_normalize(spark: SparkSession, root: str) -> DataFrame:
    # normalise each distinct spelling once, after the counting shuffle
    counts = read_table(spark, root, "flat_listings").groupBy(
        F.col("locality_name").alias("raw_name")
    ).agg(F.count(F.lit(1)).alias("adverts"))
    return counts.select("raw_name", text.locality("raw_name").alias("locality"), "adverts")


DEDUPE_KEYS = ["locality", "total_area", "rooms", "floor", "floors_total", "last_price",
               "city_centers_nearest"]


def listing_dedupe(spark: SparkSession, root: str) -> DataFrame:
    df = clean_listings(spark, root)
    g = df.groupBy(*DEDUPE_KEYS).agg(
        F.min(F.struct("published_on", "listing_id")).alias("_first"),
        F.count(F.lit(1)).alias("copies"),
        F.min("published_on").alias("first_published"),
        F.max("published_on").alias("last_published"),
    )
    return g.select(F.col("_first.listing_id").alias("kept_id"), "copies", "first_published",
                    "last_published")


def listing_price_dynamics(spark: SparkSession, root: str) -> DataFrame:
    """Median price per square metre by flat type and month of publication, with its monthly change."""
    df = clean_listings(spark, root).select(
        "flat_type", dates.month_start("published_on").alias("month"), "price_per_m2"
    )
    by = ["flat_type", "month"]
    medians = quantiles.ranked_exact(df, "price_per_m2", by, {"median_price_per_m2": 0.5})
    monthly = df.groupBy(*by).agg(F.count(F.lit(1)).alias("listings")).join(medians, by, "left")
    order = Window.partitionBy("flat_type").orderBy("month")
    follows = F.lag("month").over(order) == F.add_months("month", -1)
    before = F.when(follows, F.lag("median_price_per_m2").over(order))
    return monthly.select(*by, "listings", "median_price_per_m2", (F.col("median_price_per_m2") / before - 1).alias("change"))


# ---------------------------------------------------------------- appraisal and growing dashboard


def open_listing_appraisal(spark: SparkSession, root: str) -> DataFrame:
    """Market value of every flat still for sale, by sold flats of its locality, type and distance band; written as a table."""
    good, bad = ingest_listings(read_table(spark, root, "flat_listings"))
    out = session.fresh_dir(spark, "open_listing_appraisal")
    bad.write.parquet(f"{out}/quarantine")
    kind = ["locality", "flat_type", "band"]
    good = good.withColumn("band", enrich.band_of("city_centers_nearest", DISTANCE_EDGES))
    sold = quantiles.summarise(
        good.where(F.col("days_exposition").isNotNull()), kind, comparables=F.count("*"), typical=("price_per_m2", 0.5)
    )
    priced = clean.join_group_stats(good.where(F.col("days_exposition").isNull()), sold, kind)
    value = F.col("total_area") * F.col("typical")
    priced.select(
        "listing_id", F.col("last_price").alias("asking_price"), F.coalesce("comparables", F.lit(0)).cast("long").alias("comparables"),
        value.alias("market_value"), (F.col("last_price") / value - 1).alias("deviation"),
    ).write.parquet(f"{out}/appraisal")
    return spark.read.parquet(f"{out}/appraisal")


PERIOD_FILTERS = ["quarter", "locality", "flat_type", "band"]


def add_to_summaries(raw: DataFrame, path: str) -> None:
    """Summarise a delivery of raw adverts and add it to the summaries at ``path``.

    A summary has the number of listings and a mergeable sketch of their prices
    for each quarter, locality, flat type and band.  Earlier deliveries are
    neither read nor changed.  Rejected adverts go to ``<path>_quarantine``.
    """
    good, bad = ingest_listings(raw)
    bad.write.mode("append").parquet(f"{path}_quarantine")
    cells = good.withColumns({
        "quarter": F.trunc("published_on", "quarter"), "band": enrich.band_of("city_centers_nearest", DISTANCE_EDGES)
    }).groupBy(*PERIOD_FILTERS).agg(
        F.count("*").alias("listings"),
        F.kll_sketch_agg_double("price_per_m2", SKETCH_SIZE).alias("values"),
        F.kll_sketch_agg_double("last_price", SKETCH_SIZE).alias("prices"),
    )
    cells.write.mode("append").parquet(path)


#: Size of the price sketches; medians are then off by about half a percent of a row's listings at most.
SKETCH_SIZE = 800


def value_by_period(summaries: DataFrame) -> DataFrame:
    """Listings and typical prices for each combination of the dashboard's filters, from summaries alone."""
    levels = summaries.cube(*PERIOD_FILTERS).agg(
        F.grouping_id().cast("int").alias("level"), F.sum("listings").alias("listings"),
        F.kll_merge_agg_double("values", SKETCH_SIZE).alias("values"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"),
    )
    median = lambda sketch: F.kll_sketch_get_quantile_double(sketch, F.lit(0.5))
    return levels.select("level", *PERIOD_FILTERS, "listings", median("values").alias("market_value"), median("prices").alias("median_price"))


def market_value_periods(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard of market value by quarter and every filter, from summaries of two deliveries."""
    raw = read_table(spark, root, "flat_listings")
    out = session.fresh_dir(spark, "market_value_periods")
    early = F.coalesce(F.col("first_day_exposition") < "2018-01-01", F.lit(False))
    for delivery in (raw.where(early), raw.where(~early)):
        add_to_summaries(delivery, f"{out}/summaries")
    value_by_period(spark.read.parquet(f"{out}/summaries")).write.parquet(f"{out}/dashboard")
    return spark.read.parquet(f"{out}/dashboard")


QUERIES = [
    "open_listing_appraisal", "market_value_periods",
    "listings_ingest", "listings_upsert", "property_dashboard", "price_per_m2",
    "listing_calendar", "distance_bands", "fill_missing_params", "trim_price_outliers",
    "market_value_by_type", "typical_flat", "distance_profile", "price_histogram",
    "price_boxplot", "area_price_scatter", "property_cube", "exposure_time", "price_drivers",
    "floor_position_prices", "locality_price_ranking", "center_price_by_km", "column_profile",
    "approx_price_quantiles", "listing_normalize", "listing_dedupe",
    "listing_price_dynamics",
]
