"""Learned models: flat prices, paying players and startup closure.

All three use Spark MLlib, so feature building, training and scoring run
on the executors.  Features are built with DataFrame aggregations (one
row per flat, player or company) before the pipeline sees them.

Functions named like the reports take ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..sources import read_table
from . import funding, property as prop


def _encoded(cats: list[str], nums: list[str]) -> list:
    # one indexer and one encoder for all columns: a single pass over the rows
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats],
                      handleInvalid="keep"),
    ]
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + nums, outputCol="raw_features",
                                  handleInvalid="keep"))
    return stages


def _materialised(df: DataFrame) -> DataFrame:
    """Write the feature rows once to the shared folder; every fit stage reads them from there."""
    session.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _fill(df: DataFrame, cols: list[str], value: float = -1.0) -> DataFrame:
    """Missing numbers become ``value`` plus a 0/1 missing flag the model can use."""
    for c in cols:
        df = df.withColumn(f"{c}_missing", F.col(c).isNull().cast("double")).withColumn(
            c, F.coalesce(F.col(c).cast("double"), F.lit(value))
        )
    return df


# ---------------------------------------------------------------- flat prices


# A locality's typical price leans on the overall one as if that were this many adverts.
PRIOR_ADVERTS = 5.0
_FLAT_NUMBERS = ["rooms", "ceiling_height", "floors_total", "floor"]
_FLAT_FEATURES = ["typical", "km_off", "km_off_typical", "km_missing", "log_area",
                  *_FLAT_NUMBERS, *(f"{c}_missing" for c in _FLAT_NUMBERS)]


def held_out(listing_id) -> F.Column:
    return (listing_id % 5) == 0


def flat_features(listings: DataFrame, train: DataFrame) -> DataFrame:
    """``listings`` with the numbers a price is learned from, all of them filled.

    ``typical`` is the median log price per m2 of the locality in ``train``,
    drawn towards the overall one; a locality without adverts there gets the
    overall one.  ``km_off`` says how much farther from the centre a flat is
    than the locality's average flat.
    """
    price, km = F.log("price_per_m2"), F.col("city_centers_nearest") / 1000.0
    stats = [F.percentile_approx(price, 0.5, 10000).alias("median"), F.avg(km).alias("km"), F.count(F.lit(1)).alias("n")]
    overall = train.agg(*stats[:1]).withColumnRenamed("median", "overall")  # one row
    places = train.groupBy(F.col("locality").alias("place")).agg(*stats)
    df = listings.join(places, F.col("locality").eqNullSafe(F.col("place")), "left").crossJoin(F.broadcast(overall))
    n = F.coalesce("n", F.lit(0))
    leaning = (n * F.coalesce("median", F.lit(0.0)) + PRIOR_ADVERTS * F.col("overall")) / (n + PRIOR_ADVERTS)
    df = df.withColumns({
        "typical": leaning,
        "km_off": F.coalesce(km - F.col("km"), F.lit(0.0)),
        "km_missing": km.isNull().cast("double"),
        "log_area": F.log("total_area"),
        "log_price": price,
    }).withColumn("km_off_typical", F.col("km_off") * (F.col("typical") - F.col("overall")))
    return _fill(df, _FLAT_NUMBERS, 0.0).select("listing_id", "total_area", "log_price", *_FLAT_FEATURES)


def flat_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn prices per m2 from four fifths of the clean listings and price the held-out fifth.

    The regression's Huber loss keeps mistyped prices from bending it, so it
    learns from every advert.
    """
    listings = prop.clean_listings(spark, root)
    df = _materialised(flat_features(listings, listings.where(~held_out(F.col("listing_id")))))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=_FLAT_FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_price", loss="huber", maxIter=200),
    ]).fit(df.where(~held_out(F.col("listing_id"))))
    priced = model.transform(df.where(held_out(F.col("listing_id"))))
    return priced.select("listing_id", (F.col("total_area") * F.exp("prediction")).alias("predicted_price"))


def baseline_flat_price(spark: SparkSession, root: str) -> DataFrame:
    """Baseline estimate: area times the training median price per m2 of the locality."""
    listings = prop.clean_listings(spark, root)
    train = listings.where(~held_out(F.col("listing_id")))
    loc = train.groupBy("locality").agg(F.percentile("price_per_m2", F.lit(0.5)).alias("_m"))
    overall = train.agg(F.percentile("price_per_m2", F.lit(0.5)).alias("_o"))
    test = listings.where(held_out(F.col("listing_id")))
    df = test.join(loc, test["locality"].eqNullSafe(loc["locality"]), "left").crossJoin(F.broadcast(overall))
    return df.select("listing_id", (F.col("total_area") * F.coalesce("_m", "_o")).alias("baseline_price"))


# ---------------------------------------------------------------- paying players


def player_features(gamers: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per player; ``tenure_days`` runs to the latest registration in the table."""
    latest = gamers.agg(F.max(F.to_date("registered_at")).alias("latest"))  # one row
    valid = purchases.where(F.col("amount").isNotNull() & (F.col("amount") > 0))
    buying = valid.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("amount").alias("amount"),
        F.count_distinct("item_code").alias("items"),
        F.avg(F.col("seller_id").isNotNull().cast("double")).alias("traded_share"),
    )
    df = gamers.join(buying, "player_id", "left").crossJoin(F.broadcast(latest)).withColumns({
        "purchases": F.log1p(F.coalesce("purchases", F.lit(0)).cast("double")),
        "amount": F.log1p(F.coalesce("amount", F.lit(0.0))),
        "items": F.coalesce("items", F.lit(0)).cast("double"),
        "traded_share": F.coalesce("traded_share", F.lit(0.0)),
        "tenure_days": F.datediff("latest", F.to_date("registered_at")).cast("double"),
        "label": F.col("payer").cast("double"),
    })
    return df.fillna("unknown", subset=["race", "char_class", "gender", "server"])


def payer_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each player pays real money; one fifth of players held out."""
    df = player_features(read_table(spark, root, "gamers"), read_table(spark, root, "item_purchases"))
    df = _materialised(df.withColumn("held_out", (F.xxhash64("player_id") % 5) == 0))
    nums = ["purchases", "amount", "items", "traded_share", "tenure_days"]
    stages = _encoded(["race", "char_class", "gender", "server"], nums) + [
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]
    model = Pipeline(stages=stages).fit(df.where(~F.col("held_out")))
    scored = model.transform(df)
    return scored.select(
        "player_id", F.col("payer").cast("int").alias("payer"),
        vector_to_array("probability")[1].alias("payer_score"), "held_out",
    )


# ---------------------------------------------------------------- startup closure


#: Statuses that end a startup's life on its own; operating ones may still close.
FINAL_STATUSES = ["acquired", "closed", "ipo"]


def startup_features(spark: SparkSession, root: str) -> DataFrame:
    companies = funding.company_table(spark, root)
    rounds = funding.clean_rounds(spark, root).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.sum("raised").alias("raised"),
        F.count_distinct("round_type").alias("round_types"),
        F.min(F.year("funded_at")).alias("first_round_year"),
        F.max(F.year("funded_at")).alias("last_round_year"),
    )
    acq = read_table(spark, root, "acquisitions")
    bought = acq.groupBy(F.col("acquiring_company_id").alias("company_id")).agg(
        F.count(F.lit(1)).alias("acquisitions_made")
    )
    df = companies.join(rounds, "company_id", "left").join(bought, "company_id", "left").withColumns({
        "rounds": F.coalesce("rounds", F.lit(0)).cast("double"),
        "raised": F.log1p(F.coalesce("raised", F.lit(0.0))),
        "round_types": F.coalesce("round_types", F.lit(0)).cast("double"),
        "acquisitions_made": F.coalesce("acquisitions_made", F.lit(0)).cast("double"),
        "founded_year": F.year("founded_at").cast("double"),
        "country": F.col("country"),
    })
    df = _fill(df, ["first_round_year", "last_round_year", "founded_year"], 0.0)
    return df.withColumn("label", (F.col("status") == "closed").cast("double"))


def startup_outcome_pipeline() -> Pipeline:
    """Closure classifier over the rows of :func:`startup_features`."""
    nums = ["rounds", "raised", "round_types", "acquisitions_made", "founded_year", "founded_year_missing",
            "first_round_year", "first_round_year_missing", "last_round_year", "last_round_year_missing"]
    stages = _encoded(["category", "country"], nums) + [
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100),
    ]
    return Pipeline(stages=stages)


def startup_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn from startups with a final outcome which ones close, and score the operating ones."""
    df = _materialised(startup_features(spark, root))
    model = startup_outcome_pipeline().fit(df.where(F.col("status").isin(FINAL_STATUSES)))
    scored = model.transform(df.where(F.col("status") == "operating"))
    return scored.select("company_id", "category", "country",
                         vector_to_array("probability")[1].alias("close_score"))


QUERIES = ["flat_price_model", "payer_propensity_model", "startup_outcome_model"]
