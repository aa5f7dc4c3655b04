"""Startup funding market: dynamics, structure, most expensive startups, viability.

Rounds are cleaned as by :func:`load_rounds`: round types are normalised,
rounds naming unknown companies are set aside, and a round entered twice
(same company, date, type and amount, NULLs equal) is flagged on every
copy but the one with the lowest id.  Analyses use known, unrepeated
rounds; an amount of 0 means undisclosed.  A startup's value is the total
it has raised in disclosed rounds.

Functions named like the reports take ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..functions import text
from ..functions.stats import ratio, wilson_lower
from ..operators import chains, enrich, quantiles
from ..sources import read_table

KNOWN_STATUSES = ["operating", "acquired", "closed", "ipo"]
# Edges of the total-funding bands, in US dollars.
VALUE_EDGES = [1_000_000.0, 2_000_000.0, 3_000_000.0, 4_000_000.0]


def load_rounds(rounds: DataFrame, companies: DataFrame) -> DataFrame:
    """Every round with raised (NULL if undisclosed), normalised type and flags."""
    known = companies.select("company_id", F.lit(True).alias("known_company"))
    rt = F.lower(F.trim("round_type"))
    df = rounds.withColumn("round_type", rt).join(known, "company_id", "left")
    same = Window.partitionBy("company_id", "funded_at", "round_type", "raised_amount").orderBy("round_id")
    return df.select(
        "round_id", "company_id", "funded_at", "round_type",
        F.when(F.col("raised_amount") > 0, F.col("raised_amount")).alias("raised"),
        F.coalesce("known_company", F.lit(False)).alias("known_company"),
        (F.row_number().over(same) > 1).alias("repeated"),
    )


def clean_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Rounds analyses use: known companies, each round entered once."""
    df = load_rounds(read_table(spark, root, "funding_rounds"), read_table(spark, root, "companies"))
    return df.where(F.col("known_company") & ~F.col("repeated"))


def company_table(spark: SparkSession, root: str) -> DataFrame:
    """Companies with normalised category, country and status."""
    return read_table(spark, root, "companies").select(
        "company_id", "name",
        text.clean_category("category_code").alias("category"),
        F.coalesce(F.nullif(F.upper(F.trim("country_code")), F.lit("")), F.lit("unknown")).alias("country"),
        F.lower(F.trim("status")).alias("status"),
        "founded_at", "closed_at",
    )


def company_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per company: total disclosed funding (NULL without one) and number of rounds."""
    totals = clean_rounds(spark, root).groupBy("company_id").agg(
        F.sum("raised").alias("total"), F.count(F.lit(1)).alias("rounds")
    )
    return company_table(spark, root).join(totals, "company_id", "left").withColumn(
        "rounds", F.coalesce("rounds", F.lit(0)).cast("long")
    )


# ---------------------------------------------------------------- load


def funding_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the three tables, check references, flag repeats, write clean tables."""
    companies = read_table(spark, root, "companies")
    rounds = load_rounds(read_table(spark, root, "funding_rounds"), companies)
    acq = read_table(spark, root, "acquisitions")
    ids = companies.select("company_id")
    acq_ok = acq.join(ids.withColumnRenamed("company_id", "acquiring_company_id"),
                      "acquiring_company_id", "left_semi").join(
        ids.withColumnRenamed("company_id", "acquired_company_id"), "acquired_company_id", "left_semi")
    acq_bad = acq.join(acq_ok.select("acquisition_id"), "acquisition_id", "left_anti")
    out = session.fresh_dir(spark, "funding_load")
    companies.write.mode("overwrite").parquet(f"{out}/companies")
    rounds.write.mode("overwrite").parquet(f"{out}/rounds")
    rounds.where(~F.col("known_company")).write.mode("overwrite").parquet(f"{out}/quarantine_rounds")
    acq_ok.write.mode("overwrite").parquet(f"{out}/acquisitions")
    acq_bad.write.mode("overwrite").parquet(f"{out}/quarantine_acquisitions")
    return spark.read.parquet(f"{out}/rounds")


# ---------------------------------------------------------------- dynamics and structure


def funding_dynamics(spark: SparkSession, root: str) -> DataFrame:
    r = clean_rounds(spark, root).where(F.col("funded_at").isNotNull())
    r = r.withColumn("year", F.year("funded_at"))
    yearly = quantiles.summarise(
        r, ["year"],
        rounds=F.count(F.lit(1)),
        disclosed=F.count("raised"),
        total=F.sum("raised"),
        median_round=("raised", 0.5),
    )
    span = yearly.agg(F.min("year").alias("lo"), F.max("year").alias("hi")).where(F.col("lo").isNotNull())
    years = span.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    df = years.join(yearly, "year", "left").select(
        "year",
        F.coalesce("rounds", F.lit(0)).cast("long").alias("rounds"),
        F.coalesce("disclosed", F.lit(0)).cast("long").alias("disclosed"),
        F.coalesce("total", F.lit(0.0)).alias("total"),
        "median_round",
    )
    w = Window.orderBy("year")  # one row per year: a tiny table
    prev = F.lag("total").over(w)
    return df.select(
        "year", "rounds", "disclosed", "total", "median_round",
        F.sum("total").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"),
        (ratio(F.col("total"), prev) - 1).alias("growth"),
    )


def funding_structure(spark: SparkSession, root: str) -> DataFrame:
    r = clean_rounds(spark, root).where(F.col("funded_at").isNotNull())
    g = r.groupBy(F.year("funded_at").alias("year"), "round_type").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.coalesce(F.sum("raised"), F.lit(0.0)).alias("total"),
    )
    y = Window.partitionBy("year")
    return g.select(
        "year", "round_type", "rounds", "total",
        ratio(F.col("rounds"), F.sum("rounds").over(y)).alias("round_share"),
        ratio(F.col("total"), F.sum("total").over(y)).alias("money_share"),
    )


# ---------------------------------------------------------------- companies


def top_startups_by_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    df = company_totals(spark, root).where(F.col("total").isNotNull())
    w = Window.partitionBy("category").orderBy(F.desc("total"), F.asc("company_id"))
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("category", "rank", "company_id", "name", "total", "rounds")


def _viability(df: DataFrame, by: list[str]) -> DataFrame:
    known = F.col("status").isin(KNOWN_STATUSES)
    g = df.groupBy(*by).agg(
        F.count_if(known).alias("known"),
        F.count_if(known & (F.col("status") != "closed")).alias("viable"),
        F.count_if(~known | F.col("status").isNull()).alias("unknown"),
    )
    return g.withColumns({
        "viable_share": ratio("viable", "known"),
        "wilson_low": wilson_lower(F.col("viable"), F.col("known")),
    })


def startup_viability(spark: SparkSession, root: str) -> DataFrame:
    v = _viability(company_table(spark, root), ["category"])
    return v.select("category", "known", "viable", "unknown", "viable_share", "wilson_low")


def optimal_startup_value(spark: SparkSession, root: str) -> DataFrame:
    df = company_totals(spark, root).where(
        F.col("total").isNotNull() & F.col("status").isin(KNOWN_STATUSES)
    ).withColumn("band", enrich.band_of("total", VALUE_EDGES))
    v = _viability(df, ["category", "band"])
    best = v.withColumn(
        "_r",
        F.row_number().over(Window.partitionBy("category").orderBy(F.desc("wilson_low"), F.asc("band"))),
    ).where("_r = 1").drop("_r")
    viable = df.where(F.col("status") != "closed").join(best.select("category", "band"), ["category", "band"], "left_semi")
    q = quantiles.summarise(
        viable, ["category", "band"],
        q1=("total", 0.25),
        median=("total", 0.5),
        q3=("total", 0.75),
    )
    return best.join(q, ["category", "band"], "left").select(
        "category", "band", "known", "viable", "wilson_low", "q1", "median", "q3"
    )


def funding_by_country(spark: SparkSession, root: str) -> DataFrame:
    df = company_totals(spark, root)
    g = quantiles.summarise(
        df, ["country"],
        companies=F.count(F.lit(1)),
        funded=F.count("total"),
        total_raised=F.coalesce(F.sum("total"), F.lit(0.0)),
        median_total=("total", 0.5),
    )
    return g.withColumn(
        "share_of_money", ratio(F.col("total_raised"), F.sum("total_raised").over(Window.partitionBy(F.lit(1))))
    )


def funding_strategy_report(spark: SparkSession, root: str) -> DataFrame:
    """Per category: funding and closure; also written as a report table."""
    df = company_totals(spark, root)
    known = F.col("status").isin(KNOWN_STATUSES)
    g = quantiles.summarise(
        df, ["category"],
        companies=F.count(F.lit(1)),
        funded=F.count("total"),
        total_raised=F.coalesce(F.sum("total"), F.lit(0.0)),
        median_total=("total", 0.5),
        closed_share=ratio(F.count_if(F.col("status") == "closed"), F.count_if(known)),
    )
    out = session.fresh_dir(spark, "funding_strategy_report")
    g.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def company_lifetime(spark: SparkSession, root: str) -> DataFrame:
    df = company_table(spark, root).where(
        (F.col("status") == "closed") & F.col("founded_at").isNotNull()
        & F.col("closed_at").isNotNull() & (F.col("closed_at") >= F.col("founded_at"))
    ).withColumn("years", F.datediff("closed_at", "founded_at") / 365.25)
    return quantiles.summarise(
        df, ["category"],
        closed=F.count(F.lit(1)),
        mean_years=F.avg("years"),
        median_years=("years", 0.5),
        under_two=F.count_if(F.col("years") < 2),
    )


# ---------------------------------------------------------------- acquisitions


def acquisition_prices(spark: SparkSession, root: str) -> DataFrame:
    a = read_table(spark, root, "acquisitions").withColumn(
        "term", F.coalesce(F.lower(F.trim("term_code")), F.lit("unknown"))
    )
    price = F.col("price_amount")
    return quantiles.summarise(
        a, ["term"],
        acquisitions=F.count(F.lit(1)),
        disclosed=F.count_if(price > 0),
        zero_price=F.count_if(price == 0),
        median_price=(F.when(price > 0, price), 0.5),
        total_price=F.coalesce(F.sum(F.when(price > 0, price)), F.lit(0.0)),
    )


def current_owners(acquisitions: DataFrame) -> DataFrame:
    """Each acquired company's owner: its latest acquisition, ties to the higher id."""
    latest = acquisitions.groupBy("acquired_company_id").agg(
        F.max(F.struct("acquired_at", "acquisition_id", "acquiring_company_id")).alias("_a")
    )
    return latest.select(
        F.col("acquired_company_id").alias("node"), F.col("_a.acquiring_company_id").alias("owner")
    )


def ultimate_acquirer(spark: SparkSession, root: str) -> DataFrame:
    owners = current_owners(read_table(spark, root, "acquisitions"))
    out = chains.follow_to_root(owners, "node", "owner")
    return out.select(
        F.col("node").alias("company_id"), F.col("root").alias("ultimate_id"),
        F.col("steps").cast("int").alias("steps"), "in_cycle",
    )


def funding_round_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per round type, the median number of days since the company's previous round."""
    rounds = clean_rounds(spark, root).where(F.col("funded_at").isNotNull()).withColumn("day", F.unix_date("funded_at"))
    earlier = Window.partitionBy("company_id").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    gap = F.col("day") - F.max("day").over(earlier)
    return rounds.withColumn("gap", gap).groupBy("round_type").agg(
        F.count(F.lit(1)).alias("rounds"), F.count("gap").alias("follow_ups"), quantiles.exact("gap", 0.5).alias("median_days")
    )


QUERIES = [
    "funding_load", "funding_dynamics", "funding_structure", "top_startups_by_category",
    "startup_viability", "optimal_startup_value", "funding_by_country",
    "funding_strategy_report", "company_lifetime", "acquisition_prices", "ultimate_acquirer",
    "funding_round_gaps",
]
