"""User and time contexts: device price bucket, location bucket, action time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.expressions import (PRICE_BOUNDS, action_time_bucket, price_bucket,
                                            rounded_mean_price)
from feedlens.operators.joins import small_side
from feedlens.sources.stages import materialize


def _model_key(name: str):
    return F.lower(F.replace(F.col(name), F.lit(" "), F.lit("")))


def price_list(phone_prices: DataFrame) -> DataFrame:
    """One row per normalised model name with its smallest known prices.

    Names are normalised by deleting spaces and lower-casing, so spelling
    variants collapse into one row and a user never matches twice.
    """
    return (phone_prices.where(F.col("model_name").isNotNull())
            .groupBy(_model_key("model_name").alias("_model"))
            .agg(F.min("price_1").alias("price_1"), F.min("price_2").alias("price_2")))


def _with_price(users: DataFrame, phone_prices: DataFrame, bounds) -> DataFrame:
    prices = small_side(price_list(phone_prices))
    joined = users.withColumn("_model", _model_key("phone_model")).join(prices, "_model", "left")
    avg = rounded_mean_price(F.col("price_1"), F.col("price_2"))
    return joined.withColumn("average_price", avg) \
        .withColumn("price_bucket", price_bucket(F.col("average_price"), bounds))


def _with_location(users: DataFrame, city_buckets: DataFrame, state_buckets: DataFrame) -> DataFrame:
    cities = small_side(city_buckets.groupBy("city", "state", "country")
                        .agg(F.min("location_bucket").alias("_city_bucket")))
    states = small_side(state_buckets.groupBy("state", "country")
                        .agg(F.min("location_bucket").alias("_state_bucket")))
    keyed = users.withColumn("city", F.coalesce("city", F.lit("nocity"))) \
        .withColumn("state", F.coalesce("state", F.lit("nostate"))) \
        .withColumn("country", F.coalesce("country", F.lit("nocountry")))
    joined = keyed.join(cities, ["city", "state", "country"], "left") \
        .join(states, ["state", "country"], "left")
    return joined.withColumn("location_bucket",
                             F.coalesce("_city_bucket", "_state_bucket", F.lit("others")))


def user_price_buckets(users: DataFrame, phone_prices: DataFrame,
                       bounds=PRICE_BOUNDS) -> DataFrame:
    """Every user's mean device price and price bucket ('-1' when unknown)."""
    return _with_price(users, phone_prices, bounds).select(
        F.col("id").alias("user_id"), "average_price", "price_bucket")


def user_location_buckets(users: DataFrame, city_buckets: DataFrame,
                          state_buckets: DataFrame) -> DataFrame:
    """Every user's city bucket, else state bucket, else 'others'.

    NULL parts match the placeholder rows 'nocity', 'nostate', 'nocountry'.
    Matching is exact text equality.
    """
    return _with_location(users, city_buckets, state_buckets).select(
        F.col("id").alias("user_id"), "location_bucket")


def user_contexts(users: DataFrame, phone_prices: DataFrame, city_buckets: DataFrame,
                  state_buckets: DataFrame, bounds=PRICE_BOUNDS) -> DataFrame:
    """Price and location context per user in one pass over the users table.

    The lookup tables are broadcast behind a size check, so the pass is
    narrow: no shuffle of the users table.
    """
    located = _with_location(users, city_buckets, state_buckets)
    priced = _with_price(located, phone_prices, bounds)
    return priced.select(F.col("id").alias("user_id"), "location_bucket", "price_bucket")


def action_time_buckets(labels: DataFrame) -> DataFrame:
    """Label each (user, post) pair with the local hour band and weekday of its first play."""
    return labels.select("user_id", "post_id", "first_ts",
                         action_time_bucket(F.col("first_ts")).alias("action_time_bucket"))


def location_lookups(rows: DataFrame, users: DataFrame, minima: tuple[int, int] = (10, 2),
                     by: Sequence[str] = ()) -> DataFrame:
    """City and state buckets for the places that hold enough of the labelled ``rows``.

    A city (with its state and country) with at least ``minima`` rows and positives is a
    bucket of its own. The rows of all other cities count for their state, under the same
    minima. Missing parts of a place are named 'nocity', 'nostate' and 'nocountry', as in
    ``user_location_buckets``, which takes both levels as its lookup tables. Columns: ``by``,
    level, city (NULL for states), state, country, location_bucket, n_rows, n_pos.
    """
    # Counted per user first, so that a heavy user meets its place as one row.
    per_user = rows.groupBy(*by, "user_id").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("score").alias("n_pos"))
    places = users.select(F.col("id").alias("user_id"), *[F.coalesce(c, F.lit(f"no{c}")).alias(c)
                                                          for c in ("city", "state", "country")])
    counts = [F.sum(c).cast("long").alias(c) for c in ("n_rows", "n_pos")]
    enough = (F.col("n_rows") >= minima[0]) & (F.col("n_pos") >= minima[1])
    cities = materialize(per_user.join(places, "user_id").groupBy(*by, "city", "state", "country").agg(*counts), "places")
    states = cities.where(~enough).groupBy(*by, "state", "country").agg(*counts).where(enough)
    state_name = F.when(F.col("state") == "nostate", F.concat(F.lit("nostate_"), "country")).otherwise(F.col("state"))
    columns = ["state", "country", "location_bucket", "n_rows", "n_pos"]
    return cities.where(enough).withColumn("location_bucket", F.concat("city", F.lit("_"), "state")) \
        .select(*by, F.lit("city").alias("level"), "city", *columns).unionByName(
            states.withColumn("location_bucket", state_name)
            .select(*by, F.lit("state").alias("level"), F.lit(None).cast("string").alias("city"), *columns))
