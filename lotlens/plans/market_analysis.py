"""Questions about the market that the listings answer over both deliveries: stock, time to sale,
fair prices, dealers, cars listed twice and cities spelt in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lotlens.operators import linking, prices, stock
from lotlens.operators.cleaning import passes_rules
from lotlens.operators.history import latest_rows
from lotlens.plans import history, oracle_sql as sql
from lotlens.plans.batches import union_batches
from lotlens.plans.cleaning import cleaned_listings

_CURRENT = f"current AS ({history.CURRENT_LISTINGS_SQL})"
_CLEAN_CURRENT = f"{_CURRENT}, clean AS ({sql.CLEANED.replace('FROM listings', 'FROM current').replace('SELECT make_name', 'SELECT sp_id, received_at, make_name')})"
STOCK_OVER_TIME_SQL = f"""
WITH {_CURRENT},
spans AS (SELECT listing_id, CAST(min(least(listed_date, received_at)) AS DATE) AS a,
                 CAST(max(greatest(listed_date, received_at)) AS DATE) AS b FROM {history._BOTH} u GROUP BY listing_id),
days AS (SELECT city, unnest(generate_series(a, b, INTERVAL 1 DAY)) AS day FROM spans JOIN current USING (listing_id)),
counts AS (SELECT city, CAST(day AS DATE) AS day, count(*) AS n FROM days GROUP BY ALL),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY city, n ORDER BY day) AS INTEGER) AS run FROM counts)
SELECT city, min(day) AS first_day, max(day) AS last_day, n AS num_listings FROM runs GROUP BY city, n, run
"""
TIME_TO_SALE_SQL = f"""
WITH {_CLEAN_CURRENT},
cars AS (SELECT make_name, model_name, daysonmarket AS day,
                received_at < (SELECT max(received_at) FROM {history._BOTH} u) - INTERVAL 720 HOUR AS sold
         FROM clean WHERE daysonmarket >= 0),
steps AS (SELECT make_name, model_name, day, count(*) AS s FROM cars WHERE sold GROUP BY ALL),
shares AS (SELECT s.*, 1 - s / (SELECT count(*) FROM cars c WHERE c.make_name = s.make_name
                                AND c.model_name = s.model_name AND c.day >= s.day) AS share FROM steps s),
products AS (SELECT make_name, model_name, product(share) FILTER (day <= 30) AS p30, product(share) FILTER (day <= 60) AS p60,
                    product(share) FILTER (day <= 90) AS p90 FROM shares GROUP BY ALL)
SELECT make_name, model_name, count(*) AS num_listings, count(*) FILTER (sold) AS num_sold, coalesce(any_value(p30), 1) AS unsold_30,
       coalesce(any_value(p60), 1) AS unsold_60, coalesce(any_value(p90), 1) AS unsold_90
FROM cars LEFT JOIN products USING (make_name, model_name) GROUP BY make_name, model_name
"""
DEALER_REPORT_SQL = f"""
WITH {_CLEAN_CURRENT},
cars AS (SELECT *, row_number() OVER () AS car FROM clean WHERE sp_id IS NOT NULL),
alike AS (SELECT a.car, avg(b.price) AS usual FROM cars a JOIN cars b
          ON a.make_name = b.make_name AND a.model_name = b.model_name AND a.year = b.year AND a.sp_id <> b.sp_id GROUP BY a.car)
SELECT sp_id, count(*) AS num_cars, count(DISTINCT (make_name, model_name)) AS num_models, sum(price) AS stock_value,
       {sql.exact_mean('daysonmarket')} AS avg_daysonmarket, count(usual) AS num_compared,
       sum(price) FILTER (usual IS NOT NULL) / sum(usual) AS price_level
FROM cars LEFT JOIN alike USING (car) GROUP BY sp_id
"""


def clean_current_listings(spark: SparkSession, tables: str) -> DataFrame:
    """The latest row of each listing over both deliveries, if it passes the cleaning rules."""
    return latest_rows(union_batches(spark, tables)).where(passes_rules())


def stock_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """How many listings each city had on sale on any day, as runs of days with equal numbers."""
    return stock.stock_over_time(union_batches(spark, tables))


def time_to_sale(spark: SparkSession, tables: str) -> DataFrame:
    """Per model, the share of cars still unsold after 30, 60 and 90 days; cars that are still on
    the market count for as long as they have been there."""
    latest = union_batches(spark, tables).agg(F.max("received_at"))
    return stock.time_to_sale(clean_current_listings(spark, tables), latest)


def price_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Every current listing with the price that its model, year and mileage lead to expect."""
    return prices.price_estimates(clean_current_listings(spark, tables))


def dealer_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each dealer's stock, and its prices beside those of other dealers for like cars."""
    return prices.dealer_report(clean_current_listings(spark, tables))


def same_car_listings(spark: SparkSession, tables: str) -> DataFrame:
    """Listings of cars that are offered under several listing ids."""
    return linking.same_cars(union_batches(spark, tables))


def city_spellings(spark: SparkSession, tables: str) -> DataFrame:
    """Cities whose name is more often written in another, near way."""
    return linking.city_spellings(cleaned_listings(spark, tables))
