"""Taking in a delivery: rejected rows apart, listings and model report brought up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from lotlens.operators.cleaning import RULES, passes_rules, rejection_step
from lotlens.operators.history import latest_rows
from lotlens.operators.models import REPORT_COLUMNS, model_report
from lotlens.plans import history, oracle_sql as sql
from lotlens.schema import MODEL_KEYS
from lotlens.session import fresh_folder
from lotlens.sources.tables import table_path
from lotlens.sources.versions import latest_version, read_latest, write_version

_FIGURES = REPORT_COLUMNS[len(MODEL_KEYS):]


def _report_sql(tables: str) -> str:
    """The model report over the latest clean row of each listing in ``tables``."""
    clean = sql.CLEANED.replace("SELECT make_name, model_name, price, year, city, daysonmarket, description", "SELECT *")
    rows = " UNION ALL ".join(clean.replace("FROM listings", f"FROM {t}") for t in tables.split())
    return sql.model_report_from(history.CURRENT_LISTINGS_SQL.replace(history._BOTH, f"({rows})"))


DELIVERY_INTAKE_SQL = f"""
WITH old AS ({_report_sql('listings')}), new AS ({_report_sql('listings listing_updates')})
SELECT make_name, model_name, CASE WHEN old.num_cars IS NULL THEN 'added' WHEN new.num_cars IS NULL THEN 'removed' ELSE 'changed' END AS change,
       {', '.join(f'{t}.{c} AS {t}_{c}' for c in _FIGURES for t in ('old', 'new'))}
FROM old FULL JOIN new USING (make_name, model_name)
WHERE {' OR '.join(f'old.{c} IS DISTINCT FROM new.{c}' for c in _FIGURES)}
"""


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The groups in which two model reports differ, with the figures of both."""
    before = old.select(*MODEL_KEYS, F.struct(*_FIGURES).alias("old"))
    after = new.select(*MODEL_KEYS, F.struct(*_FIGURES).alias("new"))
    both = before.join(after, list(MODEL_KEYS), "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(*MODEL_KEYS, change.alias("change"),
                       *[F.col(f"{t}.{c}").alias(f"{t}_{c}") for c in _FIGURES for t in ("old", "new")])


def run_delivery_intake(spark: SparkSession, delivery_path: str, out: str) -> DataFrame:
    """Take a delivery into the outputs under ``out`` and return what it changed in the report.

    Writes the next version of ``rejects`` (the delivery's unusable rows, each with the first rule it
    fails), of ``listings`` (the latest usable row of each listing) and of ``model_report``. The first
    delivery starts them. A delivery taken in twice changes nothing.
    """
    delivery = spark.read.parquet(delivery_path)
    rule = F.element_at(F.create_map(*[F.lit(x) for step in RULES for x in step]), rejection_step())
    write_version(delivery.withColumn("rule", rule).where("rule <> 'kept'"), f"{out}/rejects")

    rows = delivery.where(passes_rules())
    if latest_version(spark, f"{out}/listings") is not None:
        rows = read_latest(spark, f"{out}/listings").unionByName(rows)
    write_version(latest_rows(rows), f"{out}/listings")

    known = latest_version(spark, f"{out}/model_report") is not None
    old = read_latest(spark, f"{out}/model_report") if known else None
    write_version(model_report(read_latest(spark, f"{out}/listings")), f"{out}/model_report")
    new = read_latest(spark, f"{out}/model_report")
    return report_changes(new.limit(0) if old is None else old, new)


def delivery_intake(spark: SparkSession, tables: str) -> DataFrame:
    """What the later delivery changes in the model report of the stored listings."""
    out = fresh_folder(spark, "intake")
    run_delivery_intake(spark, table_path(tables, "listings"), out)
    return run_delivery_intake(spark, table_path(tables, "listing_updates"), out)
