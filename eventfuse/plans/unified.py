"""One analysis table of all events, by day, with both feeds' values in one vocabulary."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import parse_iso_time, utc_date
from ..operators.avro import classify_avro
from ..schemas import CONTRACT_COLUMNS
from ..sources.tables import path_exists

#: French value -> English value, by column. Other values stay as they are.
VOCABULARY = {
    "event_type": {
        "connexion_reussie": "login_success",
        "connexion_echouee": "login_failure",
        "consultation_ressource": "resource_view",
        "deconnexion": "logout",
    },
    "device_type": {"smartphone": "mobile", "ordinateur": "desktop", "tablette": "tablet"},
    "auth_method": {"motdepasse": "password", "biometrique": "biometric", "doublfacteur": "2fa"},
    "operating_system": {"Unknown": "unknown"},
}
EVENT_COLUMNS = ["partition", "offset", "event_day", "event_time", *CONTRACT_COLUMNS]


def translated(column: str) -> Column:
    words = F.create_map(*(F.lit(x) for pair in VOCABULARY[column].items() for x in pair))
    return F.coalesce(F.try_element_at(words, F.col(column)), F.col(column))


def classified_by_value(messages: DataFrame, registry: DataFrame) -> DataFrame:
    """`classify_avro` with partition, offset and `value_key`, which is equal for copies of a value."""
    keyed = messages.withColumn("value_key", F.sha2("value", 256))
    return classify_avro(keyed, registry, keep=("partition", "offset", "value_key"))


def unified_events(classified: DataFrame) -> DataFrame:
    """One row for each distinct value of `classified_by_value` that decodes: value_key and `EVENT_COLUMNS`.

    Of several copies the one with the smallest partition, then offset, stays. Countries lose outer
    spaces and are in capitals. event_time and event_day are NULL if the time text cannot be read.
    """
    first = F.min(F.struct("partition", "offset", *CONTRACT_COLUMNS)).alias("first")
    rows = classified.where("reason is null").groupBy("value_key").agg(first).select("value_key", "first.*")
    time = parse_iso_time(F.col("timestamp"))
    country = F.translate(F.btrim("country_code", F.lit(" ")), string.ascii_lowercase, string.ascii_uppercase)
    rows = rows.withColumns({"event_time": time, "country_code": country, **{c: translated(c) for c in VOCABULARY}})
    return rows.withColumn("event_day", utc_date(F.col("event_time"))).select("value_key", *EVENT_COLUMNS)


def load_events(rows: DataFrame, table_dir: str) -> list:
    """Merge `unified_events` into the table in `table_dir`, one folder for each event_day; returns the days written.

    Days without a new event keep their files, so loading the same events again changes nothing. A day
    with new events is written anew from its old rows and the new ones, of which a re-sent value counts once.
    """
    spark = rows.sparkSession
    if not path_exists(spark, table_dir):
        days = None
    else:
        table = spark.read.schema(rows.schema).parquet(table_dir)
        place = ["value_key", "partition", "offset"]
        fresh = rows.join(table.select(*place), place, "left_anti")
        # A list of days, so that only their folders are read and written.
        days = [r[0] for r in fresh.select("event_day").distinct().collect()]
        if not days:
            return []
        in_days = F.col("event_day").isin([d for d in days if d is not None]) | (F.lit(None in days) & F.col("event_day").isNull())
        both = table.where(in_days).unionByName(rows.where(in_days))
        others = [c for c in rows.columns if c not in place]
        rows = both.groupBy("value_key").agg(F.min(F.struct("partition", "offset", *others)).alias("first")).select("value_key", "first.*").select(*rows.columns)
    by_day = rows.repartition("event_day", F.pmod(F.xxhash64("value_key"), F.lit(16)))
    by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(table_dir)
    if days is None:
        days = [r[0] for r in spark.read.schema(rows.schema).parquet(table_dir).select("event_day").distinct().collect()]
    return days


def read_events(spark, table_dir: str) -> DataFrame:
    """The table of `load_events`."""
    return spark.read.option("basePath", table_dir).parquet(table_dir).withColumn("event_day", F.col("event_day").cast("date")).select(*EVENT_COLUMNS)
