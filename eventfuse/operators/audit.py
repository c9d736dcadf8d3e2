"""Delivery audit of published raw messages: event id, user id, partition and offset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions.text import utf8_text

# Candidate field names each feed's producer looks up, in its order of preference.
FEED1_CANDIDATES = (("evt_id", "event_id", "id", "eventId"), ("uid", "user_id", "userId"))
FEED2_CANDIDATES = (("id_evenement", "evt_id", "event_id", "id"), ("identifiant_utilisateur", "uid", "user_id"))


def audit_deliveries(
    messages: DataFrame,
    event_fields: tuple[str, ...] = FEED1_CANDIDATES[0],
    user_fields: tuple[str, ...] = FEED1_CANDIDATES[1],
) -> DataFrame:
    """partition, offset, event_id, user_id for every message.

    Ids are the first truthy candidate field's text. A NULL value gives two empty ids; a
    value that is not UTF-8 JSON text of one object gives an empty event id and the key as
    user id.
    """
    names = list(dict.fromkeys([*event_fields, *user_fields]))
    staged = messages.select(
        "partition", "offset", "key", F.col("value").isNull().alias("_null"),
        utf8_text(F.col("value")).alias("_text"),
    ).withColumn("_json", J.parse_single_json(F.col("_text"))).withColumn("_obj", J.members(F.col("_json"), names))

    def first_truthy(fields):
        return "coalesce(" + ", ".join(J.truthy_text_sql(f"_obj.`{f}`", f, "_text") for f in fields) + ", '')"

    key_text = "coalesce(cast(key AS string), '')"
    return staged.selectExpr(
        "partition",
        "offset",
        f"CASE WHEN _null OR _obj IS NULL THEN '' ELSE {first_truthy(event_fields)} END AS event_id",
        f"CASE WHEN _null THEN '' WHEN _obj IS NULL THEN {key_text} ELSE {first_truthy(user_fields)} END AS user_id",
    )
