"""Audit images: the JSON copy of an annulled row kept with each annulment.

Payloads may be empty, NULL, padded with white space or cut short. A payload counts only
when, trimmed, it parses as JSON; its fields are then read as text and converted with
``try_cast``, so a malformed value is NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrail.functions.text import strip_ws


def parsed_payload(col: Column) -> Column:
    """The payload as a VARIANT, or NULL when it is not one valid JSON value.

    The parser stops after the first value. So the payload is parsed as the only element of an
    array and as an object's member: no text after its value fits both.
    """
    text = strip_ws(col)
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    single = F.try_variant_get(array, "$[1]", "variant").isNull() & member.isNotNull()
    return F.when(single, F.try_variant_get(array, "$[0]", "variant"))


def is_json(col: Column) -> Column:
    return parsed_payload(col).isNotNull()


def payload_text(variant: Column, field: str) -> Column:
    return F.try_variant_get(variant, f"$.{field}", "string")


def payload_date(variant: Column, field: str) -> Column:
    return payload_text(variant, field).try_cast("date")
