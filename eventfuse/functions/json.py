"""Strict JSON handling on the JVM, built on Spark's VARIANT parser.

`try_parse_json` already rejects what RFC 8259 forbids inside a value (NaN, single quotes,
leading zeros, raw control characters, a key repeated in one object), but it stops after the
first value and ignores whatever follows. Trailing text is caught by parsing the text inside
an array twice:

* ``[`` text ``]`` must hold exactly one element, and
* ``[`` text ``,0]`` must hold exactly two.

Any text after the first value either breaks the first parse, adds an element to it, or (if
it starts with ``]``) closes the array early, which leaves the second parse one element
short. The second parse only runs for text that contains ``]`` at all.

All checks are built-in expressions, so they run inside the task that scans the data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _elem(v: Column, i: int) -> Column:
    return F.try_variant_get(v, f"$[{i}]", "variant")


def parse_single_json(text: Column) -> Column:
    """The JSON value in `text` as a VARIANT, or NULL unless the text is exactly one value.

    Only JSON white space (space, tab, line feed, carriage return) may surround the value.
    NULL text gives NULL.
    """
    one = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    first = _elem(one, 0)
    single = first.isNotNull() & _elem(one, 1).isNull()
    return F.when(single & _closed(text), first)


def _closed(text: Column) -> Column:
    """False when text after the first value starts with ']' (see the module docstring).

    Written so that the second parse appears once, inside the branch for text containing
    ']', where it is evaluated only for such rows.
    """
    two_elements = F.when(
        F.contains(text, F.lit("]")),
        F.transform(
            F.array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))),
            lambda v: _elem(v, 1).isNotNull() & _elem(v, 2).isNull(),
        )[0],
    )
    return F.coalesce(two_elements, ~F.contains(text, F.lit("]")))


def json_kind(v: Column) -> Column:
    """Type name of a VARIANT: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN or VOID (JSON null)."""
    return F.schema_of_variant(v)


def members(v: Column, names: list[str]) -> Column:
    """The named members of a JSON object as a struct of VARIANTs.

    Keys match exactly (case matters) and undeclared keys are ignored; an absent member is
    NULL. The struct itself is NULL when the value is not an object, so one cast both
    extracts every member and tests the shape.
    """
    inner = ", ".join(f"`{n}`: variant" for n in names)
    return F.try_variant_get(v, "$", f"struct<{inner}>")


_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def well_typed_sql(member: str, kind: str, typ: str) -> str:
    """SQL text: whether an object member (column `member`, whose `json_kind` is in column
    `kind`) fits a declared field type.

    Absent members and JSON null are always fine. Strings need a JSON string; ints an
    integer literal (no fraction or exponent) within 32 bits; doubles any number; booleans
    true or false. Wide decodes build one such check per declared field; as SQL text each
    costs a single call into the JVM instead of one per function application.
    """
    if typ == "string":
        ok = f"{kind} = 'STRING'"
    elif typ == "int":
        ok = f"({kind} = 'BIGINT' AND try_variant_get({member}, '$', 'bigint') BETWEEN {_INT_MIN} AND {_INT_MAX})"
    elif typ == "double":
        ok = f"({kind} IN ('BIGINT', 'DOUBLE') OR startswith({kind}, 'DECIMAL'))"
    elif typ == "boolean":
        ok = f"{kind} = 'BOOLEAN'"
    else:
        raise ValueError(f"unsupported field type {typ}")
    return f"({member} IS NULL OR {kind} = 'VOID' OR {ok})"


def truthy_text_sql(member: str, name: str, text: str) -> str:
    """SQL text: the text of the member `name`, held in column `member`, of the JSON object in
    column `text` if it is truthy, else NULL.

    Falsy values are JSON null, '', numeric zero, false, [] and {}. A string gives its text,
    any other value its JSON text: numbers as written, arrays and objects without white space and in
    their own order.
    """
    written = f"get_json_object({text}, '$.{name}')"
    # The text may also hold the name inside a nested object; the digits that mean this member's number are its own.
    value = f"try_variant_get({member}, '$', 'double')"
    places = f"""regexp_extract_all({text}, '"{name}"[ \\\\t\\\\r\\\\n]*:[ \\\\t\\\\r\\\\n]*(-?[0-9][0-9.eE+-]*)', 1)"""
    digits = f"filter({places}, d -> try_cast(d AS double) = {value})"
    number = f"coalesce(get({digits}, 0), {written})"
    kind = f"regexp_extract(schema_of_variant({member}), '^([A-Z]+)', 1)"
    return (
        f"CASE {kind} "
        f"WHEN 'VOID' THEN NULL "
        f"WHEN 'STRING' THEN nullif(try_variant_get({member}, '$', 'string'), '') "
        f"WHEN 'BOOLEAN' THEN CASE WHEN try_variant_get({member}, '$', 'boolean') THEN to_json({member}) END "
        f"WHEN 'ARRAY' THEN nullif({written}, '[]') "
        f"WHEN 'OBJECT' THEN nullif({written}, '{{}}') "
        f"ELSE CASE WHEN try_variant_get({member}, '$', 'double') = 0 THEN NULL ELSE {number} END END"
    )
