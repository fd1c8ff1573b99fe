"""Column expressions that read stored status-page responses.

Spark's JSON parser stops after the first value and accepts whatever follows,
so a body is parsed inside a list that ends in a marker: the marker is the
second and last element only when ``body`` is one JSON value and nothing else.
That single parse serves both the "whole value" check and field access.

Expressions here are meant to be added as separate, staged columns (see
:func:`with_probe_fields`): each stage refers to the previous one by name, so
the optimizer keeps one parse and one lookup per field instead of inlining
the same expensive expression into every use.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


END_MARKER = "~end~"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wrapped_parse(body: Column | str) -> Column:
    """The list of ``body`` and the end marker as VARIANT, NULL when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), _c(body), F.lit(f',"{END_MARKER}"]')))


def single_value(wrapped: Column | str) -> Column:
    """The one value of a wrapped parse, NULL unless the end marker follows it at once."""
    w = _c(wrapped)
    ended = ((F.try_variant_get(w, "$[1]", "string") == END_MARKER)
             & F.variant_get(w, "$[2]", "variant").isNull())
    return F.when(ended, F.variant_get(w, "$[0]", "variant"))


def is_object(v: Column | str) -> Column:
    return F.coalesce(F.try_variant_get(_c(v), "$", "map<string,variant>").isNotNull(),
                      F.lit(False))


def field(v: Column | str, key: str) -> Column:
    """The value under a top-level key as VARIANT; SQL NULL when the key is absent."""
    return F.variant_get(_c(v), f"$.{key}", "variant")


def value_kind(f: Column | str) -> Column:
    """'absent', 'null', 'array', 'object', 'string', 'integer' or 'other'."""
    f = _c(f)
    schema = F.schema_of_variant(f)
    return (F.when(f.isNull(), F.lit("absent"))
            .when(F.is_variant_null(f), F.lit("null"))
            .when(F.try_variant_get(f, "$", "array<variant>").isNotNull(), F.lit("array"))
            .when(F.try_variant_get(f, "$", "map<string,variant>").isNotNull(), F.lit("object"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
                  | schema.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit("integer"))
            .otherwise(F.lit("other")))


def collection_length(f: Column | str, kind: Column | str) -> Column:
    """Elements of an array, keys of an object, characters of a string, 0 if absent.

    NULL for any other kind of value.
    """
    f, kind = _c(f), _c(kind)
    return (F.when(kind == "absent", F.lit(0).cast("bigint"))
            .when(kind == "array", F.size(F.try_variant_get(f, "$", "array<variant>")))
            .when(kind == "object", F.size(F.try_variant_get(f, "$", "map<string,variant>")))
            .when(kind == "string", F.char_length(F.try_variant_get(f, "$", "string")))
            .cast("bigint"))


def whole_number(f: Column | str, kind: Column | str) -> Column:
    """A whole number: 0 when absent, NULL for null or anything but an integer.

    JSON integers and strings made only of digits (an optional minus sign
    first) count; fractions, booleans, arrays and words do not.
    """
    f, kind = _c(f), _c(kind)
    text = F.try_variant_get(f, "$", "string")
    return (F.when(kind == "absent", F.lit(0).cast("bigint"))
            .when(kind == "integer", F.try_variant_get(f, "$", "bigint"))
            .when((kind == "string") & text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint")))


def with_probe_fields(probes: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Add the parsed body and, per key, its value and kind, in stages.

    Adds ``_v`` (the body's one JSON value), ``_whole`` (the body is exactly
    one JSON value), ``_object`` (it is an object),
    and ``_f_<key>`` / ``_k_<key>`` for every key.
    """
    keys = list(keys)
    # An object that repeats a key is still valid JSON; its last value counts.
    probes.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = probes.withColumn("_w", wrapped_parse("body"))
    staged = staged.withColumn("_v", single_value("_w")).drop("_w")
    staged = staged.withColumns({
        "_whole": F.col("_v").isNotNull(),
        "_object": is_object("_v"),
        **{f"_f_{k}": field("_v", k) for k in keys},
    })
    return staged.withColumns({f"_k_{k}": value_kind(f"_f_{k}") for k in keys})
