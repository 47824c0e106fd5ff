"""JSON validation and document access for landed response bodies.

A body is parsed once into a ``VARIANT`` document; fields are then read with
``variant_get`` casts, which are case-sensitive, skip non-matching shapes and
stay inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY, MARKUP, MALFORMED, OK = "empty", "markup", "malformed", "ok"

_JSON_WS = " \t\n\r"


# Closes the array that a body is parsed in.
_END = "end of body 5f0c2d"


def _wrapped(body: Column) -> Column:
    # Spark's JSON parser stops after the first complete value and ignores the
    # rest, so the body is parsed as the first element of a two-element array:
    # trailing text then either breaks the parse or keeps the end from its place.
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{_END}"]')))


def with_document(df, body: str = "body"):
    """Add ``status`` (empty, markup, malformed or ok), ``doc`` (the parsed
    variant, NULL unless ok) and ``doc_kind`` (``object``, ``array`` or
    ``scalar`` for ok bodies).

    empty: NULL or ''. markup: starts with '<' (no trimming). malformed: not
    one complete valid JSON value, so white space alone is malformed. ok: any
    valid JSON value, including ``{}`` and ``[]``. Of a repeated key the last
    value counts, which is a setting of the session that this turns on. Bodies
    beyond Spark's limit for variants, 128 MiB, are malformed.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    b = F.col(body)
    w = F.col("_wrapped")
    t = F.btrim(b, F.lit(_JSON_WS))
    first, last = F.substring(t, 1, 1), F.right(t, F.lit(1))
    # The first and last non-blank characters must belong to the same value.
    ends_match = (
        ((first == "{") & (last == "}"))
        | ((first == "[") & (last == "]"))
        | ((first == '"') & (last == '"'))
        | (~first.isin("{", "[", '"') & last.rlike("[0-9A-Za-z]"))
    )
    valid = (
        w.isNotNull()
        & F.coalesce(F.try_variant_get(w, "$[1]", "string") == _END, F.lit(False))
        & ends_match
    )
    status = (
        F.when(b.isNull() | (b == ""), F.lit(EMPTY))
        .when(b.startswith("<"), F.lit(MARKUP))
        .when(valid, F.lit(OK))
        .otherwise(F.lit(MALFORMED))
    )
    kind = F.when(first == "{", F.lit("object")).when(first == "[", F.lit("array")).otherwise(F.lit("scalar"))
    parsed = F.when(b.isNotNull() & (b != "") & ~b.startswith("<"), _wrapped(b))
    return (
        # Exploding a one-element array keeps later filters on the status from moving
        # below the parse, where each of them would parse the body again.
        df.select("*", F.explode(F.array(parsed)).alias("_wrapped"))
        .withColumn("status", status)
        .withColumn("doc", F.when(F.col("status") == OK, F.variant_get(w, "$[0]", "variant")))
        .withColumn("doc_kind", F.when(F.col("status") == OK, kind))
        .drop("_wrapped")
    )


def member(doc: Column, path: str) -> Column:
    """The variant at ``path`` (SQL NULL when absent; a JSON null stays a variant null)."""
    return F.try_variant_get(doc, path, "variant")


def as_array(doc: Column, path: str = "$") -> Column:
    """``array<variant>`` at ``path``, NULL when absent or not an array."""
    return F.try_variant_get(doc, path, "array<variant>")


def as_struct(v: Column, ddl: str) -> Column:
    """Cast an object variant to a struct of the given DDL; NULL for non-objects.

    Missing keys give NULL fields; key names are case-sensitive.
    """
    return F.try_variant_get(v, "$", f"struct<{ddl}>")


def json_number_or_text(v: Column, text_to_double) -> Column:
    """Double from a scalar variant: a JSON number as is, a JSON string through
    ``text_to_double``; anything else NULL.

    The text form is tried first; the variant's type is only inspected when
    that text is not a plain number (exponent forms and non-numbers).
    """
    text = F.try_variant_get(v, "$", "string")
    quick = text_to_double(text)
    kind = F.schema_of_variant(v)
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.coalesce(quick, F.when(numeric, F.try_variant_get(v, "$", "double")))
