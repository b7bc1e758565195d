"""Journal page properties of any name: one row per property, or one column per name.

Users add properties of their own to their journals. A property's type tag says
how to decode it and which kind of value it holds, so that both forms work
without a list of known names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradejot.operators.pages import PAGE, current_pages, decode_property

KINDS = {
    "number": T.DoubleType(),
    "boolean": T.BooleanType(),
    "list": T.ArrayType(T.StringType()),
    "text": T.StringType(),
}


def _kind(p: Column) -> Column:
    """Which of ``KINDS`` a property holds; a formula goes by its inner type."""
    inner = F.when(p["type"] == "formula", p["formula"]["type"]).otherwise(p["type"])
    return (
        F.when(inner == "number", "number").when(inner.isin("checkbox", "boolean"), "boolean")
        .when(inner == "multi_select", "list").otherwise("text")
    )


def _parsed(pages: DataFrame) -> DataFrame:
    return current_pages(pages, include_archived=False).select(
        "page_id", "account_id", F.from_json("page_json", PAGE)["properties"].alias("_props")
    )


def journal_properties(pages: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """One row per page and property, or per property in ``names``, with its value in the column of its kind."""
    rows = _parsed(pages).select("page_id", "account_id", F.explode("_props").alias("property", "_p"))
    if names is not None:
        rows = rows.filter(F.col("property").isin(list(names)))
    values = {
        f"{kind}_value": F.when(_kind(F.col("_p")) == kind, decode_property(F.col("_p"), dtype)) for kind, dtype in KINDS.items()
    }
    return rows.withColumns(values).select(
        "page_id", "property", "account_id", F.col("_p.type").alias("type"),
        "text_value", "number_value", "boolean_value", "list_value",
    )


def property_kinds(pages: DataFrame, names: Sequence[str] | None = None) -> dict[str, str]:
    """Every property name with the kind of its values; ``text`` if pages differ.

    Only names and kinds reach the driver, which needs them to plan the columns.
    Names asked for that no page has are text.
    """
    rows = _parsed(pages).select(F.explode("_props").alias("property", "_p"))
    if names is not None:
        rows = rows.filter(F.col("property").isin(list(names)))
    kind = F.when(F.count_distinct("kind") == 1, F.min("kind")).otherwise("text")
    found = rows.select("property", _kind(F.col("_p")).alias("kind")).groupBy("property").agg(kind.alias("kind")).collect()
    kinds = {r.property: r.kind for r in sorted(found)}
    return kinds if names is None else {n: kinds.get(n, "text") for n in dict.fromkeys(names)}


def column_names(properties: Sequence[str], taken: Sequence[str] = ("page_id", "account_id")) -> dict[str, str]:
    """A column name for each property: its own, numbered where only case tells it from one before it."""
    used, out = {t.lower() for t in taken}, {}
    for name in properties:
        column, n = name, 2
        while column.lower() in used:
            column, n = f"{name} ({n})", n + 1
        used.add(column.lower())
        out[name] = column
    return out


def property_table(pages: DataFrame, kinds: dict[str, str]) -> DataFrame:
    """One row per page with a column for each property in ``kinds``; null where a page lacks it."""
    columns = column_names(list(kinds))
    return _parsed(pages).select(
        "page_id", "account_id",
        *(
            decode_property(F.try_element_at("_props", F.lit(name)), KINDS[kind]).cast(KINDS[kind]).alias(columns[name])
            for name, kind in kinds.items()
        ),
    )
