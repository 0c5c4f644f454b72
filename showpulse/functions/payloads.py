"""JSON payloads of the result store: encoding rankings, parsing stored values
and checking content items.

Stored values are parsed once into Spark's ``variant`` type, so every JSON kind
is told apart exactly: a number in ``id`` is not a string, a JSON ``null`` is
not a missing key, and text that is not JSON at all becomes a miss.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from showpulse import schemas

# Content types a served item may carry.
ITEM_TYPES = ["channel", "show", "vod", "clip", "live_event"]

# Fields of one published ranking row, in payload order.
RANKING_FIELDS = ["show_title", "show_id", "viewers", "sessions", "duration_minutes"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_ranking(rank, fields=RANKING_FIELDS) -> Column:
    """Aggregate: one JSON array per group, ordered by rank, nulls written out."""
    rows = F.array_sort(F.collect_list(F.struct(_col(rank).alias("rank"), *[F.col(f) for f in fields])))
    objects = F.transform(rows, lambda r: F.struct(*[r[f].alias(f) for f in fields]))
    return F.to_json(objects, {"ignoreNullFields": "false"})


def payload_elements(payload) -> Column:
    """Array of the stored value's elements, NULL unless it is a JSON array.

    The parser ignores what follows the first value, so the text is parsed
    twice: as the only element of an outer array and as the only field of an
    outer object.  Whatever follows the value breaks at least one of them.
    """
    outer = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), _col(payload), F.lit("]"))), "$", "array<variant>")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), _col(payload), F.lit("}")))
    return F.when((F.size(outer) == 1) & field.isNotNull(), F.try_variant_get(outer[0], "$", "array<variant>"))


def json_field(element: Column, name: str) -> Column:
    """A field of a JSON object as variant: SQL NULL if absent, variant null if JSON null."""
    return F.variant_get(element, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_object(element: Column) -> Column:
    return _kind(element).startswith("OBJECT")


def _is_string(v: Column) -> Column:
    return F.coalesce(_kind(v) == "STRING", F.lit(False))


def _is_optional_string(v: Column) -> Column:
    return v.isNull() | F.coalesce(_kind(v).isin("STRING", "VOID"), F.lit(False))


def is_ranking_row(element: Column) -> Column:
    """An object carrying both ``show_id`` and ``show_title`` keys (values may be null)."""
    return (is_object(element) & json_field(element, "show_id").isNotNull()
            & json_field(element, "show_title").isNotNull())


def ranking_row_item(element: Column) -> Column:
    """A ranking row shaped as a content item; a JSON null gives a NULL field."""
    return F.struct(
        F.variant_get(element, "$.show_id", "string").alias("id"),
        F.variant_get(element, "$.show_title", "string").alias("title"),
        F.lit("show").alias("type"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("string").alias("image_url"),
    )


def is_valid_item(element: Column) -> Column:
    """A content item: string id and title, a known type, optional string extras."""
    type_value = F.variant_get(element, "$.type", "string")
    return (F.coalesce(is_object(element), F.lit(False))
            & _is_string(json_field(element, "id"))
            & _is_string(json_field(element, "title"))
            & _is_string(json_field(element, "type"))
            & F.coalesce(type_value.isin(*ITEM_TYPES), F.lit(False))
            & _is_optional_string(json_field(element, "description"))
            & _is_optional_string(json_field(element, "image_url")))


def content_item(element: Column) -> Column:
    return F.struct(*[F.variant_get(element, f"$.{f.name}", "string").alias(f.name)
                      for f in schemas.CONTENT_ITEM.fields])


def servable_item(element: Column) -> Column:
    """The item a stored element is served as, NULL when it must not be served.

    Ranking rows are mapped to show items and need a non-null id and title;
    anything else must already be a valid content item.
    """
    mapped = ranking_row_item(element)
    return (F.when(is_ranking_row(element),
                   F.when(mapped["id"].isNotNull() & mapped["title"].isNotNull(), mapped))
            .when(is_valid_item(element), content_item(element)))


ITEMS_TYPE = "array<struct<id:string,title:string,type:string,description:string,image_url:string>>"


def empty_items() -> Column:
    return F.array().cast(ITEMS_TYPE)
