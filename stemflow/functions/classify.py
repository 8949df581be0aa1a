"""Product classification rules of the product dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag_as_int(c: Column | str) -> Column:
    """Boolean flag stored as 1/0; NULL counts as false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c, F.lit(1)).otherwise(F.lit(0))


# Labels of the red/spray split on the product dimension: exact, case-sensitive.
SPRAY_PRODUCT = "ROSES SPRAY"
RED_COLOUR = "RED"
SPRAY_CLASS = "SPRAY"
RED_CLASS = "ROJOS"
OTHER_CLASS = "COLORES"


def red_spray_class(product: Column | str, colour: Column | str) -> Column:
    """Spray roses first, then red colours, everything else (NULL included) coloured."""
    product = F.col(product) if isinstance(product, str) else product
    colour = F.col(colour) if isinstance(colour, str) else colour
    return (F.when(product == F.lit(SPRAY_PRODUCT), F.lit(SPRAY_CLASS))
            .when(colour == F.lit(RED_COLOUR), F.lit(RED_CLASS))
            .otherwise(F.lit(OTHER_CLASS)))


# Reclassification rules for propagation and potted products, in priority
# order: (column tested, substring, master, grouping, product type id, type).
# None leaves the start value of that field unchanged.
RECLASSIFY_RULES = [
    ("product", "PLANTA MADRE", "PLANTA MADRE", None, 6, "ESQUEJES"),
    ("product", "ENRAIZAMIENTO", "ENRAIZAMIENTO", None, 6, "ESQUEJES"),
    ("master", "PROPAG", None, "PROPAG", 0, "PROPAGACION"),
    ("master", "POTTED", None, "POTTED", 0, "POTTED"),
]


def reclassify(product: Column, master: Column, grouping: Column, type_id: Column,
               type_name: Column) -> dict[str, Column]:
    """Apply the first matching rule; a NULL text matches nothing.

    Returns expressions for Maestro, Agrupador, idTipoProducto and Tipo.
    """
    tested = {"product": product, "master": master}
    start = {"Maestro": master, "Agrupador": grouping,
             "idTipoProducto": type_id.cast("bigint"), "Tipo": type_name}
    out = dict(start)
    for field_index, field in enumerate(["Maestro", "Agrupador", "idTipoProducto", "Tipo"]):
        expr = None
        for column, needle, *values in RECLASSIFY_RULES:
            hit = F.coalesce(tested[column].contains(needle), F.lit(False))
            value = values[field_index]
            set_to = start[field] if value is None else F.lit(value)
            if field == "idTipoProducto":
                set_to = set_to.cast("bigint")
            expr = F.when(hit, set_to) if expr is None else expr.when(hit, set_to)
        out[field] = expr.otherwise(start[field])
    return out
