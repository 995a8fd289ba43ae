"""Geometry expressions over plain coordinate columns.

Points are two doubles (x = longitude, y = latitude).  Region shapes are
``array<array<array<struct<x, y>>>>``: polygons, their rings (the first is the
outer ring, later ones holes) and the ring's vertices.  Everything here is a
built-in Spark expression (higher-order array functions), so it runs in the
JVM without Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SRID = 4326


def plain_decimal(x: Column) -> Column:
    """A double as plain decimal text with the fewest digits that read back.

    Spark's double-to-string cast already gives the shortest digits but
    switches to an exponent below 1e-3 and from 1e7 on; those are rewritten
    as plain decimals.  Whole numbers keep a trailing ``.0``.
    """
    s = x.cast("string")
    exponent = F.regexp_extract(s, r"E(-?[0-9]+)$", 1)
    e = F.when(exponent != "", exponent.cast("int"))
    # mantissa digits without sign, point or trailing zeros: 1.2300E-7 -> 123
    digits = F.regexp_replace(
        F.regexp_replace(F.regexp_extract(s, r"^-?([0-9.]+)", 1), r"\.", ""), "0+$", ""
    )
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    n_int = e + 1
    shifted = (
        F.when(e < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits))
        .when(
            F.length(digits) <= n_int,
            F.concat(digits, F.repeat(F.lit("0"), n_int - F.length(digits)), F.lit(".0")),
        )
        .otherwise(
            F.concat(
                F.substr(digits, F.lit(1), n_int),
                F.lit("."),
                F.substr(digits, n_int + 1, F.length(digits)),
            )
        )
    )
    return F.when(e.isNull(), s).otherwise(F.concat(sign, shifted))


def point_ewkt(longitude: Column, latitude: Column) -> Column:
    """``SRID=4326;POINT(<lon> <lat>)``, longitude first, plain decimals."""
    return F.concat(
        F.lit(f"SRID={SRID};POINT("),
        plain_decimal(longitude),
        F.lit(" "),
        plain_decimal(latitude),
        F.lit(")"),
    )


def geometry_bounds(geometry: Column) -> dict[str, Column]:
    """Least and greatest x and y over every vertex of every ring and part."""
    vertices = F.flatten(F.flatten(geometry))
    xs = F.transform(vertices, lambda v: v["x"])
    ys = F.transform(vertices, lambda v: v["y"])
    return {
        "xmin": F.array_min(xs),
        "ymin": F.array_min(ys),
        "xmax": F.array_max(xs),
        "ymax": F.array_max(ys),
    }


def ring_edges(polygon: Column) -> Column:
    """All edges of a polygon's rings as ``array<struct<x1, y1, x2, y2>>``.

    Rings are closed if their last vertex differs from the first.  Edges of
    holes are included: a ray-crossing count over all rings is odd exactly
    inside the outer ring and outside every hole.
    """

    def closed(ring: Column) -> Column:
        return F.when(
            (F.size(ring) > 1) & (ring[0] != F.element_at(ring, -1)),
            F.concat(ring, F.array(ring[0])),
        ).otherwise(ring)

    def edges_of(ring: Column) -> Column:
        r = closed(ring)
        return F.when(F.size(r) < 2, F.array().cast("array<struct<x1:double,y1:double,x2:double,y2:double>>")).otherwise(
            F.transform(
                F.sequence(F.lit(0), F.size(r) - 2),
                lambda i: F.struct(
                    r[i]["x"].alias("x1"),
                    r[i]["y"].alias("y1"),
                    r[i + 1]["x"].alias("x2"),
                    r[i + 1]["y"].alias("y2"),
                ),
            )
        )

    return F.flatten(F.transform(polygon, edges_of))


def _cross(e: Column, px: Column, py: Column) -> Column:
    # z of (edge vector) x (point - edge start); 0 means collinear
    return (e["x2"] - e["x1"]) * (py - e["y1"]) - (px - e["x1"]) * (e["y2"] - e["y1"])


def on_any_edge(edges: Column, px: Column, py: Column) -> Column:
    """True when the point lies on an edge or vertex (exact arithmetic test)."""
    return F.exists(
        edges,
        lambda e: (_cross(e, px, py) == 0)
        & px.between(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"]))
        & py.between(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])),
    )


def inside_by_crossings(edges: Column, px: Column, py: Column) -> Column:
    """Ray casting towards +x: an odd number of crossed edges means inside.

    The crossing test compares cross products instead of dividing, so no
    division by zero can happen for horizontal edges.
    """
    crossed = F.filter(
        edges,
        lambda e: ((e["y1"] > py) != (e["y2"] > py))
        & F.when(e["y2"] > e["y1"], _cross(e, px, py) > 0).otherwise(_cross(e, px, py) < 0),
    )
    return (F.size(crossed) % 2) == 1


def covers_point(edges: Column, px: Column, py: Column) -> Column:
    """Polygon (given by its edges) contains the point or has it on a boundary."""
    return on_any_edge(edges, px, py) | inside_by_crossings(edges, px, py)
