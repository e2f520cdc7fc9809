"""Builds ISO WKB shapes for tests from coordinate lists."""

from __future__ import annotations

import struct


def _coords(points, dims, fmt):
    out = b""
    for p in points:
        if len(p) != dims:
            raise ValueError("point has the wrong number of ordinates")
        out += struct.pack(fmt + "d" * dims, *p)
    return out


def polygon(rings, dims=2, big_endian=False, code=None):
    """A polygon from rings of points; ``code`` overrides the type code."""
    fmt = ">" if big_endian else "<"
    dims_code = {2: 0, 3: 1, 4: 3}[dims] if code is None else None
    type_code = code if code is not None else 3 + 1000 * dims_code
    body = struct.pack(fmt + "I", len(rings))
    for ring in rings:
        body += struct.pack(fmt + "I", len(ring)) + _coords(ring, dims, fmt)
    return bytes([0 if big_endian else 1]) + struct.pack(fmt + "I", type_code) + body


def multipolygon(polygons, dims=2, big_endian=False):
    fmt = ">" if big_endian else "<"
    dims_code = {2: 0, 3: 1, 4: 3}[dims]
    out = bytes([0 if big_endian else 1]) + struct.pack(fmt + "I", 6 + 1000 * dims_code) + struct.pack(fmt + "I", len(polygons))
    for rings in polygons:
        out += polygon(rings, dims, big_endian)
    return out


def square(x0=0.0, y0=0.0, size=4.0):
    return [(x0, y0), (x0 + size, y0), (x0 + size, y0 + size), (x0, y0 + size), (x0, y0)]


# Shapes with known validity and area under each repair method.
SQUARE = polygon([square()])
SQUARE_Z = polygon([[(x, y, 1.0) for x, y in square()]], dims=3)
SQUARE_M = polygon([[(x, y, 7.0) for x, y in square()]], code=2003, dims=3)
SQUARE_ZM = polygon([[(x, y, 1.0, 7.0) for x, y in square()]], dims=4)
SQUARE_BE = polygon([square()], big_endian=True)
ROTATED = polygon([[(4, 0), (4, 4), (0, 4), (0, 0), (4, 0)]])
HOLE = polygon([square(), [(1, 1), (1, 2), (2, 2), (2, 1), (1, 1)]])
REPEAT = polygon([[(0, 0), (4, 0), (4, 0), (4, 4), (0, 4), (0, 0)]])
EMPTY = polygon([])
BOWTIE = polygon([[(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)]])
BOWTIE_Z = polygon([[(0, 0, 5), (4, 4, 5), (4, 0, 5), (0, 4, 5), (0, 0, 5)]], dims=3)
TOUCH = polygon([[(0, 0), (4, 0), (4, 4), (2, 4), (3, 2), (1, 2), (2, 4), (0, 4), (0, 0)]])
HOLE_OUT = polygon([square(), [(5, 5), (6, 5), (6, 6), (5, 6), (5, 5)]])
OVERLAP = multipolygon([[square()], [square(2, 2)]])
NESTED = multipolygon([[square()], [[(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]]])
SPIKE = polygon([[(0, 0), (4, 0), (4, 4), (6, 6), (4, 4), (0, 4), (0, 0)]])
FLAT = polygon([[(0, 0), (2, 0), (4, 0), (0, 0)]])
TRUNCATED = SQUARE[:-5]
TRAILING = SQUARE + b"\x00"
BAD_ORDER = b"\x07" + SQUARE[1:]
LINESTRING = b"\x01" + struct.pack("<II", 2, 2) + struct.pack("<4d", 0, 0, 1, 1)
