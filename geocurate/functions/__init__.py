"""Column functions over ISO WKB shapes: native header expressions and JVM geometry kernels."""

from geocurate.functions.geometry import (
    build_geometry_jar,
    byte_order,
    ensure_geometry_functions,
    force_2d,
    is_well_formed,
    make_valid,
    make_valid_structure,
    normalize_wkb,
    num_points,
    shape_area,
    shape_is_valid,
    shape_key,
    shape_text,
    shape_type,
    validity_reason,
    wkb_error,
    wkb_ndims,
)

__all__ = [
    "build_geometry_jar",
    "byte_order",
    "ensure_geometry_functions",
    "force_2d",
    "is_well_formed",
    "make_valid",
    "make_valid_structure",
    "normalize_wkb",
    "num_points",
    "shape_area",
    "shape_is_valid",
    "shape_key",
    "shape_text",
    "shape_type",
    "validity_reason",
    "wkb_error",
    "wkb_ndims",
]
