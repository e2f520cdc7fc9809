"""Geometry column functions.

The byte-order mark is read with a built-in expression. Everything else runs in small Java UDFs
(over JTS, which ships with Spark, where topology is needed): each is one call over its input, so
chained steps never copy a shape expression into several places of a plan, and all of them run
inside whole-stage code generation. The Java source sits next to this module; it is compiled once per Python process
and added to the session with ``ADD JAR``, which also ships it to every executor.
"""

from __future__ import annotations

import glob
import os
import shutil
import subprocess
import tempfile
import threading
from pathlib import Path

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JAVA_SOURCE = Path(__file__).with_name("java") / "GeometryFunctions.java"
_CLASS = "geocurate.udf.GeometryFunctions"

# SQL function name -> (nested Java class, return type).
_UDFS = {
    "geocurate_wkb_error": ("WkbError", T.StringType()),
    "geocurate_normalize_wkb": ("Normalize", T.BinaryType()),
    "geocurate_shape_key": ("ShapeKey", T.BinaryType()),
    "geocurate_force_2d": ("Force2D", T.BinaryType()),
    "geocurate_wkb_ndims": ("NDims", T.IntegerType()),
    "geocurate_num_points": ("NumPoints", T.IntegerType()),
    "geocurate_validity_reason": ("ValidityReason", T.StringType()),
    "geocurate_make_valid": ("MakeValid", T.BinaryType()),
    "geocurate_make_valid_structure": ("MakeValidStructure", T.BinaryType()),
    "geocurate_shape_area": ("Area", T.DoubleType()),
    "geocurate_areal_bounds": ("ArealBounds", T.ArrayType(T.DoubleType())),
    "geocurate_shared_area": ("SharedArea", T.DoubleType()),
    "geocurate_shape_is_valid": ("IsValid", T.BooleanType()),
    "geocurate_shape_type": ("TypeName", T.StringType()),
    "geocurate_shape_text": ("AsText", T.StringType()),
}

# Session setting naming a prebuilt kernel jar (for example on shared storage); when unset the
# kernels are compiled on the driver at first use.
JAR_CONF = "spark.geocurate.geometryJar"

_lock = threading.Lock()
_jar_path: str | None = None
_jar_added_to: set[str] = set()


def _spark_jars_dir() -> str:
    home = os.environ.get("SPARK_HOME")
    candidates = [os.path.join(home, "jars")] if home else []
    import pyspark

    candidates.append(os.path.join(os.path.dirname(pyspark.__file__), "jars"))
    for c in candidates:
        if glob.glob(os.path.join(c, "jts-core-*.jar")):
            return c
    raise RuntimeError("no Spark jars folder with jts-core found; set SPARK_HOME")


def build_geometry_jar(dest_dir: str | None = None) -> str:
    """Compiles the Java kernels against Spark's own jars into ``geocurate-geometry.jar``.

    Run it once at deploy time and point ``spark.geocurate.geometryJar`` at the result (copied to
    shared storage if the driver host changes); returns the jar's path.
    """
    return _build_jar(dest_dir)


def _build_jar(dest_dir: str | None = None) -> str:
    """Compiles the Java kernels against Spark's own jars and packs them into a jar."""
    jars = _spark_jars_dir()
    classpath = os.pathsep.join(
        glob.glob(os.path.join(jars, "jts-core-*.jar")) + glob.glob(os.path.join(jars, "spark-sql-api_*.jar"))
    )
    java_home = os.environ.get("JAVA_HOME")
    javac = os.path.join(java_home, "bin", "javac") if java_home else shutil.which("javac")
    jar_tool = os.path.join(java_home, "bin", "jar") if java_home else shutil.which("jar")
    if not javac or not jar_tool:
        raise RuntimeError("geometry functions need a JDK (javac and jar) on the driver")
    work = dest_dir or tempfile.mkdtemp(prefix="geocurate-udf-")
    classes = tempfile.mkdtemp(prefix="classes-", dir=work)
    subprocess.run(
        [javac, "-nowarn", "-d", classes, "-cp", classpath, str(_JAVA_SOURCE)],
        check=True,
        capture_output=True,
    )
    jar = os.path.join(work, "geocurate-geometry.jar")
    subprocess.run([jar_tool, "cf", jar, "-C", classes, "."], check=True, capture_output=True)
    return jar


def ensure_geometry_functions(spark: SparkSession | None = None) -> SparkSession:
    """Makes the geometry SQL functions available in the session (idempotent)."""
    global _jar_path
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError("no active Spark session")
    with _lock:
        prebuilt = spark.conf.get(JAR_CONF, None)
        if prebuilt:
            jar = prebuilt
        else:
            if _jar_path is None:
                _jar_path = _build_jar()
            jar = _jar_path
        app = spark.sparkContext.applicationId
        if app not in _jar_added_to:
            spark.sql(f"ADD JAR '{jar}'")
            _jar_added_to.add(app)
        if not spark.catalog.functionExists("geocurate_make_valid"):
            for name, (cls, kind) in _UDFS.items():
                spark.udf.registerJavaFunction(name, f"{_CLASS}${cls}", kind)
    return spark


def _call(name: str, *shapes: Column | str) -> Column:
    ensure_geometry_functions()
    return F.call_function(name, *[_c(shape) for shape in shapes])


def _c(shape: Column | str) -> Column:
    return F.col(shape) if isinstance(shape, str) else shape


# ---------------------------------------------------------------- built-in header expressions


def byte_order(shape: Column | str) -> Column:
    """'little' or 'big' from the first byte of the shape; NULL when absent or unknown."""
    first = F.hex(F.substring(_c(shape), 1, 1))
    return F.when(first == "01", F.lit("little")).when(first == "00", F.lit("big"))


# ---------------------------------------------------------------- JVM kernels


def wkb_ndims(shape: Column | str) -> Column:
    """Coordinate dimensions from the ISO WKB type code in either byte order: 2, 3 or 4.

    Read from the header alone, so truncated shapes still count. NULL for NULL shapes, shapes
    shorter than a header, an unknown byte-order mark, or a code that is no ISO geometry type.
    """
    return _call("geocurate_wkb_ndims", shape)


def wkb_error(shape: Column | str) -> Column:
    """NULL for NULL or well-formed shapes; else what makes the bytes malformed."""
    return _call("geocurate_wkb_error", shape)


def is_well_formed(shape: Column | str) -> Column:
    """True for complete ISO WKB polygons or multipolygons; NULL for NULL shapes."""
    return F.when(_c(shape).isNotNull(), wkb_error(shape).isNull())


def num_points(shape: Column | str) -> Column:
    """Coordinates in a well-formed shape (0 for an empty one); NULL for NULL or malformed bytes."""
    return _call("geocurate_num_points", shape)


def normalize_wkb(shape: Column | str) -> Column:
    """Rewrites well-formed shapes holding any big-endian part as little-endian ISO WKB."""
    return _call("geocurate_normalize_wkb", shape)


def shape_key(shape: Column | str) -> Column:
    """Byte key equal exactly when two shapes decode to the same type, dimensions and coordinates."""
    return _call("geocurate_shape_key", shape)


def force_2d(shape: Column | str) -> Column:
    """Drops Z and M from well-formed shapes that carry them; other shapes keep their bytes."""
    return _call("geocurate_force_2d", shape)


def validity_reason(shape: Column | str) -> Column:
    """NULL when the shape is NULL or valid; otherwise why it is malformed or invalid."""
    return _call("geocurate_validity_reason", shape)


def make_valid(shape: Column | str) -> Column:
    """Linework repair: keeps the area that the rings' lines enclose and leftover edges as lines."""
    return _call("geocurate_make_valid", shape)


def make_valid_structure(shape: Column | str) -> Column:
    """Structure repair: union of shell areas minus union of hole areas."""
    return _call("geocurate_make_valid_structure", shape)


def shape_area(shape: Column | str) -> Column:
    """Planar area of any readable WKB geometry."""
    return _call("geocurate_shape_area", shape)


def areal_bounds(shape: Column | str) -> Column:
    """``[min x, min y, max x, max y]`` of a shape's polygons; NULL if it has no area."""
    return _call("geocurate_areal_bounds", shape)


def shared_area(a: Column | str, b: Column | str) -> Column:
    """Planar area that the polygons of two valid shapes share; NULL if either has no area."""
    return _call("geocurate_shared_area", a, b)


def shape_is_valid(shape: Column | str) -> Column:
    """OGC validity of any readable WKB geometry, collections checked part by part."""
    return _call("geocurate_shape_is_valid", shape)


def shape_type(shape: Column | str) -> Column:
    """Geometry type name of any readable WKB geometry."""
    return _call("geocurate_shape_type", shape)


def shape_text(shape: Column | str) -> Column:
    """Well-known text of any readable WKB geometry."""
    return _call("geocurate_shape_text", shape)
