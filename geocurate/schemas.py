"""Layer names, layer order and the columns the curation relies on."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine layers of a snapshot, in load order.
ATTRIBUTE_LAYERS = (
    "process_register",
    "process_person",
    "process_event",
    "process_municipality",
    "person",
    "process_substance",
)
POLYGON_LAYERS = ("active_areas", "available_areas", "leased_areas")
SNAPSHOT_LAYERS = ATTRIBUTE_LAYERS + POLYGON_LAYERS

# Short layer label and rank of each polygon layer in the merged feature table.
POLYGON_LAYER_LABELS = {"active_areas": "active", "available_areas": "available", "leased_areas": "leased"}
POLYGON_LAYER_RANKS = {"active": 1, "available": 2, "leased": 3}

# Columns of the merged feature table.
FEATURE_COLUMNS = ("layer", "source_oid", "process_id", "area_ha", "shape")

# The register flag value that marks an active row; compared exactly.
ACTIVE_FLAG = "S"

# Dashboard cards whose reference date is stamped by every run.
STAMPED_CARD_IDS = (1, 6, 7)

POLYGON_LAYER_SCHEMA = T.StructType(
    [
        T.StructField("source_oid", T.LongType()),
        T.StructField("process_id", T.StringType()),
        T.StructField("area_ha", T.DoubleType()),
        T.StructField("shape", T.BinaryType()),
    ]
)

# Columns (name, type) that the curation needs in each layer; other columns pass through.
REQUIRED_COLUMNS = {
    "active_areas": (("source_oid", "bigint"), ("process_id", "string"), ("area_ha", "double"), ("shape", "binary")),
    "available_areas": (("source_oid", "bigint"), ("process_id", "string"), ("area_ha", "double"), ("shape", "binary")),
    "leased_areas": (("source_oid", "bigint"), ("process_id", "string"), ("area_ha", "double"), ("shape", "binary")),
    "process_register": (("process_id", "string"), ("active_flag", "string"), ("request_type_id", "int")),
    "process_event": (("process_id", "string"), ("event_code", "int"), ("event_ts", "timestamp")),
    "process_person": (("process_id", "string"), ("person_id", "bigint")),
    "process_municipality": (("process_id", "string"), ("municipality_code", "bigint"), ("area_share_pct", "double")),
    "person": (("person_id", "bigint"), ("name", "string")),
    "process_substance": (("process_id", "string"), ("substance_code", "int")),
    "dashboard_metadata": (("id", "int"), ("reference_date", "date")),
}

# Declared schemas used when loading a snapshot. Only the columns the curation reads are declared;
# columns outside the declaration are read as stored and passed through.
_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "double": T.DoubleType(),
    "binary": T.BinaryType(),
    "timestamp": T.TimestampNTZType(),
    "date": T.DateType(),
}
DECLARED_SCHEMAS = {
    layer: T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in cols])
    for layer, cols in REQUIRED_COLUMNS.items()
}
