"""Normalization of detector labels and free-text location names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    left,
    lit,
    lower,
    nullif,
    regexp_replace,
    substr,
    translate,
    upper,
    when,
)

PERSON = "person"
HELMET = "helmet"
MOTORCYCLE = "motorcycle"
CAR = "car"
TRAFFIC_LIGHT = "traffic_light"
OTHER = "other"

# Detector labels per object class. Any label containing TRAFFIC_LIGHT_KEYWORD is a traffic light.
CLASS_LABELS = {
    PERSON: ("person",),
    HELMET: ("helmet",),
    MOTORCYCLE: ("motorbike", "motorcycle", "scooter", "moped"),
    CAR: ("car", "bus", "truck", "van"),
}
TRAFFIC_LIGHT_KEYWORD = "traffic"


def object_class(label: Column) -> Column:
    """Map a label to the object class used by the rules. Case-insensitive; does not trim."""
    lowered = lower(label)
    class_expr = when(lowered.contains(TRAFFIC_LIGHT_KEYWORD), TRAFFIC_LIGHT)
    for name, labels in CLASS_LABELS.items():
        class_expr = class_expr.when(lowered.isin(*labels), name)
    return class_expr.otherwise(OTHER)


def capitalized(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest, including later words."""
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))


def location_key(location: Column) -> Column:
    """Normalize a location name so that, e.g., "Junction - 7 " and "junction_7" share a key.

    Only A to Z are lowercased, so the key doesn't depend on the locale or Unicode version.
    """
    lowered = translate(
        location, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return nullif(btrim(regexp_replace(lowered, "[ _-]+", "_"), lit("_")), lit(""))
