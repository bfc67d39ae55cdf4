"""Building maps from keys that may repeat, whatever the session's policy on duplicate keys is."""

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, expr, get, struct

# Sorted by falling key and place, an entry is the last of its key if the one before it has another.
_LAST_WINS_MAP_SQL = """given -> map_zip_with(
    map_from_entries(transform(array_distinct(given.keys), key -> struct(key, true))),
    transform(
        array(sort_array(transform(given.keys, (key, n) -> named_struct('key', key, 'place', n)), false)),
        sorted -> map_from_entries(filter(sorted, (entry, n) -> NOT entry.key <=> get(sorted, n - 1).key)))[0],
    (key, first, place) -> given.values[place])"""


def map_with_last_values(keys: Column, values: Column) -> Column:
    """A map in which a repeated key keeps its first place and takes its last value. It costs one sort of the keys."""
    given = struct(keys.alias("keys"), values.alias("values"))
    return get(call_function("transform", array(given), expr(_LAST_WINS_MAP_SQL)), 0)
