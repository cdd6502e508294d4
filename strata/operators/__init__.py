"""DataFrame-to-DataFrame operators built from Spark's public API."""

from strata.operators.asof import asof_join, day_bucket
from strata.operators.joins import hot_key_join, key_counts, match_count
from strata.operators.numbering import number_rows
from strata.operators.ordering import null_lowest_key, null_lowest_sort
from strata.operators.sequence import previous_value
from strata.operators.versions import history, read_version, update_where, write_version

__all__ = [
    "asof_join",
    "day_bucket",
    "history",
    "hot_key_join",
    "key_counts",
    "match_count",
    "null_lowest_key",
    "null_lowest_sort",
    "number_rows",
    "previous_value",
    "read_version",
    "update_where",
    "write_version",
]
