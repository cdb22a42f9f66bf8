"""Column expressions for URLs. A null URL, or one without `://`, has an empty host and path."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    split,
    translate,
    when,
)

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for traffic attribution.
TRACKING_PARAMETER_PATTERN = r"^(utm_[^=]*|gclid|fbclid)(=|$)"


def extract_host(url: Column) -> Column:
    """Extract the text from the first `://` to the next `/`, `?` or `#`, lowercasing A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to `?` or `#`."""
    return _extract_url_part(url, 2)


def url_key(url: Column) -> Column:
    """Normalize a URL to a SURT-style key like `com,example)/a?x=1`, or null if it has no host.

    Drops the scheme, user info, default port, `www.`, trailing slashes, fragment and tracking
    parameters, and sorts the remaining parameters. The host labels are reversed so that a site's
    keys sort together.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    host_and_path = concat(
        array_join(reverse(split(host, r"\.")), ","),
        lit(")"),
        rtrim(extract_path(url), lit("/")),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(host != "", concat_ws("?", host_and_path, query))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), URL_PARTS_PATTERN, group_index)
