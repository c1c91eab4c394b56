"""Row-level derived columns: surrogate keys, bucket numbers, URL parts and
distances, all built from Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tapline.functions.geo import EARTH_RADIUS_MI, KM_PER_MILE, haversine

# Stand-in text for a NULL field inside a surrogate key.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def surrogate_key(fields: Sequence[str], null_text: str = NULL_KEY_TEXT) -> Column:
    """MD5 (32 lower-case hex characters) of the fields as text joined by ``-``.

    A NULL field is replaced by ``null_text``.  Fractional numbers should be
    cast to a decimal first so their text form is stable.
    """
    parts = [F.coalesce(F.col(f).cast("string"), F.lit(null_text)) for f in fields]
    return F.md5(F.concat_ws("-", *parts))


def bucket_number(value, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket: 0 below ``min_value``, ``num_buckets + 1`` at or
    above ``max_value``, else ``floor((x - min) / width) + 1``; NULL stays NULL."""
    x = F.col(value) if isinstance(value, str) else value
    width = (max_value - min_value) / num_buckets
    inside = F.floor((x - F.lit(min_value)) / F.lit(width)) + 1
    return (
        F.when(x.isNull(), F.lit(None))
        .when(x < F.lit(min_value), F.lit(0))
        .when(x >= F.lit(max_value), F.lit(num_buckets + 1))
        .otherwise(inside)
        .cast("long")
    )


def url_host(url) -> Column:
    """Host: schemes removed, text before the first ``/`` and then before ``?``."""
    u = F.col(url) if isinstance(url, str) else url
    for scheme in ["android-app://", "http://", "https://"]:
        u = F.replace(u, F.lit(scheme), F.lit(""))
    return F.substring_index(F.substring_index(u, "/", 1), "?", 1)


def url_path(url) -> Column:
    """Path without its leading slash, cut at ``?`` (a ``#fragment`` stays).

    Without any ``/`` the path is ``''`` when a ``?`` exists, else the whole
    scheme-less url.
    """
    u = F.col(url) if isinstance(url, str) else url
    for scheme in ["http://", "https://"]:
        u = F.replace(u, F.lit(scheme), F.lit(""))
    slash = F.instr(u, "/")
    after = F.substring_index(u.substr(slash + 1, F.length(u)), "?", 1)
    return (
        F.when(slash > 0, after)
        .when(F.instr(u, "?") > 0, F.lit(""))
        .otherwise(u)
    )


def url_parameter(url, name: str) -> Column:
    """Text after the first ``name=`` up to the next ``&``; NULL when empty or absent."""
    u = F.col(url) if isinstance(url, str) else url
    key = f"{name}="
    pos = F.instr(u, key)
    value = F.substring_index(u.substr(pos + len(key), F.length(u)), "&", 1)
    return F.when(pos > 0, F.nullif(value, F.lit("")))


def url_breakdown(df: DataFrame, url: str, params: Sequence[str] = ("id",)) -> DataFrame:
    """Add ``url_host``, ``url_path`` and ``url_<param>`` columns."""
    cols = {"url_host": url_host(url), "url_path": url_path(url)}
    for p in params:
        cols[f"url_{p}"] = url_parameter(url, p)
    return df.withColumns(cols)


def distance_miles_km(lat1: str, lon1: str, lat2: str, lon2: str) -> tuple[Column, Column]:
    """Unrounded great-circle distance on the 3961-mile sphere, in miles and km."""
    mi = haversine(lat1, lon1, lat2, lon2, radius=EARTH_RADIUS_MI)
    return mi, mi * F.lit(KM_PER_MILE)
