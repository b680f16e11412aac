"""Text clean-up of carrier, city and data-source values, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers in reported carrier names: "formerly known as" and "doing business as", with a space on
# each side so that a marker inside a word does not split it.
FORMERLY_KNOWN_AS = " fka | f/k/a "
DOING_BUSINESS_AS = " dba | d/b/a "

# Labels of the traffic reports' data-source codes.
DATA_SOURCE_LABELS = {
    "DU": "Domestic US Carriers Only",
    "DF": "Domestic Foreign Carriers",
    "IF": "International Foreign Carriers",
    "IU": "International US Carriers Only",
}

DOMESTIC_SOURCES = ("DU", "DF")
INTERNATIONAL_SOURCES = ("IU", "IF")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_carrier_name(name: Column | str) -> Column:
    """The current trading name of a reported carrier name.

    Case-sensitive, nothing trimmed. If the name mentions ``fka`` or ``f/k/a`` anywhere (even
    inside a word) the result is the text before the first spaced marker, or the whole name when
    no spaced marker exists. Otherwise it is the text after the last spaced ``dba``/``d/b/a``
    marker, or the whole name.
    """
    n = _col(name)
    mentions_former = n.contains("fka") | n.contains("f/k/a")
    before_former = F.split(n, FORMERLY_KNOWN_AS, 2).getItem(0)
    after_trading = F.element_at(F.split(n, DOING_BUSINESS_AS, -1), -1)
    return F.when(n.isNull(), F.lit(None).cast("string")).when(mentions_former, before_former).otherwise(after_trading)


def city_part(city_name: Column | str) -> Column:
    """Text before the first comma of a ``City, ST`` value, untrimmed; the whole value if none."""
    return F.substring_index(_col(city_name), ",", 1)


def data_source_label(code: Column | str) -> Column:
    """Label of a data-source code; null for any other value (case matters)."""
    c = _col(code)
    expr = None
    for k, label in DATA_SOURCE_LABELS.items():
        expr = (F.when(c == k, F.lit(label)) if expr is None else expr.when(c == k, F.lit(label)))
    return expr
