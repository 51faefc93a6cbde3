"""Country names as written on listing pages, mapped to ISO 3166-1 alpha-3 codes."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Names in common use that differ from the English display names of the Java runtime.
OTHER_NAMES = {
    "Bosnia and Herzegovina": "BIH",
    "Brunei Darussalam": "BRN",
    "Cape Verde": "CPV",
    "Czech Republic": "CZE",
    "Democratic Republic of the Congo": "COD",
    "Hong Kong": "HKG",
    "Ivory Coast": "CIV",
    "Korea": "KOR",
    "Macao": "MAC",
    "Macau": "MAC",
    "Macedonia": "MKD",
    "Myanmar": "MMR",
    "Palestine": "PSE",
    "Republic of Korea": "KOR",
    "Republic of the Congo": "COG",
    "Russian Federation": "RUS",
    "Swaziland": "SWZ",
    "The Netherlands": "NLD",
    "Trinidad and Tobago": "TTO",
    "Turkey": "TUR",
    "Türkiye": "TUR",
    "UK": "GBR",
    "USA": "USA",
    "United States of America": "USA",
    "Viet Nam": "VNM",
}


@lru_cache(maxsize=1)
def alpha3_codes() -> dict[str, str]:
    """Country name to code: every ISO 3166-1 country that the Java runtime knows, and ``OTHER_NAMES``."""
    locale = SparkSession.active()._jvm.java.util.Locale
    countries = [locale("", code) for code in locale.getISOCountries()]
    return {c.getDisplayCountry(locale.ENGLISH): c.getISO3Country() for c in countries} | OTHER_NAMES


def country_alpha3(country: Column | str) -> Column:
    """ISO alpha-3 code of a country name; null for an unknown or null name."""
    c = F.col(country) if isinstance(country, str) else country
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(alpha3_codes().items())])
    return F.try_element_at(mapping, c)
