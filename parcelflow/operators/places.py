"""One clean spelling of the city and state of every customer and seller."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPACE = r"[\s\p{Z}]+"


def _accented_letters() -> tuple[str, str]:
    """Latin letters with accents, and the base letter of each."""
    letters = {}
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00)):
        base, *marks = unicodedata.normalize("NFD", chr(code))
        if marks:
            letters[chr(code)] = base
    return "".join(letters), "".join(letters.values())


def _trimmed(c: Column) -> Column:
    text = F.regexp_replace(c, f"^{_SPACE}|{_SPACE}$", "")
    return F.when(text != "", text)


def clean_state(c: Column) -> Column:
    """Upper case without outer white space; NULL if nothing is left."""
    return _trimmed(F.upper(c))


def clean_city(c: Column) -> Column:
    """Lower case without accents, extra white space or what follows a '/'; NULL if nothing is left."""
    plain = F.translate(F.substring_index(c, "/", 1), *_accented_letters())
    plain = F.regexp_replace(F.lower(plain), r"\p{M}+", "")
    return _trimmed(F.regexp_replace(plain, _SPACE, " "))


def _usual(geolocation: DataFrame, value: Column, name: str) -> DataFrame:
    """The most frequent value per zip prefix, the lowest of equally frequent ones."""
    counts = (geolocation.select(F.col("geolocation_zip_code_prefix").alias("zip"), value.alias("_v"))
              .where(F.col("zip").isNotNull() & F.col("_v").isNotNull())
              .groupBy("zip", "_v").agg((-F.count(F.lit(1))).alias("_n")))
    return counts.groupBy("zip").agg(F.min_by("_v", F.struct("_n", "_v")).alias(name))


def clean_places(customers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """City and state per customer and seller, gaps filled from the places of their zip prefix.

    ``customers`` and ``sellers`` have one row per id.
    """
    def parties(df: DataFrame, party: str) -> DataFrame:
        return df.select(F.lit(party).alias("party"), F.col(f"{party}_id").alias("party_id"),
                         F.col(f"{party}_zip_code_prefix").alias("zip"),
                         clean_city(F.col(f"{party}_city")).alias("city"),
                         clean_state(F.col(f"{party}_state")).alias("state"))

    cities = _usual(geolocation, clean_city(F.col("geolocation_city")), "_city")
    states = _usual(geolocation, clean_state(F.col("geolocation_state")), "_state")
    return (parties(customers, "customer").unionByName(parties(sellers, "seller"))
            .join(cities.join(states, "zip", "full"), "zip", "left")
            .select("party", "party_id", F.coalesce("city", "_city").alias("city"),
                    F.coalesce("state", "_state").alias("state")))
