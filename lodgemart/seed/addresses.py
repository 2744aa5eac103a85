"""Seeding customer addresses from a three-level geography.

``addresses(address_key, street_address, city, state_key)`` point to
``states(state_key, state, country_key)``, which point to
``countries(country_key, country)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.identity import assign_identity
from lodgemart.operators.relational import top_k

ADDRESS_COLUMNS = ["customer_id", "street_address", "city", "state", "country"]


def load_addresses(addresses: DataFrame, states: DataFrame, countries: DataFrame,
                   n: int | None = None) -> DataFrame:
    """Flatten the geography (inner joins: unplaced addresses drop out),
    keep the first ``n`` by address key (all when None) and number them
    1, 2, ...; the number serves as the customer id."""
    flat = (addresses.join(states, "state_key", "inner").join(countries, "country_key", "inner")
            .select("address_key", "street_address", "city", "state", "country"))
    if n is not None:
        flat = top_k(flat, n, [F.col("address_key").asc()])
    numbered = assign_identity(flat, ["address_key"], "customer_id", seed=1, step=1)
    return numbered.select(*ADDRESS_COLUMNS)
