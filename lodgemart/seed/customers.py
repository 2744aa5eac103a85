"""Seeding customers from source contacts.

``contacts`` has one row per source contact: ``source_key`` (unique) and the
customer columns ``first_name, middle_name, last_name, gender,
date_of_birth, phone_number, email_address``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart import DEFAULT_AS_OF
from lodgemart.functions.columns import add_years, concat_text
from lodgemart.operators.identity import assign_identity
from lodgemart.operators.loading import apply_defaults
from lodgemart.operators.relational import top_k
from lodgemart.schema import CUSTOMERS

CONTACT_COLUMNS = ["first_name", "middle_name", "last_name", "gender", "date_of_birth",
                   "phone_number", "email_address"]
CUSTOMER_COLUMNS = ["customer_id", *CONTACT_COLUMNS, "sign_up_date"]


def load_customers(contacts: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One customer per contact: ids 1, 2, ... in source-key order; the
    omitted sign-up date takes its default, the load's clock.  Text is
    copied as given."""
    numbered = assign_identity(contacts, ["source_key"], "customer_id", seed=1, step=1)
    return apply_defaults(numbered.select("customer_id", *CONTACT_COLUMNS), CUSTOMERS, as_of)


def derive_customers(contacts: DataFrame, last_id: int, n: int | None = 1,
                     as_of=DEFAULT_AS_OF) -> DataFrame:
    """Variant customers of the ``n`` contacts with the smallest source keys
    (all when ``n`` is None): first and last names swapped, birth one
    calendar year later (29 February becomes 28 February), '1' before the
    email ('1' alone when it is missing).  Ids continue after ``last_id``."""
    picked = contacts if n is None else top_k(contacts, n, [F.col("source_key").asc()])
    variants = picked.select(
        "source_key",
        F.col("last_name").alias("first_name"), "middle_name",
        F.col("first_name").alias("last_name"), "gender",
        add_years(F.col("date_of_birth"), 1).alias("date_of_birth"), "phone_number",
        concat_text(F.lit("1"), F.col("email_address")).alias("email_address"))
    numbered = assign_identity(variants, ["source_key"], "customer_id", seed=1, step=1, last=last_id)
    return apply_defaults(numbered.select("customer_id", *CONTACT_COLUMNS), CUSTOMERS, as_of)
