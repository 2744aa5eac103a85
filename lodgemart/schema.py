"""Declared schemas and rules of the hotel and shop tables.

One ``TableSpec`` per table drives every integrity job: required columns,
primary keys, foreign keys with their referential actions, value lists,
positive amounts, date order, declared text lengths and identity sequences.
Money is ``decimal(19,4)``, keys are ``bigint``, timestamps carry no zone.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
KEY = T.LongType()
TS = T.TimestampNTZType()
TEXT = T.StringType()
INT = T.IntegerType()


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    on_delete: str = "no_action"  # no_action | cascade | set_null | set_default
    on_update: str = "no_action"  # no_action | cascade
    default: int | None = None  # value used by set_default


@dataclass(frozen=True)
class Check:
    """A row check; ``kind`` is ``positive`` (column > 0) or ``before``
    (start < end).  NULL operands pass, as in SQL check constraints."""
    name: str
    kind: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str | None = None
    required: tuple[str, ...] = ()
    domains: dict[str, tuple[str, ...]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)
    ranges: dict[str, tuple[int, int]] = field(default_factory=dict)
    checks: tuple[Check, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    identity: tuple[int, int] | None = None  # (seed, step)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def not_null(self) -> tuple[str, ...]:
        """Required columns with the key first (a key implies NOT NULL)."""
        cols = ([self.key] if self.key else []) + [c for c in self.required if c != self.key]
        return tuple(cols)


# Allowed values of the constrained text columns, as declared.
ROOM_TYPES = ("Single", "Double", "Mega", "Enterprise")
FLOOR_LOCATIONS = ("First-Floor", "Last-Floor")
CANCEL_INITIATORS = ("Clients", "Management")
GENDERS = ("M", "F")

# Least and greatest value of the declared small number types.
TINYINT = (0, 255)
SMALLINT = (-32768, 32767)

# Placeholder guest that bookings of deleted guests point to.
DELETED_GUEST_ID = -1

ROOM_STRUCTURES = TableSpec(
    name="room_structures",
    columns=(("structure_id", KEY), ("room_type", TEXT), ("day_price", MONEY),
             ("length", INT), ("breadth", INT), ("number_of_occupants", INT),
             ("number_of_beds", INT), ("bed_type", TEXT), ("number_of_fans", INT),
             ("number_of_televisions", INT), ("number_of_ac", INT),
             ("number_of_chairs", INT), ("number_of_tables", INT)),
    key="structure_id",
    required=("room_type", "day_price", "length", "breadth", "number_of_occupants",
              "number_of_beds", "bed_type", "number_of_fans"),
    domains={"room_type": ROOM_TYPES},
    lengths={"room_type": 20, "bed_type": 20},
    ranges=dict.fromkeys(("length", "breadth", "number_of_occupants", "number_of_beds", "number_of_fans",
                          "number_of_televisions", "number_of_ac", "number_of_chairs", "number_of_tables"),
                         TINYINT),
    checks=(Check("day_price_positive", "positive", ("day_price",)),),
    identity=(1, 1),
)

ROOMS = TableSpec(
    name="rooms",
    columns=(("id", KEY), ("structure_id", KEY), ("floor_location", TEXT)),
    key="id",
    required=("structure_id", "floor_location"),
    domains={"floor_location": FLOOR_LOCATIONS},
    lengths={"floor_location": 20},
    foreign_keys=(ForeignKey("structure_id", "room_structures", "structure_id",
                             on_delete="no_action", on_update="cascade"),),
    identity=(1, 1),
)

GUESTS = TableSpec(
    name="guests",
    columns=(("id", KEY), ("first_name", TEXT), ("last_name", TEXT),
             ("phone_number", TEXT), ("email_address", TEXT)),
    key="id",
    required=("first_name", "last_name", "phone_number"),
    lengths={"first_name": 20, "last_name": 20, "phone_number": 15, "email_address": 50},
    identity=(1, 1),
)

BOOKINGS = TableSpec(
    name="bookings",
    columns=(("id", KEY), ("room_id", KEY), ("client_id", KEY),
             ("booking_placement_date", TS), ("entry_date", TS), ("exit_date", TS)),
    key="id",
    required=("room_id", "client_id"),
    checks=(Check("entry_before_exit", "before", ("entry_date", "exit_date")),),
    foreign_keys=(
        ForeignKey("room_id", "rooms", "id", on_delete="no_action", on_update="cascade"),
        ForeignKey("client_id", "guests", "id", on_delete="set_default",
                   on_update="cascade", default=DELETED_GUEST_ID),
    ),
    identity=(100, 3),
    defaults={"client_id": DELETED_GUEST_ID, "booking_placement_date": "as_of"},
)

BOOKING_PAYMENTS = TableSpec(
    name="booking_payments",
    columns=(("confirmation_id", KEY), ("booking_id", KEY), ("client_id", KEY),
             ("amount_paid", MONEY), ("date_of_payment", TS)),
    key="confirmation_id",
    required=("booking_id",),
    checks=(Check("amount_paid_positive", "positive", ("amount_paid",)),),
    foreign_keys=(
        ForeignKey("booking_id", "bookings", "id", on_delete="no_action"),
        ForeignKey("client_id", "guests", "id", on_delete="set_null", on_update="cascade"),
    ),
    identity=(100, 1),
    defaults={"date_of_payment": "as_of"},
)

CANCELLED_BOOKINGS = TableSpec(
    name="cancelled_bookings",
    columns=(("booking_id", KEY), ("initiator", TEXT), ("reason", TEXT), ("cancel_date", TS)),
    key="booking_id",
    domains={"initiator": CANCEL_INITIATORS},
    lengths={"initiator": 15, "reason": 20},
    foreign_keys=(ForeignKey("booking_id", "bookings", "id", on_delete="no_action"),),
    defaults={"reason": "Unpaid", "cancel_date": "as_of"},
)

CUSTOMERS = TableSpec(
    name="customers",
    columns=(("customer_id", KEY), ("first_name", TEXT), ("middle_name", TEXT),
             ("last_name", TEXT), ("gender", TEXT), ("date_of_birth", TS),
             ("phone_number", TEXT), ("email_address", TEXT), ("sign_up_date", TS)),
    key="customer_id",
    required=("first_name", "last_name", "gender", "date_of_birth", "phone_number",
              "email_address"),
    domains={"gender": GENDERS},
    lengths={"first_name": 20, "middle_name": 20, "last_name": 20, "gender": 2,
             "phone_number": 30, "email_address": 40},
    identity=(1, 1),
    defaults={"sign_up_date": "as_of"},
)

CUSTOMER_ADDRESSES = TableSpec(
    name="customer_addresses",
    columns=(("customer_id", KEY), ("street_address", TEXT), ("city", TEXT),
             ("state", TEXT), ("country", TEXT)),
    key=None,
    required=("street_address", "city", "state", "country"),
    lengths={"street_address": 50, "city": 30, "state": 40, "country": 50},
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id",
                             on_delete="set_null", on_update="cascade"),),
)

PRODUCTS = TableSpec(
    name="products",
    columns=(("product_id", KEY), ("product_name", TEXT), ("unit_price", MONEY),
             ("quantity", INT)),
    key="product_id",
    required=("product_name", "unit_price", "quantity"),
    lengths={"product_name": 50},
    ranges={"quantity": SMALLINT},
    identity=(1, 1),
)

SHOP_ORDERS = TableSpec(
    name="shop_orders",
    columns=(("order_id", KEY), ("customer_id", KEY), ("product_id", KEY),
             ("product_quantity", INT), ("payment_means", TEXT), ("order_date", TS),
             ("delivery_date", TS)),
    key="order_id",
    required=("customer_id", "product_id", "product_quantity"),
    lengths={"payment_means": 20},
    ranges={"product_quantity": SMALLINT},
    checks=(Check("order_before_delivery", "before", ("order_date", "delivery_date")),),
    foreign_keys=(
        ForeignKey("customer_id", "customers", "customer_id", on_delete="cascade",
                   on_update="cascade"),
        ForeignKey("product_id", "products", "product_id", on_delete="no_action",
                   on_update="cascade"),
    ),
    identity=(100, 1),
    defaults={"payment_means": "Transfer", "order_date": "as_of"},
)

PURCHASES = TableSpec(
    name="purchases",
    columns=(("transaction_id", KEY), ("product_id", KEY), ("quantity_purchased", INT)),
    key="transaction_id",
    ranges={"quantity_purchased": SMALLINT},
    required=("quantity_purchased",),
    foreign_keys=(ForeignKey("product_id", "products", "product_id",
                             on_delete="set_default", on_update="cascade", default=None),),
    identity=(100, 1),
    defaults={"product_id": None},
)

ORDER_FEED = TableSpec(
    name="order_feed",
    columns=(("feed_id", KEY), ("received_at", TS), ("source", TEXT), ("payload", TEXT)),
    key="feed_id",
)

HOTEL_TABLES = (ROOM_STRUCTURES, ROOMS, GUESTS, BOOKINGS, BOOKING_PAYMENTS, CANCELLED_BOOKINGS)
SHOP_TABLES = (CUSTOMERS, CUSTOMER_ADDRESSES, PRODUCTS, SHOP_ORDERS, PURCHASES)
ALL_TABLES = HOTEL_TABLES + SHOP_TABLES
SPECS = {s.name: s for s in ALL_TABLES + (ORDER_FEED,)}
