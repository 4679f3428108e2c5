"""Schemas for the shop's four source tables. These definitions drive decoding, validation and loading."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# CDC publishes each table's changes to the topic <prefix>.<schema>.<table>.
TOPIC_PREFIX = "business"
SOURCE_SCHEMA = "public"


@dataclass(frozen=True)
class Field:
    """A required column. `type` is bigint, int, double, string or date."""

    name: str
    type: str
    max_length: int | None = None
    unique: bool = False
    parent: str | None = None

    @property
    def is_numeric(self) -> bool:
        return self.type in ("bigint", "int", "double")


@dataclass(frozen=True)
class Table:
    """A source table whose first field is its 64-bit primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return self.columns[1:]

    @property
    def date_columns(self) -> list[str]:
        return [field.name for field in self.fields if field.type == "date"]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def amount(self) -> str | None:
        """The name of the monetary amount column, or None if the table has none."""
        return next(
            (field.name for field in self.fields if field.type == "double"), None
        )

    @property
    def topic(self) -> str:
        return f"{TOPIC_PREFIX}.{SOURCE_SCHEMA}.{self.name}"

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def only(self, *columns: str) -> Table:
        """Prune the schema to the primary key and `columns`, so that decoding skips the other fields."""
        return Table(
            self.name, tuple(f for f in self.fields if f.name in (self.key, *columns))
        )


CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", "bigint"),
        Field("name", "string", max_length=100),
        Field("email", "string", max_length=100, unique=True),
        Field("registration_date", "date"),
    ),
)
PRODUCTS = Table(
    "products",
    (
        Field("product_id", "bigint"),
        Field("name", "string", max_length=100),
        Field("category", "string", max_length=50),
        Field("price", "double"),
        Field("stock", "int"),
    ),
)
ORDERS = Table(
    "orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint", parent="customers"),
        Field("order_date", "date"),
        Field("total_amount", "double"),
    ),
)
ORDER_ITEMS = Table(
    "order_items",
    (
        Field("id", "bigint"),
        Field("order_id", "bigint", parent="orders"),
        Field("product_id", "bigint", parent="products"),
        Field("quantity", "int"),
        Field("price", "double"),
    ),
)

# Listed in foreign key dependency order, parent tables first.
TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
TABLES_BY_NAME = {table.name: table for table in TABLES}

ORDER_METRICS = "order_metrics"
LAKE_TABLES = (*TABLES_BY_NAME, ORDER_METRICS)


def column_types(tables: Iterable[Table] = TABLES) -> dict[str, str]:
    """Return the merged schema for a union of `tables`, as a mapping of column name to type."""
    return {field.name: field.type for table in tables for field in table.fields}
