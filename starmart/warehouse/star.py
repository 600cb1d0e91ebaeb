"""Facts joined to their dimensions: the read layer for all cubes, reports and analyses.

Callers request the attributes they need, and only those dimensions and roles are joined. Date and
time attributes are prefixed with their role, as in ``purchase_year`` or ``delivered_military_hour``.

Two implementations share the same interface. ``StoredStar`` reads a loaded warehouse.
``SourceStar`` applies the load rules directly to the source tables, for reporting on an export
that has not been loaded.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, datediff

from starmart.functions.dates import date_from_key
from starmart.operators.combining import prepare_lookup_table
from starmart.sources.export import Sources
from starmart.sources.files import Folder
from starmart.warehouse.calendars import calendar_days, clock_seconds
from starmart.warehouse.cleaning import (
    average_coordinates_by_zip,
    filter_within_calendar,
)
from starmart.warehouse.dimensions import (
    get_first_payments,
    build_product_members,
    with_coordinates,
)
from starmart.warehouse.facts import (
    deduplicate_items,
    join_order_customers,
    build_order_headers,
    build_review_rows,
)
from starmart.warehouse.schema import (
    ORDER_ROLES,
    SCD1_COLUMNS,
    RELATIONSHIPS,
    REVIEW_ROLE,
    STAR_TABLES,
    SCD2_COLUMNS,
)
from starmart.warehouse.storage import Warehouse

_METADATA_COLUMNS = {"order_id", "load_no", *SCD2_COLUMNS, *SCD1_COLUMNS}

# The attributes available from each entity dimension.
ENTITY_ATTRIBUTES = {
    entity: [
        name
        for name in STAR_TABLES[RELATIONSHIPS["fact_orders"][entity]].attributes
        if name not in _METADATA_COLUMNS
    ]
    for entity in ("customer", "seller", "product", "payment")
}

# The order line and review columns available without a dimension join.
LINE_COLUMNS = (
    "order_id",
    "order_item_id",
    *(f"{role}_{dim_type}_fk" for role in ORDER_ROLES for dim_type in ("date", "time")),
    "price",
    "freight_value",
    "order_status",
    "purchased_at",
    "delivered_at",
    "delivery_days",
    "is_late",
)
REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_date_fk",
    "review_time_fk",
    "review_score",
)


@dataclass(frozen=True)
class Period:
    """A date filter for the Year and Month slicers. An empty selection matches everything.

    Order lines are filtered on the date of ``role``, and reviews on the review date. Rows with a
    missing date are excluded whenever a slicer is set.
    """

    years: Collection[int] = ()
    months: Collection[int] = ()
    role: str = "purchase"

    def selects(self, role: str | None = None) -> Column:
        """Return a predicate on the date key of ``role``, which defaults to the period's role."""
        date_key = f"{role or self.role}_date_fk"
        return self._matches(
            f"IF({date_key} > 0, {date_key} div 10000, 0)",
            f"IF({date_key} > 0, {date_key} div 100 % 100, 0)",
        )

    def selects_partition(self) -> Column:
        """Return the equivalent predicate on the partition columns of a stored fact."""
        return self._matches("year", "month")

    def _matches(self, year_expr: str, month_expr: str) -> Column:
        slicers = ((year_expr, self.years), (month_expr, self.months))
        predicates = [
            f"{expr} IN ({', '.join(str(int(n)) for n in values)})"
            for expr, values in slicers
            if values
        ]
        return F.expr(" AND ".join(predicates) or "true")


ALL_TIME = Period()


class Star(ABC):
    """Interface for querying order lines and reviews with their dimension attributes."""

    def lines(self, *attributes: str, period: Period = ALL_TIME) -> DataFrame:
        """Return one row per order line, with ``LINE_COLUMNS`` and the requested attributes.

        ``delivery_days`` is the number of calendar days from purchase to delivery, or null if
        undelivered. ``is_late`` is true when the delivery date is after the estimated date.
        """
        lines = self._lines(attributes, period).withColumns(
            {
                "delivery_days": datediff(
                    date_from_key("delivered_date_fk"),
                    date_from_key("purchase_date_fk"),
                ),
                "is_late": F.expr(
                    "estimated_date_fk > 0 AND delivered_date_fk > estimated_date_fk"
                ),
            }
        )
        return self._with_roles(lines, ORDER_ROLES, attributes).selectExpr(
            *dict.fromkeys(LINE_COLUMNS + attributes)
        )

    def reviews(self, *attributes: str, period: Period = ALL_TIME) -> DataFrame:
        """Return one row per order review, with ``REVIEW_COLUMNS`` and the requested attributes."""
        reviews = self._with_roles(
            self._reviews(attributes, period), [REVIEW_ROLE], attributes
        )
        return reviews.selectExpr(*dict.fromkeys(REVIEW_COLUMNS + attributes))

    def order_scores(self) -> DataFrame:
        """Return the count (``scores``) and sum (``points``) of review scores per reviewed order."""
        return (
            self.reviews()
            .groupBy("order_id")
            .agg(
                count("review_score").alias("scores"),
                F.sum("review_score").alias("points"),
            )
        )

    def varies_within_order(self, attribute: str) -> bool:
        """Return whether an attribute can differ between lines of the same order."""
        line_attributes = (
            "order_item_id",
            "price",
            "freight_value",
            *ENTITY_ATTRIBUTES["seller"],
            *ENTITY_ATTRIBUTES["product"],
        )
        return attribute in line_attributes

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the date dimension."""

    @abstractmethod
    def clock(self) -> DataFrame:
        """Return the time dimension."""

    @abstractmethod
    def seller_ids(self) -> DataFrame:
        """Return the ``seller_id`` of every seller, including those without order lines."""

    @abstractmethod
    def _lines(self, attributes: Sequence[str], period: Period) -> DataFrame:
        """Return the period's order lines with at least the entity attributes in ``attributes``."""

    @abstractmethod
    def _reviews(self, attributes: Sequence[str], period: Period) -> DataFrame:
        """Return the period's reviews with at least the customer attributes in ``attributes``."""

    def _with_roles(
        self, df: DataFrame, roles: Sequence[str], attributes: Sequence[str]
    ) -> DataFrame:
        for dim_type, get_dimension in (("date", self.calendar), ("time", self.clock)):
            for role in roles:
                requested_attributes = [
                    name
                    for name in STAR_TABLES[f"dim_{dim_type}"].attributes
                    if f"{role}_{name}" in attributes
                ]
                if requested_attributes:
                    join_key = f"{role}_{dim_type}_fk"
                    role_dimension = get_dimension().selectExpr(
                        f"{dim_type}_sk AS {join_key}",
                        *(f"{n} AS {role}_{n}" for n in requested_attributes),
                    )
                    # Safe to broadcast: the date and time dimensions do not grow with the data.
                    df = df.join(broadcast(role_dimension), join_key, "left")
        return df


def _get_requested_attributes(entity: str, attributes: Sequence[str]) -> list[str]:
    return [name for name in ENTITY_ATTRIBUTES[entity] if name in attributes]


class StoredStar(Star):
    """Star schema backed by a loaded warehouse. Fact rows join to the customer version they were loaded with.

    Other stored fact columns, such as surrogate keys, can also be requested as attributes.
    If ``months`` is given, only those fact partitions are read.
    """

    def __init__(
        self, warehouse: Warehouse, months: Collection[str] | None = None
    ) -> None:
        self.warehouse, self.months = warehouse, months

    def varies_within_order(self, attribute: str) -> bool:
        # A deferred line may have been loaded with a later version of the customer.
        return (
            super().varies_within_order(attribute)
            or attribute in ENTITY_ATTRIBUTES["customer"]
        )

    def calendar(self) -> DataFrame:
        return self.warehouse.dim_date.read()

    def clock(self) -> DataFrame:
        return self.warehouse.dim_time.read()

    def seller_ids(self) -> DataFrame:
        return self.warehouse.dim_seller.read().select("seller_id")

    def _lines(self, attributes: Sequence[str], period: Period) -> DataFrame:
        predicate = (
            period.selects_partition()
            if period.role == "purchase"
            else period.selects()
        )
        lines = self._fact("fact_orders", predicate)
        # Id columns are wide, so the joins that add them run last.
        for entity in sorted(
            ENTITY_ATTRIBUTES, key=lambda entity: f"{entity}_id" in attributes
        ):
            lines = self._with_entity(lines, entity, attributes)
        return lines

    def _reviews(self, attributes: Sequence[str], period: Period) -> DataFrame:
        return self._with_entity(
            self._fact("fact_reviews", period.selects_partition()),
            "customer",
            attributes,
        )

    def _fact(self, name: str, predicate: Column) -> DataFrame:
        table = self.warehouse[name]
        return table.read(
            predicate
            if self.months is None
            else predicate & table.in_partitions(self.months)
        )

    def _with_entity(
        self, df: DataFrame, entity: str, attributes: Sequence[str]
    ) -> DataFrame:
        requested_attributes = _get_requested_attributes(entity, attributes)
        if not requested_attributes:
            return df
        dimension = self.warehouse[RELATIONSHIPS["fact_orders"][entity]].read()
        return df.join(
            dimension.selectExpr(f"{entity}_sk AS {entity}_fk", *requested_attributes),
            f"{entity}_fk",
            "left",
        )


class SourceStar(Star):
    """Star schema computed from the sources. Equivalent to an initial load, without surrogate keys or writes.

    Other customer columns, such as ``customer_unique_id``, can also be requested as attributes.
    """

    def __init__(self, sources: Sources) -> None:
        self.sources = sources
        self._locations: DataFrame | None = None

    def calendar(self) -> DataFrame:
        return calendar_days(self.sources.spark)

    def clock(self) -> DataFrame:
        return clock_seconds(self.sources.spark)

    def seller_ids(self) -> DataFrame:
        return self.sources.sellers.select("seller_id")

    def loadable_orders(self, *attributes: str, period: Period = ALL_TIME) -> DataFrame:
        """Return deduplicated orders eligible for loading, with the requested customer and payment attributes."""
        sources = self.sources
        return (
            build_order_headers(filter_within_calendar(sources.orders))
            .filter(period.selects())
            .dropDuplicates(["order_id"])
            .join(
                self._parties(sources.customers, "customer", attributes), "customer_id"
            )
            .join(
                get_first_payments(
                    sources.payments, "payment_type", "payment_installments"
                ),
                "order_id",
            )
        )

    def loadable_items(self, *attributes: str) -> DataFrame:
        """Return deduplicated items whose seller and product exist, with the requested attributes of both."""
        sources = self.sources
        products = sources.products.select("product_id")
        if set(_get_requested_attributes("product", attributes)) - {"product_id"}:
            products = build_product_members(sources.products, sources.translations)
        sellers = self._parties(sources.sellers, "seller", attributes)
        return (
            deduplicate_items(sources.items)
            .join(sellers, "seller_id")
            .join(products, "product_id")
        )

    def _lines(self, attributes: Sequence[str], period: Period) -> DataFrame:
        # Deduplicate before any join, and join on order_id last. An order has at most 65,536
        # distinct items, so that join cannot be skewed, and a downstream groupBy on order_id
        # needs no shuffle.
        return self.loadable_items(*attributes).join(
            self.loadable_orders(*attributes, period=period), "order_id"
        )

    def _reviews(self, attributes: Sequence[str], period: Period) -> DataFrame:
        reviews = build_review_rows(self.sources.reviews).filter(
            period.selects(REVIEW_ROLE)
        )
        if not any(name.startswith("customer_") for name in attributes):
            return reviews
        customers = self._parties(self.sources.customers, "customer", attributes)
        return reviews.join(
            join_order_customers(self.sources.orders, customers), "order_id", "left"
        )

    def _parties(
        self, df: DataFrame, entity: str, attributes: Sequence[str]
    ) -> DataFrame:
        """Return sellers or customers, joining coordinates only if they are requested."""
        if set(_get_requested_attributes(entity, attributes)) <= set(df.columns):
            return df
        if self._locations is None:
            self._locations = prepare_lookup_table(
                average_coordinates_by_zip(self.sources.geolocation)
            )
        return with_coordinates(df, entity, self._locations)


def open_star(spark: SparkSession, path: str) -> Star:
    """Return the ``Star`` for a directory containing either a loaded warehouse or the source tables."""
    if Folder(spark, path).matching("fact_{orders,reviews}/_versions"):
        return StoredStar(Warehouse(spark, path))
    return SourceStar(Sources(spark, path))
