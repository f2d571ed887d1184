"""Generate synthetic shop documents at any scale for demos and load tests.

Every value is derived from a hash of the seed, the field and the document's sequence number, so
the output is deterministic regardless of partitioning or task retries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    coalesce,
    col,
    element_at,
    format_string,
    least,
    lit,
    make_dt_interval,
    pmod,
    printf,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from loadstone.functions.times import HOUR, SECOND, format_iso_time, time_literal
from loadstone.plans.documents.collections import (
    CATEGORIES,
    EVENTS,
    RECOMMENDATIONS,
    REVIEWS,
    SESSIONS,
    TICKETS,
)

DOCUMENTS_PER_TASK = 2_000_000

# Categorical values to sample from: fixed pages, session actions, clickable elements, HTTP error
# codes and review flags.
FIXED_PAGES = ["/login", "/home", "/products", "/cart", "/checkout", "/order_confirm"]
ACTIONS = [
    "login",
    "view_product",
    "add_to_cart",
    "remove_from_cart",
    "search",
    "checkout",
    "logout",
]
ELEMENTS = ["button", "link", "image", "menu"]
ERROR_CODES = [400, 403, 404, 500]
FLAGS = ["spam", "offensive", "contains_images", "verified_purchase"]

# Sample text mixes Latin and Cyrillic to exercise encodings. %s is replaced with a product name.
PRODUCT_NAMES = ["kettle", "desk lamp", "backpack", "router", "чайник", "рюкзак"]
CUSTOMER_MESSAGE_TEMPLATES = [
    "Where is my %s?",
    "The card was declined for the %s.",
    "Please take the %s back.",
    "В коробке не тот %s.",
]
SUPPORT_MESSAGE_TEMPLATES = [
    "We are tracing the %s now.",
    "A new %s is on its way.",
    "Курьер заберёт %s завтра.",
]
REVIEW_TEMPLATES = [
    "This %s does its job.",
    "The %s feels flimsy.",
    "I would buy this %s again!",
    "Удобный %s, беру ещё один.",
]


@dataclass(frozen=True)
class ShopConfig:
    """User count, product count, time range and seed for the generated documents."""

    users: int = 123
    products: int = 333
    start: datetime = datetime(2024, 1, 1)
    end: datetime = datetime(2024, 1, 31, 23, 59, 59)
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.users, self.products) < 1 or self.end < self.start:
            raise ValueError(f"a shop needs users, products and a period, got {self}")


@dataclass(frozen=True)
class _Dice:
    """Deterministic per-document uniform sampler. Samples with different names are independent."""

    shop: ShopConfig
    scope: tuple[Column | str, ...]

    def within(self, salt: Column) -> "_Dice":
        return _Dice(self.shop, (*self.scope, salt))

    def bits(self, name: str) -> Column:
        return xxhash64(
            lit(self.shop.seed), lit(name), "doc_seq", *map(lit, self.scope)
        )

    def between(self, name: str, low: int, high: int | Column) -> Column:
        return pmod(self.bits(name), lit(high - low + 1)) + low

    def pick(self, name: str, values: Sequence[str | int]) -> Column:
        return element_at(
            lit(list(values)), self.between(name, 1, len(values)).cast("int")
        )

    def category(self, field: str) -> Column:
        return self.pick(field, CATEGORIES[field]).alias(field)

    def sentence(self, lines: Sequence[str]) -> Column:
        return printf(self.pick("line", lines), self.pick("goods", PRODUCT_NAMES))

    def user(self) -> Column:
        return _format_user_id(self.between("user", 1, self.shop.users)).alias(
            "user_id"
        )

    def product(self) -> Column:
        return _format_product_id(self.between("product", 1, self.shop.products)).alias(
            "product_id"
        )

    def time(self, spare: timedelta = timedelta()) -> Column:
        """Sample a whole second in the time range, at least ``spare`` before its end if possible."""
        seconds = max((self.shop.end - spare - self.shop.start) // SECOND, 0)
        offset = make_dt_interval(secs=self.between("time", 0, seconds))
        return time_literal(self.shop.start) + offset

    def numbers(self, name: str, fewest: int, most: int, max_value: int) -> Column:
        """Sample ``fewest`` to ``most`` distinct integers from 1 to ``max_value``, in random order.

        Floyd's algorithm takes one step per sampled value, regardless of the size of the range.
        """
        count = least(self.between(f"{name} count", fewest, most), lit(max_value)).cast(
            "int"
        )
        upper_bounds = transform(
            array_repeat(max_value - count, count), lambda base, i: base + i + 1
        )

        def append_sample(acc: Column, upper_bound: Column) -> Column:
            candidate = (
                self.within(upper_bound).between(name, 1, upper_bound).cast("int")
            )
            is_duplicate = array_contains(acc, candidate)
            return array_append(
                acc, when(is_duplicate, upper_bound).otherwise(candidate)
            )

        samples = aggregate(upper_bounds, array().cast("array<int>"), append_sample)
        samples_with_sort_key = transform(
            samples,
            lambda n: struct(self.within(n).bits(f"{name} order"), n.alias("number")),
        )
        return sort_array(samples_with_sort_key)["number"]

    def several(
        self, name: str, fewest: int, most: int, values: Sequence[str]
    ) -> Column:
        indices = self.numbers(name, fewest, most, len(values))
        options = lit(list(values))
        return transform(indices, lambda index: element_at(options, index)).alias(name)


def sessions(spark: SparkSession, shop: ShopConfig, count: int) -> DataFrame:
    """Generate sessions of 1 to 120 minutes within the time range, with 1 to 8 distinct pages."""
    sampler = _Dice(shop, (SESSIONS.name,))
    start = sampler.time(spare=HOUR)
    end = least(
        start + _minutes_to_interval(sampler.between("minutes", 1, 120)),
        time_literal(shop.end),
    )
    pages = sampler.numbers("pages", 1, 8, len(FIXED_PAGES) + shop.products)
    return _generate_doc_sequence(spark, count).select(
        "doc_seq",
        format_string("sess_%04d", "doc_seq").alias("session_id"),
        sampler.user(),
        format_iso_time(start).alias("start_time"),
        format_iso_time(end).alias("end_time"),
        transform(pages, _format_page_path).alias("pages_visited"),
        sampler.category("device"),
        sampler.several("actions", 1, len(ACTIONS), ACTIONS),
    )


def events(spark: SparkSession, shop: ShopConfig, count: int) -> DataFrame:
    """Generate site events whose ``details`` hold a page and fields specific to the event type."""
    sampler = _Dice(shop, (EVENTS.name,))

    def when_event_type(event_type: str, value: Column) -> Column:
        return when(sampler.category("event_type") == event_type, value)

    details = struct(
        _format_page_path(
            sampler.between("page", 1, len(FIXED_PAGES) + shop.products)
        ).alias("page"),
        when_event_type("click", sampler.pick("element", ELEMENTS)).alias("element"),
        when_event_type("purchase", sampler.product()).alias("product_id"),
        when_event_type(
            "purchase", sampler.between("cents", 100_00, 50_000_00) / 100
        ).alias("amount"),
        when_event_type("search", sampler.pick("query", PRODUCT_NAMES)).alias("query"),
        when_event_type("error", sampler.pick("code", ERROR_CODES)).alias("code"),
    )
    return _generate_doc_sequence(spark, count).select(
        "doc_seq",
        format_string("evt_%05d", "doc_seq").alias("event_id"),
        format_iso_time(sampler.time()).alias("timestamp"),
        sampler.category("event_type"),
        details.alias("details"),
    )


def tickets(spark: SparkSession, shop: ShopConfig, count: int) -> DataFrame:
    """Generate tickets with 1 to 5 alternating user and support messages, 5 to 120 minutes apart."""
    sampler = _Dice(shop, (TICKETS.name,))
    created_at = sampler.time(spare=timedelta(days=1))

    def build_message(message_no: Column) -> Column:
        elapsed_minutes = aggregate(
            sequence(lit(1), message_no),
            lit(0).cast("bigint"),
            lambda acc, step: acc + sampler.within(step).between("wait", 5, 120),
        )
        is_from_user = message_no % 2 == 1
        message_sampler = sampler.within(message_no)
        text = when(is_from_user, message_sampler.sentence(CUSTOMER_MESSAGE_TEMPLATES))
        return struct(
            when(is_from_user, "user").otherwise("support").alias("sender"),
            text.otherwise(message_sampler.sentence(SUPPORT_MESSAGE_TEMPLATES)).alias(
                "message"
            ),
            format_iso_time(created_at + _minutes_to_interval(elapsed_minutes)).alias(
                "timestamp"
            ),
        )

    message_numbers = sequence(lit(1), sampler.between("messages", 1, 5).cast("int"))
    return (
        _generate_doc_sequence(spark, count)
        .select(
            "doc_seq",
            format_string("ticket_%04d", "doc_seq").alias("ticket_id"),
            sampler.user(),
            sampler.category("status"),
            sampler.category("issue_type"),
            transform(message_numbers, build_message).alias("messages"),
            format_iso_time(created_at).alias("created_at"),
        )
        .withColumn("updated_at", element_at("messages", -1)["timestamp"])
    )


def recommendations(spark: SparkSession, shop: ShopConfig, count: int) -> DataFrame:
    """Generate a list of 3 to 10 distinct random products for each of up to ``count`` users."""
    sampler = _Dice(shop, (RECOMMENDATIONS.name,))
    products = sampler.numbers("products", 3, 10, shop.products)
    return _generate_doc_sequence(spark, min(count, shop.users)).select(
        "doc_seq",
        _format_user_id(col("doc_seq")).alias("user_id"),
        transform(products, _format_product_id).alias("recommended_products"),
        format_iso_time(sampler.time()).alias("last_updated"),
    )


def reviews(spark: SparkSession, shop: ShopConfig, count: int) -> DataFrame:
    """Generate reviews rated 1 to 5, with a moderation status and up to 3 distinct flags."""
    sampler = _Dice(shop, (REVIEWS.name,))
    return _generate_doc_sequence(spark, count).select(
        "doc_seq",
        format_string("rev_%04d", "doc_seq").alias("review_id"),
        sampler.user(),
        sampler.product(),
        sampler.sentence(REVIEW_TEMPLATES).alias("review_text"),
        sampler.between("rating", 1, 5).cast("int").alias("rating"),
        sampler.category("moderation_status"),
        sampler.several("flags", 0, 3, FLAGS),
        format_iso_time(sampler.time()).alias("submitted_at"),
    )


def generate_collections(
    spark: SparkSession, scale: int = 1, seed: int = 0
) -> dict[str, DataFrame]:
    """Generate all five collections for one shop, multiplying every default count by ``scale``."""
    shop = ShopConfig(
        users=ShopConfig.users * scale, products=ShopConfig.products * scale, seed=seed
    )
    return {
        name: generate(spark, shop, DEFAULT_COUNTS[name] * scale)
        for name, generate in GENERATORS.items()
    }


GENERATORS: dict[str, Callable[[SparkSession, ShopConfig, int], DataFrame]] = {
    SESSIONS.name: sessions,
    EVENTS.name: events,
    TICKETS.name: tickets,
    RECOMMENDATIONS.name: recommendations,
    REVIEWS.name: reviews,
}
DEFAULT_COUNTS = {
    SESSIONS.name: 500,
    EVENTS.name: 1000,
    TICKETS.name: 300,
    RECOMMENDATIONS.name: ShopConfig.users,
    REVIEWS.name: 400,
}


def _generate_doc_sequence(spark: SparkSession, count: int) -> DataFrame:
    num_partitions = max(
        spark.sparkContext.defaultParallelism, count // DOCUMENTS_PER_TASK
    )
    return spark.range(1, count + 1, numPartitions=num_partitions).toDF("doc_seq")


def _format_user_id(number: Column) -> Column:
    return format_string("user_%03d", number)


def _format_product_id(number: Column) -> Column:
    return format_string("prod_%03d", number)


def _format_page_path(number: Column) -> Column:
    product_page = format_string("/products/%d", number - len(FIXED_PAGES))
    return coalesce(try_element_at(lit(FIXED_PAGES), number.cast("int")), product_page)


def _minutes_to_interval(count: Column) -> Column:
    return make_dt_interval(mins=count.cast("int"))
