"""Builders for test feeds. All names, addresses, emails and phone numbers are synthetic."""

from __future__ import annotations

import random
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from salesmart.functions.days import parse_utc_timestamp
from salesmart.sources.feeds import FEED_COLUMNS, feed_schema

_BUYER_FIELDS = (
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "country",
    "postal_code",
)
_NESTED_BUYER_FIELDS = (
    "firstname",
    "lastname",
    "email",
    "phone",
    "address",
    "city",
    "country",
    "postal",
)


def write_feeds(folder: Path, **rows_by_feed: list[dict]) -> str:
    """Append a Parquet file to each given feed. Other feeds get an empty file if they don't exist yet."""
    for name in FEED_COLUMNS:
        path = folder / f"{name}.parquet"
        if name in rows_by_feed or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(
                rows_by_feed.get(name, []), to_arrow_schema(feed_schema(name))
            )
            pq.write_table(table, path / "_arriving")
            (path / "_arriving").rename(path / f"{uuid4().hex}.parquet")
    return str(folder)


def channel(channel_id, name):
    return {"channel_id": channel_id, "channel_name": name}


def city(city_id, name, country="Norland", region="North"):
    return {
        "id": city_id,
        "cityname": name,
        "countryname": country,
        "regionname": region,
    }


def reseller(reseller_id, rate=0.1, at="2022-01-01", name="Kiosk"):
    return {
        "reseller_id": reseller_id,
        "reseller_name": name,
        "commission_pct": rate,
        "delivered_at": parse_utc_timestamp(at),
    }


def product(product_id="P1", name="Harbour", price=2.0, at="2022-01-01", city="Aven"):
    return {
        "product_id": product_id,
        "name": name,
        "city": city,
        "price": price,
        "delivered_at": parse_utc_timestamp(at),
    }


def customer(customer_id, at="2022-01-01", phone=None, **details):
    return {
        "customer_id": customer_id,
        "phone_number": phone,
        **details,
        "delivered_at": parse_utc_timestamp(at),
    }


def direct_sale(
    transaction_id,
    at="2023-03-02",
    day="2023-03-01",
    amount=2.0,
    qty=1,
    buyer=1,
    product="P1",
    channel=1,
):
    return {
        "transaction_id": transaction_id,
        "customer_id": buyer,
        "product_id": product,
        "amount": amount,
        "qty": qty,
        "channel_id": channel,
        "bought_date": day,
        "delivered_at": parse_utc_timestamp(at),
    }


def flat_sale(
    reseller_id,
    transaction_id,
    at="2023-03-02",
    day="2023-03-01",
    amount=2.0,
    qty=1,
    product="Harbour",
    channel="web",
    series_city="Aven",
    **buyer,
):
    return {
        "transaction_id": transaction_id,
        "reseller_id": reseller_id,
        "product_name": product,
        "quantity": qty,
        "total_amount": amount,
        "sales_channel": channel,
        **{f"customer_{field}": value for field, value in buyer.items()},
        "series_city": series_city,
        "created_date": day,
        "delivered_at": parse_utc_timestamp(at),
    }


def nested_sale(reseller_id, transaction_id, **values):
    """Build a sale like `flat_sale` with a nested customer struct, which is null if no buyer fields are given."""
    sale = flat_sale(reseller_id, transaction_id, **values)
    field_pairs = zip(_NESTED_BUYER_FIELDS, _BUYER_FIELDS, strict=True)
    customer_struct = {
        nested: values[field] for nested, field in field_pairs if field in values
    }
    return {**sale, "qty": sale["quantity"], "customer": customer_struct or None}


def default_dimension_rows() -> dict[str, list[dict]]:
    """Return one valid row per dimension, matching the sale builders' defaults. The reseller ID is 7."""
    return {
        "channels": [channel(1, "web")],
        "geo_cities": [city(1, "Aven")],
        "resellers": [reseller(7)],
        "products": [product()],
        "direct_customers": [customer(1, email="one@example.test")],
    }


# Delivery timestamps on and around the job cutoffs, plus valid and invalid boundary values for parsing.
_TIMESTAMPS = [
    "2022-01-01",
    "2022-12-31T23:59:59.999999",
    "2023-01-01",
    "2023-12-25",
    "2023-12-31T23:00",
    "2024-01-01",
    "2024-01-06",
    "2024-04-02T12:00",
    "2024-06-30T23:59:59",
    "2024-07-01",
    "2024-07-08T00:00:01",
    "2025-02-01",
]
_DATES = [
    "2023-01-01",
    "2023-04-03",
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-04-01",
    "2024-06-30",
    "2024-07-01",
]
_EDGE_CASE_DATES = [
    *[
        "2024-10-05",
        "2014-12-31",
        "2015-01-01",
        "2030-12-30",
        "2030-12-31",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ],
    *[
        None,
        "",
        "0000-01-01",
        "2023-02-29",
        "2024-1-5",
        "20240105",
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05T10:00",
    ],
]
_EDGE_CASE_NUMBERS = [
    None,
    0.0,
    -0.0,
    -3.5,
    0.0004,
    2.0005,
    -2.0005,
    4.800000000000001,
    9.99e14,
    1e15,
    -1e16,
    float("nan"),
]
_PRODUCT_NAMES = ["Harbour", "Old Mill", "Old Mill", "Tower", "Château", "Bridge"]
_EDGE_CASE_PRODUCT_NAMES = [
    None,
    "",
    "harbour ",
    "Old  Mil",
    "Towre",
    "CHÂTEAU",
    "Lighthouse",
    "Tower " + "x" * 500,
]
_CITY_NAMES = ["Aven", "Brük ", "Corr", "Dale"]


def generate_dirty_feeds(seed: int = 1) -> dict[str, list[dict]]:
    """Generate small feeds in which most rows are corrected, duplicated, unmatched, ambiguous or malformed."""
    rng = random.Random(seed)

    def pick(typical, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.25 else typical)

    def generate_deliveries(keys, make_row):
        """Generate one to three versions per key. Rows with the same key and delivery are exact duplicates."""
        versions = [
            make_row(key, at)
            for key in keys
            for at in rng.sample(_TIMESTAMPS, rng.randint(1, 3))
        ]
        redelivered = [
            {**version, "delivered_at": parse_utc_timestamp("2025-02-02")}
            for version in versions[:1]
        ]
        return [
            version
            for version in versions + redelivered
            for _ in range(pick([1], [2, 3]))
        ]

    def make_buyer_fields():
        return {
            "first_name": pick(
                ["Ana", "Anna", "Émil"], [None, "", "ANA", "Émil", "😀"]
            ),
            "last_name": pick(["Berg", "Borg", "Ström"], [None, "", "STRÖM ", "￠"]),
            "email": pick(
                [f"p{n}@example.test" for n in range(25)],
                [None, "", "n/a", " P1@example.test "],
            ),
            "phone": pick(
                [None, None, f"+99 555 01{rng.randrange(90):02}"],
                ["000 000 0000", "12", "(99)5550101"],
            ),
            "address": pick(
                ["1 Quay Row", "2 Mill Lane"], [None, "1 Quay Row\nBack door"]
            ),
            "city": pick(["Aven"], [None, ""]),
            "country": pick(["Norland"], [None]),
            "postal_code": pick(["0101", "0202"], [None, "", "101"]),
        }

    def make_sale_fields(at):
        return {
            "at": at,
            "day": pick(_DATES, _EDGE_CASE_DATES),
            "amount": pick([2.0, 4.5, 12.25], _EDGE_CASE_NUMBERS),
            "qty": pick([1, 2, 3], [None, 0, -2, 2**31 - 1, 2**31, -(2**31)]),
        }

    def make_direct_sale(transaction_id, at):
        buyer = pick(range(1, 20), [None, 98, 99])
        product_id = pick(["P1", "P2", "P3", "P4", "P5"], [None, "p1", "Tower"])
        channel_id = pick([1, 2], [None, 4, 6, 9])
        return direct_sale(
            transaction_id,
            buyer=buyer,
            product=product_id,
            channel=channel_id,
            **make_sale_fields(at),
        )

    def make_reseller_sale_factory(build_sale):
        return lambda key, at: build_sale(
            *key,
            product=pick(_PRODUCT_NAMES, [*_EDGE_CASE_PRODUCT_NAMES, "P1"]),
            channel=pick(["web", "mobile app"], [None, "Web", "fair", "1"]),
            series_city=pick(_CITY_NAMES, [None]),
            **make_sale_fields(at),
            **pick([make_buyer_fields()], [{}, {"email": None}]),
        )

    def make_sale_keys(reseller_ids):
        return [
            (reseller_id, transaction_id)
            for reseller_id in reseller_ids
            for transaction_id in range(15)
        ]

    channel_names = ["in-store", "web", "mobile app", "fair", "fair", None]
    return {
        "channels": [
            channel(channel_id, name)
            for channel_id, name in enumerate(channel_names, start=1)
        ],
        "geo_cities": [
            city(1, "Aven"),
            city(2, "Brük ", "Sudland", None),
            city(4, "Corr", None, "North"),
            city(3, "Corr", 'The "Isles", Outer', "West"),
            city(5, None),
        ],
        "resellers": [
            *[
                reseller(7, rate, at)
                for rate, at in [
                    (0.1, "2022-01-01"),
                    (0.3, "2024-01-01"),
                    (0.2, "2024-01-01"),
                ]
            ],
            *[reseller(8, rate, "2024-04-02") for rate in (-1e16, 1.5, 1.5)],
            reseller(9, 0.1, "2023-04-03T23:59"),
            reseller(9, float("nan"), "2024-06-30", name=None),
            reseller(10, 0.0, "2024-07-01"),
        ],
        "products": [
            product(
                f"P{number}",
                name=pick([_PRODUCT_NAMES[number % 6]], _EDGE_CASE_PRODUCT_NAMES),
                price=pick([1.5, 2.0, 2.0001], _EDGE_CASE_NUMBERS),
                at=rng.choice(_TIMESTAMPS),
                city=pick(_CITY_NAMES[:3], [None, "Brük"]),
            )
            for number in range(9)
            for _ in range(5)
        ],
        "direct_customers": generate_deliveries(
            range(1, 40),
            lambda customer_id, at: customer(customer_id, at, **make_buyer_fields()),
        ),
        "direct_sales": generate_deliveries(range(200), make_direct_sale),
        "reseller_type1_sales": generate_deliveries(
            make_sale_keys([7, 8, 11, 12]), make_reseller_sale_factory(flat_sale)
        ),
        "reseller_type2_sales": generate_deliveries(
            make_sale_keys([8, 9, 10, 12]), make_reseller_sale_factory(nested_sale)
        ),
    }
