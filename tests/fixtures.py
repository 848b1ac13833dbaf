"""A small hand-made retail data set with known answers.

The rows are made up for the tests. Each row has a purpose: a repeat buyer,
a double submit, orders on the first and last day of a fiscal year, an order
without lines, a cancelled and a returned order, a zero price, a churn date
before registration, and a customer registered after the report year.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from ordermart.sources.tables import (
    CUSTOMERS_SCHEMA,
    ORDER_ITEMS_SCHEMA,
    ORDERS_SCHEMA,
    PRODUCTS_SCHEMA,
    RetailTables,
)

d = dt.date
ts = dt.datetime(2024, 6, 1, 12, 0, 0)

CUSTOMERS = [
    (1, "Asha", "asha@example.com", "north", "premium", d(2022, 4, 1), True, None),
    (2, "Ben", "ben@example.com", "north", "standard", d(2022, 6, 15), False, d(2024, 1, 10)),
    (3, "Chen", "chen@example.com", "south", "premium", d(2023, 2, 1), True, None),
    (4, "Dana", "dana@example.com", "east", "basic", d(2023, 3, 20), False, d(2023, 2, 15)),
    (5, "Eli", "eli@example.com", "west", "standard", d(2024, 2, 1), True, None),
    (6, "Fay", "fay@example.com", "south", "basic", d(2025, 1, 5), True, None),
]

PRODUCTS = [
    (10, "Phone", "Electronics", D("1000.00"), D("600.00")),
    (11, "Soap", "FMCG", D("200.10"), D("150.00")),
    (12, "Chair", "Furniture", D("500.00"), D("300.00")),
]

ORDERS = [
    (100, 1, d(2023, 1, 15), "completed", ts),
    (101, 1, d(2024, 1, 20), "completed", ts),
    (102, 1, d(2024, 1, 20), "completed", ts),
    (103, 2, d(2023, 4, 1), "completed", ts),
    (104, 3, d(2024, 3, 31), "completed", ts),
    (105, 3, d(2024, 2, 10), "cancelled", ts),
    (106, 5, d(2024, 2, 5), "completed", ts),
    (107, 2, d(2022, 7, 1), "completed", ts),
    (108, 5, d(2024, 4, 1), "returned", ts),
]

ITEMS = [
    (1, 100, 10, 1, D("1000.00"), D("0")),
    (2, 101, 10, 2, D("1000.00"), D("10")),
    (3, 101, 11, 1, D("200.10"), D("5")),
    (4, 102, 12, 1, D("500.00"), D("0")),
    (5, 103, 12, 2, D("450.00"), D("0")),
    (6, 104, 11, 3, D("200.10"), D("15")),
    (7, 104, 12, 1, D("0.00"), D("0")),
    (8, 105, 10, 1, D("1000.00"), D("0")),
    (9, 107, 11, 1, D("200.10"), D("0")),
]


def edge_tables(spark, customers=None, products=None, orders=None, items=None) -> RetailTables:
    return RetailTables(
        customers=spark.createDataFrame(customers if customers is not None else CUSTOMERS, CUSTOMERS_SCHEMA),
        products=spark.createDataFrame(products if products is not None else PRODUCTS, PRODUCTS_SCHEMA),
        orders=spark.createDataFrame(orders if orders is not None else ORDERS, ORDERS_SCHEMA),
        order_items=spark.createDataFrame(items if items is not None else ITEMS, ORDER_ITEMS_SCHEMA),
    )
