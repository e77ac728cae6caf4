"""The hand-worked example: one restaurant, one user, one courier, three orders on one day."""

from decimal import Decimal

import pytest

from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.sources.tables import FrameSources

from .builders import courier, delivery, frames, order_doc, payment, restaurant_doc, user_doc

DAY = "2024-03-10 12:00:00"


@pytest.fixture(scope="module")
def warehouse(spark):
    t = frames(
        spark,
        user_docs=[user_doc("u1", "Ilsa", "ilsa", "2024-01-01 00:00:00")],
        restaurant_docs=[restaurant_doc("r1", "Kitchen", "2024-01-01 00:00:00", [("p1", "Soup", 100), ("p2", "Pie", 250)])],
        order_docs=[order_doc("o1", "CLOSED", "r1", "u1", DAY), order_doc("o2", "CLOSED", "r1", "u1", DAY),
                    order_doc("o3", "CANCELLED", "r1", "u1", DAY)],
        bonus_outbox=[
            payment(1, "o1", DAY, [("p1", 2, 200, 10, 5), ("p2", 1, 250, 0, 12.5)]),
            payment(2, "o2", DAY, [("p2", 20, 5000, 100, 0)]),
            payment(3, "o3", DAY, [("p1", 1, 100, 0, 0)]),
        ],
        courier_feed=[courier("2024-03-11 03:00:00", 0, "c1", "Renko")],
        delivery_feed=[delivery("2024-03-11 03:00:00", 0, "d1", "o1", "c1", 5, 40),
                       delivery("2024-03-11 03:00:00", 1, "d2", "o2", "c1", 3, 10),
                       delivery("2024-03-11 03:00:00", 2, "d3", "o3", "c1", 1)],
    )
    return Warehouse(FrameSources(spark, t))


def test_settlement(warehouse):
    (row,) = warehouse.settlement().collect()
    assert row.orders_count == 23  # units sold, not orders
    assert row.orders_total_sum == Decimal("5450.00")
    assert row.orders_bonus_payment_sum == Decimal("110.00")
    assert row.orders_bonus_granted_sum == Decimal("17.50")
    assert row.order_processing_fee == Decimal("1362.50")
    assert row.restaurant_reward_sum == Decimal("3977.50")


def test_ledger(warehouse):
    (row,) = warehouse.ledger().collect()
    assert row.orders_count == 2
    assert row.orders_total_sum == Decimal("5450.00")
    assert row.rate_avg == Decimal("4.33")
    assert row.order_processing_fee == Decimal("1362.50")
    assert row.courier_order_sum == Decimal("381.50")  # floor applies to the mean order
    assert row.courier_tips_sum == Decimal("90.00")  # tips repeat per sales line
    assert row.courier_reward_sum == Decimal("467.00")
