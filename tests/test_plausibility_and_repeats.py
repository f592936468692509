"""Usual prices, support load and repeat-purchase scores on small tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from strata.plans.products import implausible_sale_amounts, product_support_load
from strata.plans.repeat_purchases import repeat_purchase_scores

SALE = "sale_id long, customer_id long, sale_date date, product string, quantity int, amount decimal(10,2)"
DAY = dt.date(2025, 7, 1)


def sales_of(spark, rows):
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SALE)


def test_exactly_ten_times_the_lower_median_is_plausible(spark):
    amounts = ["1.00", "2.00", "20.00", "20.01", "0.20", "0.19"]  # the lower middle price is 1.00
    rows = [(1, DAY, "tea", 1, Decimal(a)) for a in amounts] + [(1, DAY, "lone", 1, Decimal("99999999.99"))]
    rows += [(1, DAY, "cup", 3, Decimal("0.05")), (1, DAY, "cup", 2, Decimal("0.05")), (1, DAY, "cup", 1, Decimal("0.31"))]
    found = implausible_sale_amounts(sales_of(spark, rows), times=10).collect()
    # 0.05 for three is 0.02 each, for two 0.03: halves of a cent go up.
    assert {(r.product, r.unit_price, r.usual_price) for r in found} == {
        ("tea", Decimal("20.00"), Decimal("1.00")),
        ("tea", Decimal("20.01"), Decimal("1.00")),
        ("cup", Decimal("0.31"), Decimal("0.03")),
    }


def test_contacts_count_for_the_last_purchase(spark):
    rnd = random.Random(5)
    day = lambda n: DAY + dt.timedelta(days=n)
    customers = [1] * 300 + [rnd.randrange(2, 30) for _ in range(300)]  # customer 1 holds half of all rows
    sales = [(c, day(rnd.randrange(40)), f"p{rnd.randrange(6)}", 1, Decimal("1.00")) for c in customers]
    contacts = [(c, day(rnd.randrange(-3, 45))) for c in customers] + [(99, day(1))]
    wanted: dict = {}
    for customer, when in contacts:
        before = [(s[1], i, s[2]) for i, s in enumerate(sales) if s[0] == customer and s[1] <= when]
        product = max(before)[2] if before else None
        wanted[product] = wanted.get(product, 0) + 1
    found = product_support_load(sales_of(spark, sales), spark.createDataFrame(contacts, "customer_id long, contact_day date"))
    found = {r["product"]: r for r in found.collect()}
    assert {p: r.ticket_count for p, r in found.items() if r.ticket_count} == wanted
    assert sum(r.sale_count for r in found.values()) == len(sales)
    assert found[None].sale_count == 0 and found[None].tickets_per_sale is None


def test_scores_read_no_later_sale_and_rank_regular_buyers_first(spark):
    rnd = random.Random(7)
    rows = []
    for customer in range(200):
        for _ in range(20 if customer < 100 else 1):
            rows.append((customer, DAY - dt.timedelta(days=rnd.randrange(1, 700)), "tea", 1, Decimal("1.00")))
    later = [(c, DAY + dt.timedelta(days=c % 60), "tea", 1, Decimal("1.00")) for c in range(150, 260)]
    score = lambda data: {r.customer_id: round(r.score, 6) for r in repeat_purchase_scores(sales_of(spark, data), DAY).collect()}
    scores = score(rows)
    assert score(rows + later) == scores and set(scores) == set(range(200))
    assert min(scores[c] for c in range(100)) > sorted(scores[c] for c in range(100, 200))[50]


def test_scores_exist_where_all_customers_did_the_same(spark):
    for rows in ([], [(1, DAY - dt.timedelta(days=5), "tea", 1, Decimal("1.00"))]):
        found = repeat_purchase_scores(sales_of(spark, rows) if rows else spark.createDataFrame([], SALE), DAY).collect()
        assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
