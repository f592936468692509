"""Customer and product analyses on small tables with one very large group. All rows are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

from strata.functions.text import typed_key
from strata.operators.pairs import partner_counts
from strata.plans.customers import customer_people
from strata.plans.products import product_spelling_map, products_also_bought


def test_partner_counts_with_one_group_of_everything(spark):
    rnd = random.Random(2)
    baskets = {0: set(range(90))} | {group: set(rnd.sample(range(90), 6)) for group in range(1, 60)}
    rows = [(group, item) for group, items in baskets.items() for item in items]
    wanted = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    members = spark.createDataFrame(rows, "customer long, item int")
    for slice_items in (7, 1000):
        found = partner_counts(members, "customer", "item", slice_items).collect()
        assert len(found) == len(wanted)
        assert {(row.item, row.partner): row.shared for row in found} == wanted


def test_also_bought_ties_and_spellings(spark):
    rows = [(1, "tea"), (1, "Tea "), (1, "cup"), (1, "ale"), (2, "TEA"), (2, "cup"), (3, "tea"), (4, "lone")]
    sales = spark.createDataFrame(rows, "customer_id long, product string")
    found = defaultdict(list)
    for row in products_also_bought(sales, product_spelling_map(sales)).orderBy("product", "position").collect():
        found[row.product].append((row.position, row.other_product, row.shared_customers))
    assert found == {
        "tea": [(1, "cup", 2), (2, "ale", 1)],
        "cup": [(1, "tea", 2), (2, "ale", 1)],
        "ale": [(1, "cup", 1), (2, "tea", 1)],
    }


def test_typed_key():
    same = ["São  Luís", "\tsão  luís ", "SÃO  LUÍS"]
    assert len({typed_key(text) for text in same}) == 1
    assert len({typed_key(text) for text in ("Sao  Luis", "São Luís", *same)}) == 3
    assert typed_key(" \t ") == "" and typed_key(None) is None


def test_blank_names_stay_apart(spark):
    rows = [(5, "Ana", "2000-01-01"), (3, " ana", "2000-01-01"), (4, "Ana", "2000-01-02"), (1, "", "2000-01-01"), (2, " ", "2000-01-01")]
    customers = spark.createDataFrame(rows, "customer_id long, name string, birth string")
    customers = customers.selectExpr("customer_id", "name", "cast(birth as date) as birth_date")
    found = {row.customer_id: (row.person_id, row.person_name) for row in customer_people(customers).collect()}
    assert found == {5: (3, " ana"), 3: (3, " ana"), 4: (4, "Ana"), 1: (1, ""), 2: (2, " ")}
