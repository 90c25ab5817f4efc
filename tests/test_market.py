"""Offers compared with like ones.  All offers are made up for the test."""

import random
from statistics import median

from carflow.operators.market import comparable_offers


def test_comparable_offers_equal_a_comparison_of_all_pairs(spark, capsys):
    pick = random.Random(5)
    rows = [(str(k), k, pick.choice([100, 500, 900, 2**31 - 2, pick.randrange(100, 1000)]), "b", pick.choice("mn"),
             pick.choice([2000, 2001, 2002, 2003]), pick.choice([None, 0, 79, 80, 99, 100, 119, 120, 2**31 - 1, pick.randrange(-30, 250)]))
            for k in range(400)]
    found = comparable_offers(spark.createDataFrame(
        rows, "id string, seq bigint, priceUsd int, brand string, model string, year int, raceInt int"))
    # Offers go to the tasks that compare them, not to each mileage and year within reach.
    found.explain()
    assert capsys.readouterr().out.count("Generate explode") == 1
    expected = []
    for id_, _, price, _, model, year, miles in rows:
        if miles is not None:
            near = [r[2] for r in rows if r[0] != id_ and r[4] == model and abs(r[5] - year) <= 1
                    and r[6] is not None and abs(r[6] - miles) <= 20]
            expected.append((id_, price, len(near), median(near) if near else None, sum(p < price for p in near)))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
