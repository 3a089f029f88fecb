"""Linked listings, city spellings and expected prices against brute force."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from lotlens.functions.formatting import plain_double
from lotlens.operators import linking, prices
from lotlens.plans import intake, market_analysis
from lotlens.sources.versions import read_latest, write_version
from table_comparison import data_dir

CARS = "listing_id long, vin string, make_name string, model_name string, year int, first string"


def plain_same_cars(rows) -> set[tuple[int, int, int]]:
    owners, kinds = defaultdict(set), defaultdict(set)
    for listing, vin, *kind in rows:
        vin = (vin or "").strip()
        if len(vin) == 17:
            owners[vin.lower()].add(listing)
            if None not in kind:
                kinds[tuple(kind)].add(vin.lower())
    links = [list(ids) for ids in owners.values()]
    for vins in kinds.values():
        links += [[min(owners[a]), min(owners[b])] for a in vins for b in vins if sum(x != y for x, y in zip(a, b)) == 1]
    group = {i: i for ids in links for i in ids}
    changed = True
    while changed:
        changed = False
        for ids in links:
            low = min(group[i] for i in ids)
            changed |= any(group[i] != low for i in ids)
            group.update(dict.fromkeys(ids, low))
    sizes = defaultdict(int)
    for first in group.values():
        sizes[first] += 1
    return {(i, first, sizes[first]) for i, first in group.items() if sizes[first] > 1}


def test_same_cars_match_all_pairs(spark):
    # made-up vehicle numbers over few signs, so that many differ in one place
    draw = random.Random(4)
    rows = []
    for i in range(400):
        vin = "".join(draw.choices("aB1", [20, 1, 1], k=17 if i % 9 else 16))
        rows.append((draw.randrange(300), draw.choice([vin, f" {vin.upper()} "]), draw.choice(["A", "B", None]), "m", draw.choice([2000, 2001])))
    rows += [(1000 + i, f"{i:017d}", "A", "m", 1999) for i in range(60)] + [(7, None, "A", "m", 2000), rows[0]]
    found = linking.same_cars(spark.createDataFrame([(*r, "x") for r in rows], CARS).repartition(5)).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_same_cars(rows)


def test_a_long_chain_is_one_group(spark):
    links = spark.range(300).selectExpr("id * 7 % 300 as a", "(id + 1) * 7 % 300 as b")
    assert {tuple(r) for r in linking.linked_groups(links).collect()} == {(i, 0) for i in range(300)}
    assert linking.linked_groups(links.where("a = b")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_car_listings_match_all_pairs(spark, folder):
    rows = [r for t in ("listings", "listing_updates") for r in spark.read.parquet(f"{data_dir(folder)}/{t}.parquet")
            .select("listing_id", "vin", "make_name", "model_name", "year").distinct().collect()]
    assert {tuple(r) for r in market_analysis.same_car_listings(spark, data_dir(folder)).collect()} == plain_same_cars(rows)


def near(a: str, b: str) -> bool:
    """Whether at most one character is inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_spellings(counts: dict[str, int]) -> set[tuple]:
    found = set()
    for city, n in counts.items():
        form = city.strip().lower()
        others = [(-m, other) for other, m in counts.items() if m > n and near(form, other.strip().lower())]
        if others:
            found.add((city, n, min(others)[1], -min(others)[0]))
    return found


def test_city_spellings_match_all_pairs(spark):
    draw = random.Random(2)
    counts = {"".join(draw.choices("abB é", k=draw.randrange(1, 6))): draw.randrange(1, 9) for _ in range(250)}
    counts = {c: n for c, n in counts.items() if c.strip()} | {"Rome": 9, "rome ": 3, "Roma": 2, "Oslo": 1}
    rows = [(c,) for c, n in counts.items() for _ in range(n)] + [(None,), (" ",), ("",)]
    found = linking.city_spellings(spark.createDataFrame(rows, "city string")).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_spellings(counts)


def test_expected_prices_match_least_squares(spark):
    nan, inf = float("nan"), float("inf")
    draw = random.Random(8)
    rows = [("A", "big", draw.uniform(5e3, 9e4), draw.randrange(1990, 2021), draw.uniform(0, 2e5)) for _ in range(60)]
    rows += [("A", "few", 9e3, 2000 + i, i * i * 1e3) for i in range(9)]
    rows += [("B", "one year", 9e3 + i, 2010, i * i * 1e3) for i in range(20)]
    rows += [("B", "in step", 9e3 + i, 2000 + i, i * 1234.5) for i in range(20)]
    odd = [("A", "big", p, 2000, m) for p, m in ((nan, 1.0), (inf, 1.0), (5.0, nan), (5.0, None), (None, 5.0), (5.0, -inf))]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows + odd)], "listing_id long, make_name string, model_name string, price double, year int, mileage double")
    found = {r.listing_id: r for r in prices.price_estimates(df).collect()}
    assert set(found) == set(range(len(rows)))
    data = np.array([[1, r[3], r[4]] for r in rows[:60]])
    fitted = np.exp(data @ np.linalg.lstsq(data, np.log([r[2] for r in rows[:60]]), rcond=None)[0])
    for i, row in enumerate(rows):
        if row[1] == "big":
            assert math.isclose(found[i].expected_price, fitted[i], rel_tol=1e-6)
            assert math.isclose(found[i].price_ratio, row[2] / fitted[i], rel_tol=1e-6)
        else:
            assert found[i].expected_price is None and found[i].price_ratio is None


def test_doubling_prices_doubles_what_is_expected(spark):
    listings = market_analysis.clean_current_listings(spark, data_dir("sf0.01"))
    once = {r.listing_id: r for r in prices.price_estimates(listings).collect()}
    twice = {r.listing_id: r for r in prices.price_estimates(listings.withColumn("price", listings.price * 2)).collect()}
    assert once.keys() == twice.keys() and any(r.expected_price for r in once.values())
    for i, r in once.items():
        assert (r.expected_price is None) == (twice[i].expected_price is None)
        if r.expected_price is not None:
            assert math.isclose(2 * r.expected_price, twice[i].expected_price, rel_tol=1e-9)


def test_a_delivery_taken_in_twice_changes_nothing(spark, tmp_path):
    delivery = f"{data_dir('sf0.001')}/listings.parquet"
    first = intake.run_delivery_intake(spark, delivery, str(tmp_path))
    assert {r.change for r in first.collect()} == {"added"}
    assert intake.run_delivery_intake(spark, delivery, str(tmp_path)).count() == 0
    rejects = read_latest(spark, f"{tmp_path}/rejects")
    assert {r.rule for r in rejects.collect()} <= {"incomplete", "blank_name", "bad_price", "bad_year"}
    assert rejects.count() > 0


def test_a_plain_read_never_mixes_versions(spark, tmp_path):
    out = str(tmp_path / "report")
    for n in (3, 5):
        write_version(spark.range(n), out)
    assert read_latest(spark, out).count() == 5
    with pytest.raises(AnalysisException):
        spark.read.parquet(out)


def test_small_doubles_are_written_in_full(spark):
    values = {1e-20: "0.00000000000000000001", -1.25e-7: "-0.000000125", 0.001: "0.001", 0.0: "0.0", 20.33: "20.33", 9.99e-4: "0.000999"}
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_double("v").alias("text")).collect()
    assert {r.v: r.text for r in rows} == values


def test_time_of_day_does_not_split_days(spark):
    from lotlens.operators.stock import stock_over_time
    day = lambda n, hour=0: datetime(2024, 1, n, hour)
    rows = [(1, None, day(1, 23), day(5)), (2, None, None, day(4)), (2, None, day(9, 23), day(6)), (3, "x", None, day(2))]
    found = stock_over_time(spark.createDataFrame(rows, "listing_id long, city string, listed_date timestamp, received_at timestamp")).collect()
    assert sorted((r.city or "", r.first_day.day, r.last_day.day, r.num_listings) for r in found) == [("", 1, 3, 1), ("", 4, 5, 2), ("", 6, 9, 1), ("x", 2, 2, 1)]
