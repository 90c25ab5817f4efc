"""Brand spellings and components against plain Python over the same rows."""

import os
import random

from carflow.operators.graph import connected_components
from carflow.plans import batch


def _brand_rows(spark, data_root, scale):
    df = spark.read.parquet(os.path.join(data_root, scale, "car_listings.parquet"))
    return [(r.brand, r.brandId) for r in df.select("brand", "brandId").collect()]


def _components(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for brand, code in rows:
        a, b = find(("n", brand.strip().casefold())), find(("c", code))
        if a != b:
            parent[a] = b
    groups = {}
    for brand, code in rows:
        groups.setdefault(find(("c", code)), set()).add(code)
    return find, groups


def test_brand_identity_components(spark, data_root):
    for scale in ["sf0.001", "odd"]:
        rows = _brand_rows(spark, data_root, scale)
        find, groups = _components(rows)
        got = {r.brand: r for r in batch.brand_identity_components(spark, os.path.join(data_root, scale)).collect()}
        assert set(got) == {b for b, _ in rows}
        for brand, r in got.items():
            codes = groups[find(("n", brand.strip().casefold()))]
            assert r.component == min(codes) and r.n_brand_ids == len(codes)
            assert r.n_listings == sum(1 for b, _ in rows if b == brand)


def test_brand_name_variants(spark, data_root):
    rows = _brand_rows(spark, data_root, "odd")
    norms = {}
    for brand, code in rows:
        norms.setdefault(brand.strip().casefold(), []).append((brand, code))
    want = {}
    for norm, items in norms.items():
        variants = sorted({b for b, _ in items}, key=lambda s: s.encode("utf-8"))
        if len(variants) >= 2:
            want[norm] = (variants, len(items), len({c for _, c in items}))
    got = {r.norm: (list(r.variants), r.n_listings, r.n_brand_ids)
           for r in batch.brand_name_variants(spark, os.path.join(data_root, "odd")).collect()}
    assert got == want


def test_long_chains_and_hubs_converge(spark):
    order = random.Random(3).sample(range(1000), 400)
    chain = list(zip(order, order[1:], strict=False))
    hub = [(5000, 5001 + k) for k in range(50)] + [(6000, 6000), (5001, 5000), (None, 3)]
    found = {r.node: r.component for r in
             connected_components(spark.createDataFrame(chain + hub, "src long, dst long")).collect()}
    want = dict.fromkeys(order, min(order)) | dict.fromkeys(range(5000, 5051), 5000) | {6000: 6000}
    assert found == want
    assert connected_components(spark.createDataFrame([], "src string, dst string")).count() == 0
