"""Approximate summaries checked against brute-force answers on the same data."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest

from stemflow.plans import summaries
from stemflow.sources.raw import Sources

SCALES = ["sf0.01", "odd"]


def _movements(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    return Sources(spark, folder).stem_movements


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_one_percent_of_rank(spark, scale):
    mv = _movements(spark, scale)
    pdf = mv.select("farm_id", "stems").toPandas().dropna()
    got = summaries.stem_quantiles(mv).toPandas().set_index("farm_id")
    for farm, values in pdf.groupby("farm_id")["stems"]:
        ordered = sorted(values.tolist())
        n = len(ordered)
        row = got.loc[farm]
        assert row["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(ordered) if v == row[col]]
            assert ranks, "value must occur in the data"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", SCALES)
def test_top_brands_heavy_hitters(spark, scale):
    mv = _movements(spark, scale)
    counts = mv.select("brand").toPandas().dropna()["brand"].value_counts()
    n = int(counts.sum())
    got = summaries.top_brands(mv).toPandas()
    assert len(got) == min(10, len(counts))
    tenth = sorted(counts.tolist(), reverse=True)[min(10, len(counts)) - 1]
    for brand, approx in zip(got["brand"], got["approx_rows"]):
        assert abs(approx - counts[brand]) <= 0.005 * n
        assert counts[brand] >= tenth - 0.01 * n
    for brand, exact in counts.items():
        if exact > tenth + 0.01 * n:
            assert brand in set(got["brand"])


@pytest.mark.parametrize("scale", SCALES)
def test_sample_is_reproducible_and_stratified(spark, scale):
    mv = _movements(spark, scale)
    first = summaries.stratified_sample(mv).toPandas()
    again = summaries.stratified_sample(mv).toPandas()
    key = list(first.columns)
    assert first.sort_values(key, na_position="last").reset_index(drop=True).equals(
        again.sort_values(key, na_position="last").reset_index(drop=True))
    sizes = mv.select("farm_id").toPandas()["farm_id"].value_counts(dropna=False)
    kept = first["farm_id"].value_counts(dropna=False)
    for farm, n in sizes.items():
        k = int(kept.get(farm, 0)) if not pd.isna(farm) else int(first["farm_id"].isna().sum())
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    full = mv.toPandas()
    merged = first.merge(full.drop_duplicates(), how="left", indicator=True)
    assert (merged["_merge"] == "both").all()
