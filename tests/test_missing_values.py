"""Tests for missing-value profiling of exports with many columns beyond the declared schema."""

import pyarrow as pa
import pyarrow.parquet as pq

from shopstrata.reports.cleaning_effects import missing_value_profile
from shopstrata.sources.schemas import SCHEMAS
from tests.marketplace import build_skewed_marketplace
from tests.support import to_sorted_tuples


def test_profile_includes_all_extra_columns(spark, odd_dir, tmp_path):
    shop = build_skewed_marketplace()
    tables = {name: shop.table(name) for name in SCHEMAS}
    sellers = tables["sellers"]
    extra_columns = {f"note {i}": ["set"] * len(sellers) for i in range(70)}
    extra_columns["last.rating"] = [
        None if s == "seller3" else "good" for s in sellers[0].to_pylist()
    ]
    tables["sellers"] = pa.table(sellers.to_pydict() | extra_columns)
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    baseline_profile, wide_profile = (
        {
            name: counts
            for name, *counts in to_sorted_tuples(
                missing_value_profile(spark, input_dir)
            )
        }
        for input_dir in (odd_dir, str(tmp_path))
    )
    assert wide_profile.keys() == baseline_profile.keys() | extra_columns.keys()
    assert all(
        wide_profile[name][:2] == counts[:2]
        for name, counts in baseline_profile.items()
    )
    assert all(wide_profile[f"note {i}"] == [0, 0, 0] for i in range(70))
    missing_before, missing_after, sole_cause_count = wide_profile["last.rating"]
    assert missing_before == missing_after >= sole_cause_count > 0
