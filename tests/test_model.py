"""Tests for saving and loading models."""

from dataclasses import replace

import pytest

from shopstrata import ModelError
from shopstrata.model import (
    STARTER_MODEL,
    SegmentModel,
    load_group_models,
    load_model,
    get_model_journal,
    save_group_models,
    save_model,
)
from shopstrata.operators.scaling import Scaling
from shopstrata.plans import steps
from shopstrata.reports.clusters import cluster_profiles

FITTED_MODEL = SegmentModel(
    centroids=((0.1 + 0.2, -1e-300, 1 / 3), (1.0, 2.0, 3.0)),
    scaling=Scaling(-7.4183, (5.1, 4.7, 0.01), (1.1, 0.9, 0.04)),
    customers=(10, 20),
    costs=(1.5, 2.5),
)


def test_latest_saved_model_round_trips(spark, tmp_path):
    save_model(spark, str(tmp_path), STARTER_MODEL)
    save_model(spark, str(tmp_path), FITTED_MODEL)
    assert load_model(spark, str(tmp_path)) == FITTED_MODEL


def test_load_model_ignores_partial_write(spark, tmp_path):
    save_model(spark, str(tmp_path), FITTED_MODEL)
    # Simulate an interrupted write with a truncated file.
    (tmp_path / "versions" / ".draft-interrupted").write_text('{"features": ["rec')
    assert load_model(spark, str(tmp_path)) == FITTED_MODEL


def test_group_models_round_trip_without_creating_main_model(spark, tmp_path):
    models = {"AA": FITTED_MODEL, "aa": STARTER_MODEL}
    save_group_models(spark, str(tmp_path), models)
    assert load_group_models(spark, str(tmp_path)) == models
    with pytest.raises(ModelError):
        load_model(spark, str(tmp_path))


def test_saving_group_models_preserves_main_model(spark, tmp_path):
    save_model(spark, str(tmp_path), FITTED_MODEL)
    save_group_models(spark, str(tmp_path), {"AA": STARTER_MODEL})
    assert load_model(spark, str(tmp_path)) == FITTED_MODEL


@pytest.mark.parametrize(
    "damage",
    [
        {"features": ["recency", "frequency", "monetary"]},
        {"features": None},
        {"centroids": [[1.0, 2.0]]},
        {"centroids": [[1.0, 2.0, float("nan")]]},
        {"centroids": []},
        {"scaling": {"means": [1, 2, 3]}},
    ],
)
def test_load_model_rejects_missing_or_invalid_fields(spark, tmp_path, damage):
    get_model_journal(spark, str(tmp_path)).append(FITTED_MODEL.to_dict() | damage)
    with pytest.raises(ModelError):
        load_model(spark, str(tmp_path))


def test_segment_assignment_requires_compatible_saved_model(spark, odd_dir, tmp_path):
    with pytest.raises(ModelError, match="no model"):
        steps.assign_segments(spark, odd_dir, model_dir=str(tmp_path))
    save_model(spark, str(tmp_path), replace(FITTED_MODEL, scaling=None))
    with pytest.raises(ModelError, match="scaling"):
        steps.assign_with_saved_scaling(spark, odd_dir, model_dir=str(tmp_path))
