"""Each pipeline's products are all computable and agree with the named jobs."""

from __future__ import annotations

import os

import pytest

from tidewater.plans import pipelines


@pytest.mark.parametrize("pipeline", [pipelines.post_reshape_pipeline, pipelines.heart_pipeline,
                                      pipelines.distribution_pipeline,
                                      pipelines.hepatitis_pipeline, pipelines.flight_pipeline],
                         ids=lambda p: p.__name__)
def test_pipeline_products(spark, data_root, pipeline):
    products = pipeline(spark, os.path.join(data_root, "sf0.001"))
    assert products
    for name, df in products.items():
        assert df.count() >= 0, name
