"""Tests for the default SparkSession configuration."""

from tilltrip.session import CLUSTER_SETTINGS


def test_cluster_settings_are_valid_spark_config_keys(spark):
    # Spark silently accepts misspelt config keys.
    assert all(spark.conf.isModifiable(key) for key in CLUSTER_SETTINGS)
