"""Sensor anomaly analytics on Spark.

Readings from fleets of compressors are cleaned, cut into sliding windows,
reconstructed by a sequence autoencoder (or a stand-in that predicts the
training mean), thresholded per device, turned into triggered runs and events,
attributed to signals and stored as tables. Every step is a DataFrame
operator; Python runs on workers only for the network kernel, stream state and
text normalisation.
"""

from driftwatch.spec import SENSOR_FEATURES, SeriesSpec

__all__ = ["SENSOR_FEATURES", "SeriesSpec"]
