"""Series specification: which columns are the key, the time and the features."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

# The ten compressor signals followed by the numeric device code, in the order
# the model expects them.
SENSOR_FEATURES: tuple[str, ...] = (
    "filter_dp",
    "seal_gas_flow",
    "seal_gas_diff_pressure",
    "seal_gas_temp",
    "primary_vent_flow",
    "primary_vent_pressure",
    "secondary_seal_gas_flow",
    "separation_seal_gas_flow",
    "separation_seal_gas_pressure",
    "seal_gas_to_vent_diff_pressure",
    "encoding",
)

SENSOR_SIGNALS: tuple[str, ...] = SENSOR_FEATURES[:10]


@dataclass(frozen=True)
class SeriesSpec:
    """Names the columns of a reading table and the window parameters.

    ``chunk_rows`` bounds how many consecutive rows of one device are handled
    by one task; a device with more rows is split into chunks that overlap by
    ``length - 1`` rows, so a single hot device never lands in one task.
    """

    device: str = "compressor_id"
    time: str = "datetime"
    features: tuple[str, ...] = SENSOR_FEATURES
    length: int = 10
    chunk_rows: int = 50_000
    bucket_rows: int = 20_000
    extra_order: tuple[str, ...] = field(default_factory=tuple)

    def with_(self, **kw) -> "SeriesSpec":
        return replace(self, **kw)

    @property
    def error_columns(self) -> list[str]:
        return [f"error_{f}" for f in self.features]
