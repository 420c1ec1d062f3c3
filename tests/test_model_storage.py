"""Tests for the output that delay model training writes to the lake."""

from urllib.parse import urlsplit

import pyarrow.parquet as pq

from haulcast.plans.learning import delay_minutes_predictor
from tests.building import shipment, weather, write_tables


def test_predictions_are_written_with_zstd_compression(spark, tmp_path):
    day_offsets = (0, 20)
    data_dir = write_tables(
        tmp_path,
        shipments=list(map(shipment, day_offsets)),
        weather_daily=list(map(weather, day_offsets)),
    )
    files = delay_minutes_predictor(spark, data_dir).inputFiles()
    footers = [pq.read_metadata(urlsplit(file).path) for file in files]
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"ZSTD"}
