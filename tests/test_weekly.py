import json
from datetime import date
from pathlib import Path

import pytest

from tests import rows
from tickgrid.operators import markers


def test_markers_require_latitude_and_longitude_columns(spark):
    with pytest.raises(ValueError, match="without longitude"):
        markers.build_map_rows(
            rows.weekly(spark), rows.stations(spark).drop("longitude")
        )
    with pytest.raises(ValueError, match="without latitude and longitude"):
        markers.build_markers(rows.weekly(spark))
