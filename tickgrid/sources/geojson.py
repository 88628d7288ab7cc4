"""Map layers stored as line-delimited GeoJSON (RFC 7946), which any web map can render."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, lit, struct, to_json
from pyspark.sql.types import ArrayType, StructType

from tickgrid.schemas import DOUBLE, INT, STRING, build_schema
from tickgrid.sources.published import Partitioning, PartitionPaths, PublishedTable

# Style for all markers: a filled circle without an outline.
CIRCLE_STYLE = {"fill_opacity": 0.7, "stroke": False}


class MapLayers(PublishedTable):
    """Markers stored as point features, with one ``layer={fuel}_{week_total}`` partition per map.

    In addition to the fields of ``marker_schema``, rows have ``x`` and ``y`` coordinates, a ``radius``
    in pixels, and ``popup`` and ``tooltip`` HTML. Input should already be partitioned by layer,
    because it is not shuffled on write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        marker_schema: StructType,
        order: Sequence[str],
    ):
        self._properties = build_schema(
            marker_schema, radius=INT, popup=STRING, tooltip=STRING
        )
        partitioning = Partitioning(
            "layer", concat_ws("_", "fuel", "week_total"), gather=False
        )
        super().__init__(
            spark,
            root,
            build_schema(self._properties, x=DOUBLE, y=DOUBLE),
            partitioning,
            order,
        )

    def _write(self, df: DataFrame, target: str) -> PartitionPaths:
        point = struct(lit("Point").alias("type"), array("x", "y").alias("coordinates"))
        style_cols = (lit(value).alias(name) for name, value in CIRCLE_STYLE.items())
        feature = struct(
            lit("Feature").alias("type"),
            point.alias("geometry"),
            struct(*self._properties.names, *style_cols).alias("properties"),
        )
        df.select("layer", to_json(feature)).write.partitionBy("layer").text(
            self.folder.path(target)
        )
        return self._written_folders(target)

    def _read(self, paths: list[str]) -> DataFrame:
        feature_schema = build_schema(
            geometry=build_schema(coordinates=ArrayType(DOUBLE)),
            properties=self._properties,
        )
        coordinates = col("geometry.coordinates")
        features = self.spark.read.json(paths, feature_schema, mode="FAILFAST")
        return features.select(
            "properties.*", coordinates[0].alias("x"), coordinates[1].alias("y")
        )
