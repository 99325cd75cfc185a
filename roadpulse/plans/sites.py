"""Jobs over the site list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.tables import read_table

_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"


def _coordinate(side: Column) -> Column:
    t = F.trim(side)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_point(point: Column) -> tuple[Column, Column]:
    """Split ``"lat,lon"`` at its one comma; both values are null unless
    there is exactly one comma and both sides are decimal numbers."""
    parts = F.split(point, ",", -1)
    lat, lon = _coordinate(parts[0]), _coordinate(parts[1])
    ok = (F.size(parts) == 2) & lat.isNotNull() & lon.isNotNull()
    return F.when(ok, lat), F.when(ok, lon)


def site_coordinates_of(sites: DataFrame) -> DataFrame:
    plat, plon = parse_point(F.col("point"))
    s = sites.select("location", "lat", "lon", plat.alias("point_lat"), plon.alias("point_lon"))
    agrees = F.coalesce((F.col("point_lat") == F.col("lat")) & (F.col("point_lon") == F.col("lon")), F.lit(False))
    return s.select("location", "point_lat", "point_lon", agrees.alias("agrees"))


def site_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_coordinates_of(read_table(spark, data_dir, "sites"))


def sites_from_points(sites: DataFrame) -> DataFrame:
    """The site dimension ``(location, lat, lon)`` with coordinates taken
    from the point text where the numeric ones are missing."""
    plat, plon = parse_point(F.col("point"))
    return sites.select(
        "location", F.coalesce(F.col("lat"), plat).alias("lat"), F.coalesce(F.col("lon"), plon).alias("lon")
    )
