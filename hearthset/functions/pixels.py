"""Register the Java UDF in ``PixelFigures.java``, which decodes images and computes pixel statistics.

It is compiled on first use by Janino, which is bundled with Spark, so neither a JDK nor a build step is needed.
"""

import threading
from importlib.resources import files

from pyspark.sql import SparkSession

from hearthset.workspace import ship_classes

_UDF_NAME = "hearthset_pixel_figures"
_PIXEL_STATS_SCHEMA = (
    "channel_means array<double>, ends_in_grey boolean, checksum bigint"
)
_registration_lock = threading.Lock()


def register_pixel_stats_udf(spark: SparkSession) -> str:
    """Register the pixel statistics UDF in the session if needed, and return its name.

    The UDF maps image bytes to a ``_PIXEL_STATS_SCHEMA`` struct, or to null if the image is corrupt.
    """
    with _registration_lock:
        if not spark.catalog.functionExists(_UDF_NAME):
            compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
            compiler.cook(
                files(__package__).joinpath("PixelFigures.java").read_text("utf-8")
            )
            ship_classes(spark, compiler.getBytecodes())
            java_udf = (
                compiler.getClassLoader()
                .loadClass("hearthset.functions.PixelFigures")
                .newInstance()
            )
            return_type = spark._jvm.org.apache.spark.sql.types.StructType.fromDDL(
                _PIXEL_STATS_SCHEMA
            )
            spark._jsparkSession.udf().register(_UDF_NAME, java_udf, return_type)
    return _UDF_NAME
