"""tradeatlas: trade time series by destination, as Spark jobs.

The library turns provider deliveries of monthly car exports (wide sheets and a
long message feed) into long observation tables, links provider country
spellings to boundary features with a distributed similarity join, and builds
the tables a choropleth dashboard shows: latest-value maps with colour classes,
top-k rankings, world series, trailing country histories, and GeoJSON and CSV
exports.  Every job is a lazy DataFrame plan over tables read from a folder.
"""

__all__ = ["session"]


def _ship_udfs_by_value() -> None:
    # Python workers need the code of the few vectorised UDFs.  Pickling the
    # package's functions by value lets jobs run where the package is only
    # importable on the driver (for example an interactive session); a cluster
    # deployment may also ship it with --py-files.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_udfs_by_value()
