"""trailmap: cycling and hiking map layers built with Spark DataFrames.

The package turns OpenStreetMap-style element tables (nodes, ways, relations) into two
map layers and keeps them current from an edit feed:

* the route layer: the most important bicycle and hiking route on every way, ways with
  equal route attributes stitched into continuous lines, and a zoom 4-13 pyramid of
  generalised lines;
* the facility layer: the cycling facility and travel direction on the left and right
  side of every cyclable road, plus dedicated cycleways.

Sub-packages:

* ``sources``    declared schemas, table readers, element versioning, way geometry
* ``functions``  Column-level helpers: tags, network levels, geometry, tiles, zooms
* ``operators``  operators Spark lacks: distributed line merge, Douglas-Peucker cascade
* ``plans``      the layer builds, layer queries, change handling and refresh
* ``streaming``  keeping both layers current from the edit feed read as a stream
* ``jobs``       one function of (spark, data_dir) per published query
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
