"""venuegeo: geospatial record linkage and venue capacity estimation on Spark.

The package loads point and polygon layers into DataFrames, links records by
distance, containment and fuzzy name, splits shared buildings with a Voronoi
tessellation, estimates floor area and occupancy, fills gaps from nearest
neighbours, answers nearest-venue requests and reverse-geocodes coordinate
tables against a boundary gazetteer.  Every job is a DataFrame-to-DataFrame
function; nothing is collected to the driver.
"""

__all__ = ["config", "session"]
