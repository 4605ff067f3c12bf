"""The analytics layer: the trip fact table, its OLAP cubes and derived recommendations."""
