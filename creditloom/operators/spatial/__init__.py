"""Exact nearest-neighbour searches and radius counts on `lat` and `lon`, in unprojected degrees.

Points are partitioned into spatial tiles of similar size, and each tile's queries into shards.
Every shard is colocated with its tile's points, so each task processes a bounded number of
queries and points, even when the data is heavily skewed towards one city or address.
"""
