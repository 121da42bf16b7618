"""Graph algorithms with stations as nodes and routes as edges.

Trips are aggregated by route first to limit skew: even a hub with a third of all trips has no more edges than there
are stations. Each pass is materialized to a scratch table, so losing an executor only recomputes that pass.
"""
