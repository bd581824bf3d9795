"""staybase: analytics, integrity checks and change jobs for a short-stay
rental marketplace, written as Spark DataFrame jobs.

Subpackages:

- ``sources``: table declarations, typed loading, batch preparation, layout.
- ``functions``: column expressions shared by the jobs (exact rounding, months).
- ``operators``: reports, integrity checks, deletes, sketches, graph and models.
- ``plans``: whole jobs over a store folder, each a function of (spark, root).
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""
