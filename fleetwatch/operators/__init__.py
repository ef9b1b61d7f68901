"""DataFrame -> DataFrame building blocks of the maintenance jobs.

``sensors`` (file keys, readings, per-file and per-day means), ``utilization``
(keyed KPIs, rejects, current versions), ``interruptions`` (loading,
de-duplication, qualifying events, horizon marks), ``labels``, ``features``,
``matrix``, ``requests``, ``model``, ``metrics`` and ``trends``. Operators take
and return DataFrames, never create sessions and never name paths.
"""
