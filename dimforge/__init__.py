"""dimforge: dimensional models built on Spark DataFrames.

Two models are built from raw files: a star schema of music-listening events
(songs, artists, users, time and a play fact, in three loading profiles) and a
country-level epidemic mart (case history, population, hospital beds,
geo-attributed posts and a ranked summary). Every step is a DataFrame
transformation that Spark plans and distributes; Python only declares plans.
"""

__all__ = ["session", "tables"]
