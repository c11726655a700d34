"""DataFrame operators, one module per area.

- ``summaries``: rating, item, people and purchase summaries.
- ``weather``: TMIN/TMAX readings and their extremes.
- ``words``: word tokens, frequencies and sketches over text lines.
- ``graph``: adjacency parsing, degrees, names and breadth-first search.
- ``similarity``: co-ratings, item cosine similarity, lookups, neighbours and their approximation.
- ``splits``: per-user holdouts, contiguous folds, k-fold sets and split files.
- ``ranking``: ordering helpers, top-k slices and exact distributed row numbers.
- ``names``: strict or lenient naming from a dictionary table.
- ``sketches``: bounded-memory frequency estimates.
- ``reports``: ordered, human-readable report lines.
"""
