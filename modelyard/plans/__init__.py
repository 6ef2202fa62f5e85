"""Query plan helpers that keep work distributed: size-aware joins, global ordering, matrix aggregation and tiling."""
