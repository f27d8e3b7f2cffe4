"""DataFrame transformations that build the cleaned (silver) and analytical (gold) tables."""
