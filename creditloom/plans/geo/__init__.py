"""Location scores: nearest-neighbour default risk and income, and nearby store features."""
