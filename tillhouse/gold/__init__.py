"""The gold layer: five dimensions, the sales fact and the tables derived from them."""
