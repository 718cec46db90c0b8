"""The silver layer: typed, validated and deduplicated transaction lines, products and promotions."""
