"""Reports on sales, shoppers, brands, baskets, coupons and promotions."""
