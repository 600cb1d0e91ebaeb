"""Analytics jobs for deliveries, sellers, products, customers, payments and geography."""
