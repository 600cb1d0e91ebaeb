"""The star schema: cleaning rules, dimensions, facts and the joins between them."""
