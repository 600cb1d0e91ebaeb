${customer_versions}
