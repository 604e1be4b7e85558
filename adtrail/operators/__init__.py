"""DataFrame operators: latest-per-key, as-of attribution, reports."""
